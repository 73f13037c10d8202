"""Build the typed history from raw records: cleaning, corrections, merging and quality checks."""
