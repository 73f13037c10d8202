"""Reports on the history table. Each takes the history as a DataFrame and returns a DataFrame."""
