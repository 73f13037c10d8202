"""Statistical models of plate prices and bidding. All models are deterministic."""
