"""Player metrics and summary statistics for the player table."""
