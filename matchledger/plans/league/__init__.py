"""League tables, team profiles and top-team comparisons."""
