"""Data quality reports over the raw tables."""
