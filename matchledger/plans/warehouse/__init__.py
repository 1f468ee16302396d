"""Queries that load and validate the star schema."""
