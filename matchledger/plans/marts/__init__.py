"""Queries that load data marts and read the views and reports built on them."""
