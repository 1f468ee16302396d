"""Ratings and fitted models."""
