"""Ratings and statistical models fitted on matches and team statistics."""
