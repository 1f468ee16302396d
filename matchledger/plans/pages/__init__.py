"""Queries over saved pages: extraction, raw loads and audits."""
