"""Restartable loads that write the raw, warehouse, mart and report layers."""
