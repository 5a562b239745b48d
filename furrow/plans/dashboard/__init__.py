"""Metrics for the dashboard pages, computed for all markets at once."""
