"""Measures for BI tables at caller-specified aggregation levels."""
