"""Data quality checks, quality gates between layers, and per-market quality reports."""
