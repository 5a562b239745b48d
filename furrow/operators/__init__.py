"""Keyed, table-agnostic ``DataFrame -> DataFrame`` operators.

They are designed for heavily skewed keys: rows are pre-aggregated on the map side before any
shuffle by key, and windows run only over the aggregated rows.
"""
