"""Cleaned tables and BI summaries for the fiscal-year, dealer, trade and price feeds."""
