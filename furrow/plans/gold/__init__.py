"""KPI tables built from the silver layer."""
