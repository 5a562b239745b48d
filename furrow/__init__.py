"""Market analytics for farm machinery on PySpark: medallion tables, KPIs and forecasts."""

__version__ = "0.1.0"
