"""Forecast any number of time series in a single Spark job.

Trends, baselines, forecast intervals and ensembles are column expressions. Only the iterative fits
(Holt, ARIMA) and the stationarity test use NumPy, on batches of series that Spark has grouped and
distributed across executors.
"""
