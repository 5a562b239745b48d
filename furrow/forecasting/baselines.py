"""Baseline forecasts that require no model fitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, max_by, stddev_samp, when

from furrow.forecasting.series import (
    FALLBACK_GROWTH,
    Series,
    explode_periods,
    project_growth,
)
from furrow.functions.numeric import as_double
from furrow.functions.windows import growth_pct, period_delta, trailing_average

# Growth factor applied to the three-period moving average to produce a forecast.
AVERAGE_UPLIFT = 1.018


def _anchor_value(series: Series, column: str, anchor: str) -> Column:
    """Return an aggregate expression for the forecast's base value: ``max`` or ``latest``."""
    return {"max": F.max(column), "latest": max_by(column, series.period)}[anchor]


def flat_growth_forecast(
    series: Series, horizon: int, growth_factor: float = FALLBACK_GROWTH
) -> DataFrame:
    """Project each series' last value ``horizon`` steps ahead at a constant growth factor."""
    last_point = col("last")
    period = last_point["period"] + col("step")
    latest_df = series.summarise(last=series.last_point())
    return latest_df.withColumn("step", explode_periods(range(1, horizon + 1))).select(
        *series.keys,
        "step",
        period.alias(series.period),
        last_point["value"].alias("base_units"),
        project_growth(last_point, period, growth_factor).alias("forecast"),
    )


def drift_forecast(
    series: Series, since: int, anchor: str = "max", anchor_since: int | None = None
) -> DataFrame:
    """Forecast the next period from the mean change since ``since``, +/- one standard deviation.

    The anchor is taken from the same periods, or from ``anchor_since`` onward if that is earlier.
    Deltas and moving averages are computed before filtering, so their windows include earlier rows.
    """
    period = col(series.period)
    delta = period_delta(as_double(series.value), series.window)
    recent_df = series.rows.withColumns(
        {
            "delta": when(period >= since, delta),
            "ma3": trailing_average(series.value, series.window, 3),
        }
    ).where(period >= (since if anchor_since is None else min(since, anchor_since)))
    drift = avg("delta")
    stddev = stddev_samp("delta")
    forecast = _anchor_value(series, series.value, anchor) + drift
    return recent_df.groupBy(*series.keys).agg(
        (F.max(series.period) + 1).alias("forecast_year"),
        F.round(forecast).alias("delta_forecast"),
        F.round(_anchor_value(series, "ma3", anchor) * AVERAGE_UPLIFT).alias(
            "ma3_forecast"
        ),
        F.round(forecast - stddev).alias("lower_bound"),
        F.round(forecast + stddev).alias("upper_bound"),
        F.round(drift).alias("avg_annual_delta"),
        F.round(stddev).alias("stddev_annual_delta"),
    )


def growth_rate_forecast(series: Series, since: int, anchor: str = "max") -> DataFrame:
    """Forecast the next period by applying mean growth since ``since`` to the full-series anchor."""
    growth_df = series.rows.withColumns(
        {
            "growth": growth_pct(series.value, series.window, places=None),
            "ma3": trailing_average(series.value, series.window, 3),
        }
    )
    avg_growth = avg(when(col(series.period) >= since, col("growth")))
    return growth_df.groupBy(*series.keys).agg(
        (F.max(series.period) + 1).alias("forecast_year"),
        F.round(
            _anchor_value(series, series.value, anchor) * (1 + avg_growth / 100)
        ).alias("trend_forecast"),
        F.round(_anchor_value(series, "ma3", anchor) * AVERAGE_UPLIFT).alias(
            "ma3_forecast"
        ),
        F.round(avg_growth, 2).alias("avg_growth_pct"),
    )
