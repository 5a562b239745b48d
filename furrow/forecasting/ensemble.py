"""Weighted ensemble of Holt, ARIMA and a quadratic trend, fitted together without joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from furrow.forecasting.arima import AUTO_ARIMA
from furrow.forecasting.fitting import FitSpec, with_fits
from furrow.forecasting.holt import HOLT
from furrow.forecasting.series import Series, explode_periods
from furrow.forecasting.trend import solve_trend, evaluate_trend, trend_sums
from furrow.functions.display import grouped_text, format_lakh_range, lakh_text
from furrow.functions.fiscal import fiscal_label
from furrow.functions.numeric import truncate_to_long

# Ensemble weight of each model, and the multipliers for the ensemble's lower and upper bounds.
WEIGHTS = {"hw_units": 0.45, "arima_units": 0.35, "poly_units": 0.20}
BOUND_FACTORS = {"lower_bound": 0.92, "upper_bound": 1.08}


def ensemble_forecast(
    series: Series,
    through: int,
    periods: Sequence[int] | Column,
    weights: Mapping[str, float] = WEIGHTS,
) -> DataFrame:
    """Return the ensemble forecast for ``periods``, with per-model forecasts and holdout errors.

    Models are trained up to ``through`` and evaluated on all later values without refitting.
    The ensemble forecast is null without a quadratic trend, which needs at least three values.
    """
    holt = FitSpec(HOLT, through, "holt")
    arima = FitSpec(AUTO_ARIMA, through, "arima")
    series_df = series.gather(sums=trend_sums(series, through)).where(holt.has_values)
    period = col(series.period)
    forecasts_df = (
        with_fits(series_df, holt, arima)
        .withColumns(
            {
                "parabola": when(col("sums.n") > 2, solve_trend(col("sums"), lit(2))),
                "hw_mape": holt.holdout_mape,
                "arima_mape": arima.holdout_mape,
            }
        )
        .withColumn(series.period, explode_periods(periods))
        .select(
            *series.keys,
            series.period,
            holt.n_train.alias("n_train"),
            holt.status.alias("status"),
            holt.forecast(period).alias("hw_units"),
            arima.forecast(period).alias("arima_units"),
            evaluate_trend(col("parabola"), period).alias("poly_units"),
            "hw_mape",
            "arima_mape",
            col("parabola.r2").alias("poly_r2"),
        )
    )
    ensemble_df = forecasts_df.withColumn(
        "ensemble_units", sum(w * col(m) for m, w in weights.items())
    )
    return ensemble_df.withColumns(
        {name: col("ensemble_units") * f for name, f in BOUND_FACTORS.items()}
    )


def forecast_report(forecasts_df: DataFrame) -> DataFrame:
    """Return ensemble forecasts by market and fiscal year, truncated to whole units."""
    return forecasts_df.select(
        "market_id",
        fiscal_label("year_start").alias("fiscal_year"),
        "n_train",
        "status",
        *(
            truncate_to_long(name).alias(name)
            for name in ("ensemble_units", *WEIGHTS, *BOUND_FACTORS)
        ),
    )


def comparison_table(forecasts_df: DataFrame) -> DataFrame:
    """Format each market's per-model forecasts, ensemble forecast and bounds for display."""
    forecast_cols = (*WEIGHTS, "ensemble_units")
    return forecasts_df.select(
        "market_id",
        fiscal_label("year_start").alias("fiscal_year"),
        *(
            grouped_text(name).alias(name.replace("_units", "_text"))
            for name in forecast_cols
        ),
        lakh_text("ensemble_units").alias("ensemble_lakh_text"),
        format_lakh_range(*BOUND_FACTORS).alias("band_text"),
    )


def accuracy_report(forecasts_df: DataFrame, year: int) -> DataFrame:
    """Return model accuracy per market. Metrics repeat for every forecast year, so select one."""
    return forecasts_df.where(col("year_start") == year).select(
        "market_id", "n_train", "status", "hw_mape", "arima_mape", "poly_r2"
    )
