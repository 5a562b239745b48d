"""Dashboard forecast scenarios with bear and bull cases and a backtest error band."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lag, lit, nullifzero, when

from furrow.forecasting.fitting import FitSpec, Model, with_fits
from furrow.forecasting.holt import HOLT
from furrow.forecasting.series import FALLBACK_MAPE, Series, explode_periods
from furrow.forecasting.trend import (
    DEGREES,
    score_models,
    solve_trend,
    evaluate_trend,
    trend_sums,
)
from furrow.functions.display import format_lakh_range
from furrow.functions.fiscal import fiscal_label
from furrow.functions.numeric import percent_change, round_estimate
from furrow.functions.windows import series_window
from furrow.operators.joins import join_summary

BEAR, BULL = 0.94, 1.06
MIN_BAND_PCT = 4.0
MODELS = (*DEGREES, "holt")

_SCENARIO_COLUMNS = (
    "base",
    "bear",
    "bull",
    "mape",
    "band_pct",
    "lower_bound",
    "upper_bound",
)


def with_scenarios(
    forecasts: DataFrame, bear: float = BEAR, bull: float = BULL
) -> DataFrame:
    """Add bear and bull cases and an error band to rows with a ``base`` forecast and its ``mape``.

    The band width is based on the backtest error. It is a heuristic, not a prediction interval.
    """
    base = col("base")
    half_width = col("band_pct") / 100
    error_pct = coalesce(nullifzero("mape"), lit(FALLBACK_MAPE))
    with_band_df = forecasts.withColumn(
        "band_pct", greatest(error_pct, lit(MIN_BAND_PCT))
    )
    return with_band_df.withColumns(
        {
            "bear": base * bear,
            "bull": base * bull,
            "lower_bound": base * (1 - half_width),
            "upper_bound": base * (1 + half_width),
        }
    )


def trend_scenarios(
    series: Series, backtest_cutoff: int, train_cutoff: int, periods: Sequence[int]
) -> DataFrame:
    """Build scenarios from the linear and quadratic trends, trained through ``train_cutoff``.

    Growth is relative to the last actual for the first period, then to the previous forecast.
    """
    final_sums = trend_sums(series, train_cutoff)
    last_point = series.last_point()
    forecasts = (
        score_models(
            series, backtest_cutoff, train_cutoff, final=final_sums, last=last_point
        )
        .where(col("model").isin(*DEGREES) & (col("final.n") > col("degree")))
        .withColumn("fit", solve_trend(col("final"), col("degree")))
        .withColumn(series.period, explode_periods(periods))
        .withColumn("base", evaluate_trend(col("fit"), col(series.period)))
    )
    return _with_growth(with_scenarios(forecasts), series)


def chosen_scenarios(
    series: Series,
    model: str,
    backtest_cutoff: int,
    train_cutoff: int,
    periods: Sequence[int],
) -> DataFrame:
    """Build scenarios for one of ``MODELS``, with the same columns as ``trend_scenarios``."""
    if model in DEGREES:
        trends_df = trend_scenarios(series, backtest_cutoff, train_cutoff, periods)
        return trends_df.where(col("model") == model)
    forecasts = model_scenarios(
        series, {"holt": HOLT}[model], backtest_cutoff, train_cutoff, periods
    )
    last_points_df = series.summarise(last=series.last_point()).withColumn(
        "model", lit(model)
    )
    return _with_growth(join_summary(forecasts, last_points_df, series.keys), series)


def _with_growth(forecasts: DataFrame, series: Series) -> DataFrame:
    window = series_window([*series.keys, "model"], series.period)
    previous_value = coalesce(lag("base").over(window), col("last.value"))
    return forecasts.select(
        *series.keys,
        "model",
        series.period,
        fiscal_label(series.period).alias("fiscal_year"),
        *_SCENARIO_COLUMNS,
        round_estimate(percent_change("base", previous_value, None), 1).alias(
            "growth_pct"
        ),
    )


def model_scenarios(
    series: Series,
    model: Model,
    backtest_cutoff: int,
    train_cutoff: int,
    periods: Sequence[int],
) -> DataFrame:
    """Build scenarios from ``model``, sizing the band with a second fit through ``backtest_cutoff``.

    If either fit falls back, the band uses ``FALLBACK_MAPE``.
    """
    final_fit = FitSpec(model, train_cutoff, "final")
    backtest_fit = FitSpec(model, backtest_cutoff, "trial")
    is_fallback = final_fit.fields.isNull() | backtest_fit.fields.isNull()
    error_pct = when(is_fallback, FALLBACK_MAPE).otherwise(backtest_fit.holdout_mape)
    forecasts = (
        with_fits(series.through(train_cutoff).gather(), final_fit, backtest_fit)
        .withColumn("mape", error_pct)
        .withColumn(series.period, explode_periods(periods))
        .withColumn("base", final_fit.forecast(col(series.period)))
    )
    return with_scenarios(forecasts).select(
        *series.keys,
        series.period,
        final_fit.n_train.alias("n_train"),
        final_fit.status.alias("status"),
        *_SCENARIO_COLUMNS,
        format_lakh_range("lower_bound", "upper_bound").alias("band_text"),
    )
