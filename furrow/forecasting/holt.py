"""Exponential smoothing with an additive, undamped trend and no seasonality (Holt 1957)."""

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    col,
    concat,
    element_at,
    get,
    inline,
    lit,
    when,
)

from furrow.forecasting.batches import select_min_loss, inner
from furrow.forecasting.fitting import Model, fitted_forecast
from furrow.forecasting.series import FALLBACK_MAPE, Series
from furrow.functions.columns import record
from furrow.functions.numeric import as_double

REFINEMENT_STEPS = (0.05, 0.025, 0.0125, 0.00625)


def _smooth(
    values: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
    level: ArrayLike,
    trend: ArrayLike,
) -> tuple[np.ndarray, ...]:
    """Run the Holt recursion and return the one-step-ahead errors, final level and final trend."""
    errors, trend_gain = [], alpha * beta
    for value in values:
        prediction = level + trend
        errors.append(value - prediction)
        level = prediction + alpha * errors[-1]
        trend = trend + trend_gain * errors[-1]
    return np.array(np.broadcast_arrays(*errors)), level, trend


def _estimate_initial_state(
    values: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the minimum SSE and optimal initial level and trend for fixed smoothing parameters.

    The errors are linear in the initial state, so it is solved by regression instead of a search.
    """
    zeros = np.zeros(len(values))
    errors = _smooth(values, alpha, beta, values[0], 0.0)[0]
    x_level = _smooth(zeros, alpha, beta, -1.0, 0.0)[0]
    x_trend = _smooth(zeros, alpha, beta, 0.0, -1.0)[0]
    # Inner products for the normal equations: l = level regressor, t = trend regressor, e = errors.
    ll = inner(x_level, x_level)
    lt = inner(x_level, x_trend)
    tt = inner(x_trend, x_trend)
    le = inner(x_level, errors)
    te = inner(x_trend, errors)
    trend = (ll * te - lt * le) / (ll * tt - lt * lt)
    level_offset = (le - lt * trend) / ll
    return (
        inner(errors, errors) - level_offset * le - trend * te,
        values[0] + level_offset,
        trend,
    )


def estimate_holt(values: np.ndarray) -> dict[str, np.ndarray]:
    """Minimize the SSE by grid search on ``beta <= alpha`` in steps of 0.1, refined near the best."""
    alpha, beta = np.array(np.tril_indices(11))[:, :, None] / 10
    grid_offsets = np.mgrid[-1:2, -1:2].reshape(2, 9, 1)
    for step in REFINEMENT_STEPS:
        alpha, beta = select_min_loss(
            _estimate_initial_state(values, alpha, beta)[0], alpha, beta
        )
        alpha = np.clip(alpha + step * grid_offsets[0], 0, 1)
        beta = np.clip(beta + step * grid_offsets[1], 0, alpha)
    loss, *initial_state = _estimate_initial_state(values, alpha, beta)
    alpha, beta, initial_level, initial_trend = select_min_loss(
        loss, alpha, beta, *initial_state
    )
    errors, level, trend = _smooth(values, alpha, beta, initial_level, initial_trend)
    return {
        "alpha": alpha,
        "beta": beta,
        "initial_level": initial_level,
        "initial_trend": initial_trend,
        "sse": inner(errors, errors),
        "level": level,
        "trend": trend,
    }


HOLT = Model(
    estimate_holt,
    "alpha double, beta double, initial_level double, initial_trend double, sse double, "
    "level double, trend double",
    lambda fields, _last_value, steps: fields["level"] + steps * fields["trend"],
)


def holt_forecast(series: Series, through: int, until: int) -> DataFrame:
    """Fit smoothing parameters and initial state per series, forecast up to ``until`` and evaluate.

    Fallback series report the assumed ``FALLBACK_MAPE``, as the dashboard's forecast intervals do.
    """
    field_names = ["alpha", "beta", "initial_level", "initial_trend", "sse"]
    mape = when(col("status") == "fallback", FALLBACK_MAPE).otherwise(col("mape"))
    return fitted_forecast(series, HOLT, through, until, field_names).withColumn(
        "mape", mape
    )


def holt_smoothing(
    series: Series, alpha: float, beta: float, horizon: int
) -> DataFrame:
    """Smooth each series with fixed ``alpha`` and ``beta``.

    Returns one ``fitted`` row per value, followed by ``forecast`` rows. The initial level is the
    first value and the initial trend is the first difference, so a series needs at least two values.
    """
    points, null_col = col("points"), lit(None)

    def build_fitted_row(
        point: Column, level: Column, trend: Column, prediction: Column
    ) -> Column:
        state = {"level": level, "trend": trend, "prediction": as_double(prediction)}
        return record(
            period=point["period"], kind=lit("fitted"), actual=point["value"], **state
        )

    def smooth_step(rows: Column, point: Column) -> Column:
        previous = element_at(rows, -1)
        prediction = previous["level"] + previous["trend"]
        level = alpha * point["value"] + (1 - alpha) * prediction
        trend = beta * (level - previous["level"]) + (1 - beta) * previous["trend"]
        return array_append(rows, build_fitted_row(point, level, trend, prediction))

    def append_forecasts(rows: Column) -> Column:
        last_row = element_at(rows, -1)
        forecasts = (
            record(
                period=last_row["period"] + step,
                kind=lit("forecast"),
                actual=null_col,
                level=null_col,
                trend=null_col,
                prediction=last_row["level"] + step * last_row["trend"],
            )
            for step in range(1, horizon + 1)
        )
        return concat(rows, array(*forecasts))

    first, second = (as_double(get(points, i)["value"]) for i in (0, 1))
    initial_rows = array(
        build_fitted_row(get(points, 0), first, second - first, null_col)
    )
    smoothed = aggregate(
        F.slice(points, 2, array_size(points)),
        initial_rows,
        smooth_step,
        append_forecasts,
    )
    eligible_df = series.gather().where(array_size(points) >= 2)
    return eligible_df.select(*series.keys, inline(smoothed)).withColumnRenamed(
        "period", series.period
    )
