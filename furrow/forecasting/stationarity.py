"""The augmented Dickey-Fuller test with a constant and no trend (Said and Dickey 1984)."""

import math

import numpy as np
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    try_divide,
    when,
    zip_with,
)

from furrow.forecasting.batches import estimate
from furrow.forecasting.series import Series
from furrow.operators.reshape import unpivot_segments

MIN_VALUES = 10
SIGNIFICANCE = 0.05

# A column is treated as linearly dependent on the preceding columns if its orthogonal component
# is below this fraction of its norm.
RANK_TOLERANCE = 1e-10

# MacKinnon's polynomial coefficients, lowest power first. The normal quantile of the p-value (1994)
# uses one polynomial for statistics up to SWITCH and another above it, and is valid between the two
# limits. The 5% critical value (2010) is a polynomial in the reciprocal of the sample size.
SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
LOWER_LIMIT = -18.83
SWITCH = -1.61
UPPER_LIMIT = 2.74
CRITICAL_5PCT_COEFFICIENTS = (-2.86154, -2.8903, -4.234, -40.040)

_RESULT_SCHEMA = "used_lag int, n_obs int, adf_statistic double, p_value double, critical_5pct double"


def _adf_r_factor(values: np.ndarray, lag: int, level_at: int) -> np.ndarray:
    """Return R from the QR decomposition of each series' ADF regression matrix.

    The columns are a constant, ``lag`` lagged differences and finally the current difference.
    The lagged level is inserted at column index ``level_at``.
    """
    diffs = np.diff(values, axis=0)
    columns = [
        np.ones_like(diffs[lag:]),
        *(diffs[lag - k : -k] for k in range(1, lag + 1)),
    ]
    columns.insert(level_at, values[lag:-1] - values[0])
    return np.linalg.qr(np.stack([*columns, diffs[lag:]]).T, mode="r")


def _p_values(statistic: np.ndarray) -> np.ndarray:
    quantiles = np.where(
        statistic <= SWITCH,
        polyval(statistic, SMALL_P_COEFFICIENTS),
        polyval(statistic, LARGE_P_COEFFICIENTS),
    )
    p_values = [math.erfc(-quantile / math.sqrt(2)) / 2 for quantile in quantiles]
    return np.select(
        [statistic < LOWER_LIMIT, statistic > UPPER_LIMIT], [0.0, 1.0], p_values
    )


def dickey_fuller(values: np.ndarray) -> dict[str, np.ndarray]:
    """Run the ADF test on each series, selecting the lag order by AIC.

    Candidates are compared on the maximum lag's sample, then the best is refitted on all usable
    rows. The models are nested, so one QR decomposition gives every residual sum of squares.
    """
    n = len(values)
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    r_full = _adf_r_factor(values, max_lag, level_at=1)
    orthogonal_norms = np.abs(np.diagonal(r_full, axis1=1, axis2=2))
    is_full_rank = (
        orthogonal_norms > RANK_TOLERANCE * np.linalg.norm(r_full, axis=1)
    ).all(axis=1)
    rss = np.cumsum(r_full[:, :1:-1, -1] ** 2, axis=1)[:, ::-1]
    aic = (n - 1 - max_lag) * np.log(rss) + 2 * np.arange(max_lag + 1)
    used_lag = aic.argmin(axis=1)

    statistic = np.full(len(used_lag), np.nan)
    for lag in np.unique(used_lag[is_full_rank]):
        lag_mask = is_full_rank & (used_lag == lag)
        r = _adf_r_factor(values[:, lag_mask], lag, level_at=lag + 1)
        residual_std = np.abs(r[:, -1, -1]) / math.sqrt(n - 3 - 2 * lag)
        statistic[lag_mask] = np.sign(r[:, -2, -2]) * r[:, -2, -1] / residual_std
    n_obs = n - 1 - used_lag
    return {
        "used_lag": used_lag,
        "n_obs": n_obs,
        "adf_statistic": statistic,
        "p_value": _p_values(statistic),
        "critical_5pct": polyval(1 / n_obs, CRITICAL_5PCT_COEFFICIENTS),
    }


def adf_stationarity(series: Series) -> DataFrame:
    """Test each series' ``level``, ``difference`` and ``growth`` for a unit root, ignoring gaps.

    Results are null if the series is too short, or if the regression is singular or fits perfectly.
    """
    level = col("points.value").cast("array<double>")
    previous, current = (
        F.slice(level, start, array_size(level) - 1) for start in (1, 2)
    )
    growth_rates = zip_with(
        previous, current, lambda prev, curr: try_divide(curr, prev) - 1
    )
    transforms = {
        "level": level,
        "difference": zip_with(previous, current, lambda prev, curr: curr - prev),
        "growth": array_compact(growth_rates),
    }
    n = array_size("values")
    adf_result = estimate(
        dickey_fuller, _RESULT_SCHEMA, when(n >= MIN_VALUES, col("values"))
    )
    return (
        unpivot_segments(
            series.gather(), series.keys, transforms, "transform", "values"
        )
        .withColumn("test", adf_result)
        .select(*series.keys, "transform", n.alias("n"), "test.*")
        .withColumn("is_stationary", col("p_value") < SIGNIFICANCE)
    )
