"""Linear and quadratic least-squares trends, solved from sums that use map-side aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit, try_divide, var_pop, when

from furrow.forecasting.series import (
    Series,
    explode_periods,
    project_growth,
    mape,
    filter_scorable_points,
)
from furrow.functions.columns import record, explode_records
from furrow.functions.numeric import as_double

DEGREES = {"linear": 1, "quadratic": 2}


def trend_sums(series: Series, cutoff: int) -> Column:
    """Aggregate the sufficient statistics for a trend fitted through ``cutoff``.

    The sums are named by their factors: time ``t``, its square ``q`` and the value ``y``. Time is
    relative to the cutoff because powers of raw years would lose floating-point precision.
    """
    is_train = col(series.period) <= cutoff
    t = when(is_train, as_double(series.period) - cutoff)
    y = when(is_train, as_double(series.value))
    q = t * t
    terms = {"t": t, "q": q, "y": y, "tq": t * q, "qq": q * q, "ty": t * y, "qy": q * y}
    return record(
        origin=lit(cutoff),
        n=count(y).cast("int"),
        variance=when(F.min(y) < F.max(y), var_pop(y)),
        **{name: F.sum(term) for name, term in terms.items()},
    )


def solve_trend(sums: Column, degree: Column) -> Column:
    """Compute the coefficients and ``r2`` of a degree 1 or 2 trend. A constant series has r2 = 1."""
    n = sums["n"]

    def comoment(product: str, left: str, right: str) -> Column:
        return n * sums[product] - sums[left] * sums[right]

    tt = comoment("q", "t", "t")
    tq = comoment("tq", "t", "q")
    qq = comoment("qq", "q", "q")
    ty = comoment("ty", "t", "y")
    qy = comoment("qy", "q", "y")
    has_variance = sums["variance"].isNotNull()
    quadratic_coef = try_divide(tt * qy - tq * ty, tt * qq - tq * tq)
    curvature = when(has_variance & (degree == 2), quadratic_coef).otherwise(0.0)
    slope = when(has_variance, try_divide(ty - curvature * tq, tt)).otherwise(0.0)
    r_squared = try_divide(slope * ty + curvature * qy, sums["variance"] * n * n)
    return record(
        origin=sums["origin"],
        intercept=try_divide(sums["y"] - slope * sums["t"] - curvature * sums["q"], n),
        slope=slope,
        curvature=curvature,
        r2=when(has_variance, r_squared).otherwise(1.0),
    )


def evaluate_trend(fit: Column, period: Column) -> Column:
    """Evaluate a fitted trend at ``period``."""
    t = as_double(period) - fit["origin"]
    return fit["intercept"] + t * (fit["slope"] + t * fit["curvature"])


def trend_forecast(
    series: Series, degree: int, cutoff: int, periods: Sequence[int]
) -> DataFrame:
    """Fit each series through ``cutoff`` and forecast ``periods``, preserving gaps in the time axis.

    A series needs more values than ``degree``. ``slope`` is the change per period at the cutoff.
    """
    if degree not in DEGREES.values():
        raise ValueError(f"A trend has degree 1 or 2, not {degree}.")
    fit = col("fit")
    return (
        series.through(cutoff)
        .summarise(sums=trend_sums(series, cutoff))
        .where(col("sums.n") > degree)
        .withColumn("fit", solve_trend(col("sums"), lit(degree)))
        .withColumn(series.period, explode_periods(periods))
        .select(
            *series.keys,
            series.period,
            col("sums.n").alias("n_train"),
            fit["slope"].alias("slope"),
            fit["r2"].alias("r2"),
            evaluate_trend(fit, col(series.period)).alias("forecast"),
        )
    )


def score_models(
    series: Series, cutoff: int, test_end: int, **extra_aggregates: Column
) -> DataFrame:
    """Return one row per series and ``model``, with its ``mape`` on the periods after ``cutoff``.

    Scores the linear, quadratic and flat growth (``degree`` 0) models. The MAPE is null unless
    ``n_train`` exceeds the degree. ``extra_aggregates`` are computed in the same pass.
    """
    models = {**DEGREES, "flat_growth": 0}
    degree = col("degree")
    held_out = col("held_out")

    def forecast(period: Column) -> Column:
        baseline = project_growth(col("last_trained"), period)
        return when(degree == 0, baseline).otherwise(evaluate_trend(col("fit"), period))

    fitted_df = (
        series.summarise(
            sums=trend_sums(series, cutoff),
            last_trained=series.last_point(cutoff),
            held_out=series.points_at(range(cutoff + 1, test_end + 1)),
            **extra_aggregates,
        )
        .select(
            "*",
            explode_records(
                record(model=lit(m), degree=lit(d)) for m, d in models.items()
            ),
        )
        .withColumn("fit", solve_trend(col("sums"), degree))
    )
    return fitted_df.select(
        *series.keys,
        "model",
        "degree",
        col("sums.n").alias("n_train"),
        array_size(filter_scorable_points(held_out)).alias("n_test"),
        when(col("sums.n") > degree, mape(held_out, forecast)).alias("mape"),
        *extra_aggregates,
    )


def backtest(series: Series, cutoff: int, test_end: int) -> DataFrame:
    """Train through ``cutoff`` and score through ``test_end``, omitting models with too little data."""
    scores_df = score_models(series.through(test_end), cutoff, test_end)
    return scores_df.where(col("n_train") > col("degree")).drop("degree")
