"""Time series resampling and gap filling."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
    year,
)

from furrow.functions.numeric import exact_mean
from furrow.functions.windows import series_window


def compute_annual_means(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value: str,
    first_year: int,
    last_year: int | None = None,
) -> DataFrame:
    """Compute the exact ``mean`` and the number of ``observations`` per key and calendar ``year``.

    Partial years are kept. Years are filtered as date bounds to allow predicate pushdown.
    """
    in_range = col(date_col) >= date(first_year, 1, 1)
    if last_year is not None:
        in_range &= col(date_col) <= date(last_year, 12, 31)
    return (
        df.where(in_range)
        .groupBy(*keys, year(date_col).alias("year"))
        .agg(exact_mean(value).alias("mean"), count(value).alias("observations"))
    )


def fill_missing_periods(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    first: int | None = None,
    last: int | None = None,
) -> DataFrame:
    """Add a row of nulls for every integer period missing from a series.

    The range runs from ``first`` to ``last`` and defaults to each series' own span. ``df`` must
    have one row per key and period, all within the range. Each row generates the gap that follows
    it, so there is no join, and later windows over ``keys`` need no further shuffle.
    """
    window = series_window(keys, period)
    current = col(period)
    start = coalesce(when(lag(period).over(window).isNull(), lit(first)), current)
    end = coalesce(lead(period).over(window) - 1, lit(last), current)
    exploded = df.withColumns({"_start": start, "_end": end}).withColumn(
        "_slot", explode(sequence("_start", "_end"))
    )
    value_cols = [name for name in df.columns if name not in (*keys, period)]
    return exploded.select(
        *keys,
        col("_slot").alias(period),
        *(when(col("_slot") == current, col(name)).alias(name) for name in value_cols),
    )


def filter_latest_periods(df: DataFrame, period: str, n: int = 1) -> DataFrame:
    """Keep the table's last ``n`` periods. A scalar subquery avoids collecting the maximum."""
    return df.where(col(period) > df.agg(F.max(period).cast("bigint") - n).scalar())
