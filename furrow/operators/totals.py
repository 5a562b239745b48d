"""Group totals and running totals, attached to every row of groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import percentile_approx

from furrow.functions.columns import alias_columns
from furrow.functions.numeric import exact_sum, round_double
from furrow.operators.joins import join_large_summary, join_summary

MEDIAN_ACCURACY = 20_000


def with_group_totals(
    df: DataFrame, by: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add each group's aggregates to its rows. An empty ``by`` aggregates the whole table."""
    if not by:
        return df.withColumns(
            {name: df.agg(total).scalar() for name, total in totals.items()}
        )
    return join_summary(df, df.groupBy(*by).agg(*alias_columns(totals)), by)


def with_median(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    name: str,
    accuracy: int = MEDIAN_ACCURACY,
) -> DataFrame:
    """Add each group's approximate median to its rows.

    The median comes from a mergeable sketch and is one of the group's ``n`` values, with a rank
    error of at most ``n / accuracy``.
    """
    return with_group_totals(df, by, {name: percentile_approx(value, 0.5, accuracy)})


def with_running_total(
    df: DataFrame,
    by: Sequence[str],
    order: Mapping[str, Column],
    value: str,
    name: str,
    places: int = 2,
    copies: str | None = None,
) -> DataFrame:
    """Add the exact running total of ``value``. Rows that tie all count and share one total.

    ``order`` maps each sort column to its sort expression, and a row stands for ``copies`` rows.
    The window sees one row per distinct sort key, however often that key repeats.
    """
    keys = [*by, *order]
    window = Window.partitionBy(*by).orderBy(*order.values())
    subtotals = df.groupBy(*keys).agg(exact_sum(value, times=copies).alias(name))
    running_total = round_double(exact_sum(name, over=window), places)
    return join_large_summary(df, subtotals.withColumn(name, running_total), keys)
