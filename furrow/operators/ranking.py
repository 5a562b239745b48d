"""Ranks, medians, top-k and row numbers, computed without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    first,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    shiftright,
    signum,
    spark_partition_id,
    zeroifnull,
)

from furrow.functions.columns import ColumnOrName
from furrow.functions.numeric import as_double, exact_sum, percent_of
from furrow.operators.joins import join_large_summary, join_summary
from furrow.session import materialize


def _count_preceding_rows(by: Sequence[str], order: ColumnOrName) -> Column:
    """Count the preceding rows in the group, weighting each row by ``_rows``."""
    preceding = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("_rows").over(preceding), lit(0))


def _rank_distinct_values(
    counts: DataFrame, by: Sequence[str], value: str, bucket: Column
) -> DataFrame:
    """Add ``_rank`` and the group's ``_total`` to distinct values with ``_rows`` counts.

    The rank counts the rows in higher value buckets plus the preceding rows in the same bucket,
    so no window partition holds more than one bucket's values or one group's buckets.
    """
    counts = counts.withColumn("_bucket", bucket)
    keys = [*by, "_bucket"]
    buckets = counts.groupBy(*keys).agg(
        F.sum("_rows").alias("_rows"), exact_sum(value, times="_rows").alias("_sum")
    )
    offsets = buckets.select(
        *keys,
        _count_preceding_rows(by, desc_nulls_last("_bucket")).alias("_offset"),
        exact_sum("_sum", over=Window.partitionBy(*by)).alias("_total"),
    )
    local_ranks = counts.withColumn(
        "_ahead", _count_preceding_rows(keys, desc_nulls_last(value))
    )
    rank = col("_offset") + col("_ahead") + 1
    return join_large_summary(local_ranks, offsets, keys).withColumn("_rank", rank)


def rank_within(
    df: DataFrame, by: Sequence[str], value: str, name: str, bucket_width: float = 2**14
) -> DataFrame:
    """Rank integers within a few very large groups: descending, gaps after ties, nulls last."""
    counts = df.groupBy(*by, value).agg(count("*").alias("_rows"))
    ranks = _rank_distinct_values(counts, by, value, floor(col(value) / bucket_width))
    keys = [*by, value]
    return join_large_summary(df, ranks.select(*keys, col("_rank").alias(name)), keys)


def compute_value_ranks_and_shares(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    rank: str,
    share: str,
    places: int = 2,
    copies: str | None = None,
) -> DataFrame:
    """Return each distinct value's rank (descending, nulls last) and share of the total per group.

    ``copies`` is an optional row weight column. Buckets are logarithmic, about 0.1% wide, so the
    values of a skewed group spread across tasks at any scale. Join the result back with
    ``join_large_summary``.
    """
    row_count = F.sum(copies) if copies else count("*")
    # The offset exceeds the logarithm of any double, so buckets preserve the order of the values.
    magnitude = floor(1000 * (zeroifnull(log(F.abs(as_double(value)))) + 1000))
    counts = df.groupBy(*by, value).agg(row_count.alias("_rows"))
    return _rank_distinct_values(
        counts, by, value, signum(value).cast("int") * magnitude
    ).select(
        *by,
        value,
        col("_rank").alias(rank),
        percent_of(value, "_total", places).alias(share),
    )


def compute_group_medians(
    df: DataFrame, by: Sequence[str], value: str, bucket_width: float = 2**10
) -> DataFrame:
    """Return each group's value count ``n``, lower ``median`` and count at or above it (``reach``).

    Bucket counts locate the median's bucket, then value counts within that bucket locate the
    median. Unlike quantile sketches of a skewed group, these counts are never merged in one task.
    """

    def find_median_row(counts: DataFrame, order_col: str) -> DataFrame:
        above = col("_above")
        half = shiftright("n", 1)
        ranked = counts.withColumn(
            "_above", above + _count_preceding_rows(by, desc(order_col))
        )
        return ranked.where((above <= half) & (half < above + col("_rows")))

    row_count = count("*").alias("_rows")
    keys = [*by, "_bucket"]
    rows = df.dropna(subset=value).withColumn(
        "_bucket", floor(col(value) / bucket_width)
    )
    totals = {"n": F.sum("_rows").over(Window.partitionBy(*by)), "_above": lit(0)}
    buckets = find_median_row(
        rows.groupBy(*keys).agg(row_count).withColumns(totals), "_bucket"
    )
    candidates = join_summary(rows, buckets.drop("_rows"), keys, "inner")
    return find_median_row(
        candidates.groupBy(*by, "n", "_above", value).agg(row_count), value
    ).select(
        *by,
        "n",
        col(value).alias("median"),
        (col("_above") + col("_rows")).alias("reach"),
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    name: str = "position",
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked. Each task shuffles only its local top rows."""
    rank_expr = F.rank() if keep_ties else row_number()
    ranked = df.withColumn(
        name, rank_expr.over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.where(col(name) <= k)


def top_k_in_latest_period(
    df: DataFrame,
    period: str,
    order: Sequence[ColumnOrName],
    k: int,
    name: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of the latest period, ranked, in one pass over ``df``."""
    order = [desc(period), *order]
    top_k = df.where(col(period).isNotNull()).orderBy(*order).limit(k)
    window = Window.orderBy(*order)
    ranked = top_k.withColumns(
        {name: row_number().over(window), "_latest": first(period).over(window)}
    )
    return ranked.where(col(period) == col("_latest")).drop("_latest")


def flag_top_n(
    df: DataFrame, volumes: DataFrame, entity: str, value: str, n: int, name: str
) -> DataFrame:
    """Flag the rows of the ``n`` entities with the largest total ``value`` in ``volumes``.

    Ties are broken by ``entity`` in ascending order. At most ``n`` rows are broadcast.
    """
    totals = volumes.groupBy(entity).agg(F.sum(value).alias(value))
    top_n = (
        totals.orderBy(desc(value), entity)
        .limit(n)
        .select(entity, lit(True).alias(name))
    )
    return df.join(broadcast(top_n), entity, "left").fillna({name: False})


def with_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], name: str = "position"
) -> DataFrame:
    """Add a global, 1-based row number in the given order, using a range-partitioned sort.

    The input partition ID is the last sort key, which spreads tied rows across many ranges.
    Range bounds are sampled, so the sorted rows are materialized before the ranges are counted.
    The broadcast offsets have one row per range.
    """
    sorted_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_id"),
        ),
        "sorted",
    )
    offsets = (
        sorted_df.groupBy("_range")
        .agg(count("*").alias("_rows"), F.min("_id").alias("_first"))
        .select(
            "_range",
            (_count_preceding_rows([], "_range") - col("_first") + 1).alias("_offset"),
        )
    )
    position = (col("_id") + col("_offset")).alias(name)
    return sorted_df.join(broadcast(offsets), "_range").select(position, *df.columns)
