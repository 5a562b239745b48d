"""Join a large DataFrame to a lookup table or to its own aggregates.

None of these joins forces a broadcast. Spark broadcasts the small side when its size allows;
otherwise it shuffles both sides, and adaptive query execution splits skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from furrow.functions.columns import alias_columns


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join an aggregate to ``df`` on ``keys`` with null-safe equality, matching ``groupBy``.

    The null-safe condition also forces a separate shuffle of the aggregate. Without it, Spark would
    reuse the aggregate's partitioning and could no longer split a hot key.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(summary.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_large_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``join_summary`` as a sort-merge join, for an aggregate that grows with ``df``.

    Such tables compress so well that Spark would underestimate their size and collect millions of
    rows on the driver to broadcast them.
    """
    return join_summary(df, summary.hint("merge"), keys, how)


def lookup(
    df: DataFrame, table: DataFrame, on: Mapping[str, str], columns: Mapping[str, str]
) -> DataFrame:
    """Left join columns from a lookup table with unique keys; unmatched rows get nulls.

    ``on`` and ``columns`` map names in the result to names in ``table``, so one table can be looked
    up in several roles.
    """
    return df.join(table.select(*alias_columns({**on, **columns})), list(on), "left")
