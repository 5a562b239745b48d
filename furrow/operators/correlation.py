"""Correlations between many column pairs, computed in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline_outer, lit, regr_count

from furrow.functions.columns import record
from furrow.functions.statistics import pearson


def compute_pairwise_correlations(
    df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, str]], places: int
) -> DataFrame:
    """Return one row per key and column pair: the names ``x`` and ``y``, ``n`` and ``pearson_r``.

    ``n`` counts the rows where both columns are non-null; nulls are never treated as zero.
    """
    results = (
        record(x=lit(x), y=lit(y), n=regr_count(x, y), pearson_r=pearson(x, y, places))
        for x, y in pairs
    )
    per_key = df.groupBy(*keys).agg(array(*results).alias("_pairs"))
    return per_key.select(*keys, inline_outer("_pairs"))
