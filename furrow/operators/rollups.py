"""Aggregate the same measures at several levels of granularity in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

from furrow.functions.columns import alias_columns

Levels = Mapping[str, Sequence[str]]


def aggregate_by_level(
    df: DataFrame, levels: Levels, measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate ``measures`` once per level; ``levels`` maps a level's name to its dimensions.

    Dimensions outside a row's level are null. The ``level`` column distinguishes these from actual
    null values in a dimension.
    """
    if len({frozenset(level) for level in levels.values()}) < len(levels):
        raise ValueError("Two levels have the same dimensions.")
    dimensions = list(
        dict.fromkeys(name for level in levels.values() for name in level)
    )

    def grouping_id(level: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in level
        )

    label = coalesce(
        *(
            when(F.grouping_id() == grouping_id(level), name)
            for name, level in levels.items()
        )
    )
    return (
        df.groupingSets([list(level) for level in levels.values()], *dimensions)
        .agg(label.alias("level"), *alias_columns(measures))
        .select("level", *dimensions, *measures)
    )
