"""Pivot and unpivot between wide and long formats."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from furrow.functions.columns import (
    ColumnOrName,
    alias_columns,
    record,
    explode_records,
)


def unpivot_segments(
    df: DataFrame,
    ids: Sequence[str],
    segments: Mapping[str, ColumnOrName],
    label: str,
    value: str,
) -> DataFrame:
    """Unpivot to one row per entry of ``segments``, which maps labels to columns. Nulls are kept.

    Unlike ``DataFrame.unpivot``, this preserves the input partitioning for a later window or join.
    """
    structs = (
        record(**{label: lit(name), value: column}) for name, column in segments.items()
    )
    return df.select(*ids, explode_records(structs))


def pivot_entities(
    df: DataFrame,
    by: Sequence[str],
    entity: str,
    value: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Sum ``value`` into one column per listed entity; ``columns`` maps names to entities.

    Conditional sums need one shuffle where ``pivot`` needs two.
    """
    agg_exprs = {
        name: F.sum(when(col(entity) == pivot_value, col(value)))
        for name, pivot_value in columns.items()
    }
    return df.groupBy(*by).agg(*alias_columns(agg_exprs))
