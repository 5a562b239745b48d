"""Lineage columns that record the run and source file of each stored row."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SOURCE_FILE = "_source_file"
RUN_TIME_COLUMNS = {
    "bronze": "_ingested_at",
    "silver": "_transformed_at",
    "gold": "_aggregated_at",
}
LAYERS = tuple(RUN_TIME_COLUMNS)


def layers_between(first: str, last: str) -> tuple[str, ...]:
    """Return the layers from ``first`` to ``last`` inclusive, in build order."""
    if first not in LAYERS or last not in LAYERS[LAYERS.index(first) :]:
        raise ValueError(
            f"There is no run from {first!r} to {last!r}; the order is {LAYERS}."
        )
    return LAYERS[LAYERS.index(first) : LAYERS.index(last) + 1]


def current_run_time() -> str:
    """Return the current UTC time in the ISO 8601 format used by lineage columns."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def without_lineage(df: DataFrame) -> DataFrame:
    """Drop the lineage columns of every layer."""
    flag_cols = (f"_{layer}_layer" for layer in LAYERS)
    return df.drop(SOURCE_FILE, *RUN_TIME_COLUMNS.values(), *flag_cols)


def with_lineage(df: DataFrame, layer: str, run_time: str) -> DataFrame:
    """Add a layer's run time and flag columns. Silver and gold replace any existing lineage."""
    base_df = df if layer == "bronze" else without_lineage(df)
    return base_df.withColumns(
        {RUN_TIME_COLUMNS[layer]: lit(run_time), f"_{layer}_layer": lit(True)}
    )
