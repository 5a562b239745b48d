"""Table statistics and load history reports for a warehouse."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lag, lit, when

from furrow.functions.windows import series_window
from furrow.operators.revisions import latest_per_key
from furrow.sources.tables import literal_table
from furrow.sources.warehouse import Warehouse


def table_inventory(
    warehouse: Warehouse,
    layer: str,
    tables: Sequence[str],
    uncounted: Mapping[str, Collection[str]] | None = None,
) -> DataFrame:
    """Return ``status``, ``row_count``, ``column_count`` and ``null_cells`` per stored table.

    An unreadable table has status ``FAIL`` and a row count of -1. ``uncounted`` maps table names
    to columns excluded from the null count. All tables are profiled in one Spark job.
    """
    available = warehouse.read_available(layer, tables)

    def count_nulls_per_row(table: str) -> DataFrame:
        excluded_cols = (uncounted or {}).get(table, ())
        null_flags = [
            f"bigint(`{c}` IS NULL)"
            for c in available[table].columns
            if c not in excluded_cols
        ]
        return available[table].select(
            lit(tables.index(table)), lit(1), expr(" + ".join(null_flags) or "0")
        )

    # Seed one row per table so that empty and unreadable tables still appear in the result.
    seed_df = literal_table(
        warehouse.spark,
        [
            (i, 0, 0) if table in available else (i, -1, None)
            for i, table in enumerate(tables)
        ],
        "at int, row_count bigint, null_cells bigint",
    )
    column_counts = [
        len(available[table].columns) if table in available else None
        for table in tables
    ]
    totals_df = (
        reduce(DataFrame.union, map(count_nulls_per_row, available), seed_df)
        .groupBy("at")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_cells").alias("null_cells"),
        )
    )
    return totals_df.select(
        get(lit(list(tables)), "at").alias("table_name"),
        when(col("row_count") < 0, "FAIL").otherwise("OK").alias("status"),
        "row_count",
        get(lit(column_counts), "at").cast("int").alias("column_count"),
        "null_cells",
    )


def latest_loads(warehouse: Warehouse, layer: str, tables: Sequence[str]) -> DataFrame:
    """Return each table's latest load and previous row count, or nulls if it has no history."""
    history_df = warehouse.history(layer).withColumn(
        "previous_rows",
        lag("num_output_rows").over(series_window(["table_name"], "version")),
    )
    requested_df = literal_table(
        warehouse.spark, [(table,) for table in tables], "table_name string"
    )
    latest_df = latest_per_key(history_df, ["table_name"], "version")
    return requested_df.join(latest_df, "table_name", "left").select(
        "table_name",
        "version",
        "operation",
        "num_output_rows",
        "previous_rows",
        "num_files",
        "written_at",
    )
