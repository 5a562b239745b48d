"""Maintain running totals of customs lines and dealer returns in warehouse tables.

Each micro-batch is merged idempotently, so it is safe to replay after a restart.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery

from furrow.functions.numeric import split_exact_parts, combine_exact_parts
from furrow.operators.joins import join_summary
from furrow.plans.feeds import cleaning
from furrow.plans.silver.supply import TRADE_LINE_KEYS
from furrow.sources.upsert import KeyedTable
from furrow.sources.warehouse import Warehouse
from furrow.streaming.landing import start


def trade_totals(warehouse: Warehouse) -> KeyedTable:
    """Return the table of deduplicated customs line totals per year, reporter and flow."""
    return KeyedTable(
        warehouse,
        "gold",
        "trade_totals",
        schema=(
            "year int, reporter_code bigint, flow_code string, trade_records bigint, "
            "total_fob_value_usd double, total_qty bigint, "
            "_decimals decimal(38,9), _huge double, _batch bigint"
        ),
        keys=["year", "reporter_code", "flow_code"],
        version="_batch",
        partition_by="year",
    )


def segment_totals(warehouse: Warehouse) -> KeyedTable:
    """Return the table of year-to-date sales per market and horsepower band."""
    return KeyedTable(
        warehouse,
        "gold",
        "segment_totals",
        schema=(
            "market_id bigint, year int, hp_category string, return_count bigint, "
            "units_sold bigint, latest_month int"
        ),
        keys=["market_id", "year", "hp_category"],
        version="return_count",
        partition_by="year",
    )


@contextmanager
def _cache_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch, since a merge reads it twice and streaming state must update only once."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _deduplicate_stream(lines: DataFrame) -> DataFrame:
    """Emit each customs line only in its first micro-batch. Requires ``update`` output mode.

    Streaming ``dropDuplicates`` has no map-side combine, so a heavily duplicated key would skew
    one task. An aggregation has one, and a line is new if it has only one distinct batch timestamp.
    """
    timestamped_df = lines.withColumn("batch_time", current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        timestamped_df.groupBy(*TRADE_LINE_KEYS)
        .agg(is_new.alias("is_new"))
        .where("is_new")
    )


def keep_trade_totals(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update the trade totals, ignoring duplicate lines however late they arrive.

    Each total stores the ID of the last batch applied to it, so replays are not double-counted.
    """
    table = trade_totals(warehouse)

    def aggregate_totals(df: DataFrame) -> DataFrame:
        sum_columns = ("trade_records", "total_qty", "_decimals", "_huge")
        totals_df = df.groupBy(*table.keys).agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.max("_batch").alias("_batch")
        )
        total_value = combine_exact_parts(col("_decimals"), col("_huge"))
        return totals_df.withColumn("total_fob_value_usd", total_value)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        decimal_part, overflow_part = split_exact_parts("fob_value_usd")
        measures = {
            "total_qty": col("qty"),
            "_decimals": decimal_part,
            "_huge": overflow_part,
        }
        tagged_df = batch.withColumns(
            {"trade_records": lit(1), "_batch": lit(batch_id)}
        )
        with _cache_batch(
            aggregate_totals(tagged_df.withColumns(measures))
        ) as increments_df:

            def apply_increments(stored_df: DataFrame) -> DataFrame:
                applied_keys_df = stored_df.where(col("_batch") == batch_id).select(
                    *table.keys
                )
                return aggregate_totals(
                    stored_df.unionByName(
                        join_summary(increments_df, applied_keys_df, table.keys, "anti")
                    )
                )

            table.merge(increments_df, apply_increments)

    writer = (
        _deduplicate_stream(lines)
        .writeStream.outputMode("update")
        .foreachBatch(merge_batch)
    )
    return [start(writer, warehouse, "trade_totals", interval)]


def keep_segment_totals(
    returns: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update the segment totals. A late return counts toward its reporting year.

    Spark keeps the totals in its state store and emits those updated by each batch. The return
    count increases monotonically, so it serves as the version column.
    """
    table = segment_totals(warehouse)

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        with _cache_batch(batch) as changes_df:
            table.upsert(changes_df)

    totals_df = (
        cleaning.monthly_sales(returns)
        .groupBy(*table.keys)
        .agg(
            count("*").alias("return_count"),
            F.sum("units_sold").alias("units_sold"),
            F.max(when(col("month").between(1, 12), col("month"))).alias(
                "latest_month"
            ),
        )
    )
    writer = totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return [start(writer, warehouse, "segment_totals", interval)]
