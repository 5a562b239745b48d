"""Stream landed trade responses into the cleaned trade table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from furrow.functions.numeric import exact_sum
from furrow.plans.bronze import landed
from furrow.plans.feeds import cleaning
from furrow.sources.warehouse import REPORTS, Warehouse
from furrow.streaming.landing import start

RECORDS_TABLE = ("silver", "streamed_trade")
SKIPPED_TABLE = (REPORTS, "streamed_trade_skipped")


def load_trade_responses(
    landed_files: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> list[StreamingQuery]:
    """Append cleaned records to one table and skipped responses to another.

    The file sink commits each batch to its own log, giving exactly-once writes across restarts.
    """
    outputs = {
        RECORDS_TABLE: cleaning.trade(
            landed.trade_responses(landed_files), keep=["file_id"]
        ),
        SKIPPED_TABLE: landed.skipped_responses(landed_files, "trade"),
    }
    queries = []
    for (layer, table), df in outputs.items():
        path = warehouse.path(layer, table)
        warehouse.register(layer, table, path, df.schema)
        writer = df.writeStream.format("parquet").option("path", path)
        queries.append(start(writer, warehouse, table, interval))
    return queries


def summarise_loads_per_file(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total trade value loaded from each response file."""
    reader = warehouse.spark.read.schema("file_id bigint, trade_value_usd double")
    return (
        reader.parquet(warehouse.path(*RECORDS_TABLE))
        .groupBy("file_id")
        .agg(
            count("*").alias("rows_written"),
            exact_sum("trade_value_usd").alias("trade_value_usd"),
        )
    )
