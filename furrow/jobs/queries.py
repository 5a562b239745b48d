"""Queries that run the jobs against a directory of raw tables, using temporary storage.

Each query writes its tables to a new directory under ``spark.checkpoint.dir`` and reads the
result back from there.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from furrow.jobs import dashboard, exports, feeds, layers, outlook
from furrow.plans.bronze import landed
from furrow.plans.feeds.queries import january_price_vs_sales
from furrow.plans.feeds.summaries import price_correlation
from furrow.plans.gold.queries import gold_market_summary, gold_tables
from furrow.session import create_work_folder
from furrow.sources.inventory import table_inventory
from furrow.sources.lineage import current_run_time
from furrow.sources.tables import read_landed_files, read_table, read_tables
from furrow.sources.warehouse import Warehouse

# Columns whose values depend on which conflicting customs record survives deduplication.
PICKED_COLUMNS = {"silver_trade_flows": ("net_weight_kg", "primary_value_usd")}


def _stored(spark: SparkSession, layer: str, table: str, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(layer, table, df)
    return warehouse.read(layer, table)


def _load_bronze_responses(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    feeds.load_responses(warehouse, read_landed_files(spark, data_dir), feed)
    return warehouse.read("bronze", f"bronze_{feed}_responses")


def _build_silver_warehouse(
    spark: SparkSession, data_dir: str, sources: Iterable[str]
) -> Warehouse:
    """Build the silver layer in a temporary warehouse, using the raw tables as bronze."""

    def read_bronze(name: str) -> DataFrame:
        if name == "land_use":
            return landed.land_use(read_landed_files(spark, data_dir))
        return read_table(spark, data_dir, name)

    warehouse = Warehouse.temporary(spark)
    markets, country_codes = read_tables(spark, data_dir, "markets", "country_codes")
    tables = {name: read_bronze(name) for name in sources}
    layers.build_silver(warehouse, tables, markets, country_codes, current_run_time())
    return warehouse


def bronze_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed land-use CSV files into a typed bronze table."""
    warehouse = Warehouse.temporary(spark)
    landed_files = read_landed_files(spark, data_dir)
    layers.load_bronze(warehouse, [], current_run_time(), landed_files)
    return warehouse.read("bronze", "land_use").drop("_ingested_at", "_bronze_layer")


def bronze_trade_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records from the landed trade responses and report any skipped responses."""
    return _load_bronze_responses(spark, data_dir, "trade")


def bronze_series_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed price observations since 2000 and report any skipped responses."""
    return _load_bronze_responses(spark, data_dir, "series")


def value_chain_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed value-chain files using header column names and schema inference."""
    value_chain = landed.value_chain(read_landed_files(spark, data_dir))
    return _stored(spark, "gold", "value_chain_inferred_load", value_chain)


def price_correlation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the correlation between January equipment prices and annual sales for each zone."""
    summary = price_correlation(january_price_vs_sales(spark, data_dir))
    return _stored(spark, "gold", "price_correlation_summary", summary)


def silver_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine silver tables and return their row, column and null counts."""
    warehouse = _build_silver_warehouse(spark, data_dir, layers.TABLES["bronze"])
    inventory = table_inventory(
        warehouse, "silver", layers.TABLES["silver"], PICKED_COLUMNS
    )
    return inventory.drop("status")


def gold_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six gold tables from stored silver and return their row, column and null counts."""
    warehouse = _build_silver_warehouse(spark, data_dir, layers.CSV_TABLES)
    layers.build_gold(warehouse, current_run_time())
    return table_inventory(warehouse, "gold", layers.TABLES["gold"]).drop("status")


def gold_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gold tables as JSON and count the non-null values in each exported column."""
    tables = gold_tables(spark, data_dir)
    return exports.column_coverage(
        exports.export_json(spark, tables, create_work_folder(spark, "json"))
    )


def forecast_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the forecast reports as CSV and read back the ensemble totals."""
    return exports.export_forecasts(spark, data_dir, create_work_folder(spark, "csv"))[
        "forecast_total"
    ]


def country_forecast_from_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the market summary as CSV and build country and world forecasts from it."""
    output_dir = create_work_folder(spark, "csv")
    outlook.export_summary(gold_market_summary(spark, data_dir), output_dir)
    return outlook.forecast_from_export(spark, output_dir)


def dashboard_views_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the five dashboard views with fixed control values and return their key metrics."""
    controls = dashboard.Controls(
        2015, 2022, ["<40HP", "100+HP"], model="quadratic", horizon=5
    )
    warehouse = Warehouse.temporary(spark)
    dashboard.refresh_views(warehouse, data_dir, controls)
    return dashboard.read_view_metrics(warehouse)
