"""Feed refresh: build the BI tables from fiscal and monthly CSVs and landed JSON responses."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from furrow.jobs.settings import DEFAULTS, Settings
from furrow.plans.bronze import landed
from furrow.plans.feeds import cleaning, summaries
from furrow.plans.markets import with_market
from furrow.session import run_jobs_concurrently
from furrow.sources.inventory import table_inventory
from furrow.sources.lineage import layers_between
from furrow.sources.manifest import build_csv_manifest
from furrow.sources.tables import read_landed_files, read_table
from furrow.sources.warehouse import REPORTS, Warehouse

log = logging.getLogger(__name__)

CSV_TABLES = ("fiscal_sales", "monthly_sales")
TABLES = {
    "bronze": (*CSV_TABLES, "bronze_trade_responses", "bronze_series_responses"),
    "silver": (
        "clean_fiscal_sales",
        "clean_monthly_sales",
        "estimate_monthly_sales",
        "clean_trade",
        "clean_price_index",
    ),
    "gold": (
        "market_growth",
        "seasonality_vs_year",
        "segment_share_by_year",
        "january_price_vs_sales",
        "price_correlation_summary",
        "latest_top_exporters",
        "value_chain_inferred_load",
    ),
}
RESPONSE_FEEDS = {"trade": landed.trade_responses, "series": landed.series_responses}


def load_responses(warehouse: Warehouse, landed_files: DataFrame, feed: str) -> None:
    """Overwrite a JSON feed's bronze table and its report of skipped responses."""
    table = f"bronze_{feed}_responses"
    report = f"skipped_{feed}_responses"
    _, skipped_count = run_jobs_concurrently(
        warehouse.spark,
        lambda: warehouse.replace("bronze", table, RESPONSE_FEEDS[feed](landed_files)),
        lambda: warehouse.replace(
            REPORTS, report, landed.skipped_responses(landed_files, feed)
        ),
    )
    if skipped_count:
        log.warning(
            "Skipped %d %s responses: %s",
            skipped_count,
            feed,
            warehouse.path(REPORTS, report),
        )


def load_bronze(warehouse: Warehouse, input_dir: str, landed_files: DataFrame) -> None:
    """Overwrite the bronze tables for both CSV sources and both JSON feeds."""
    manifest = build_csv_manifest(input_dir, CSV_TABLES)
    sources = {
        source.table: partial(source.read, warehouse.spark) for source in manifest
    }
    run_jobs_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_all("bronze", sources),
        lambda: load_responses(warehouse, landed_files, "trade"),
        lambda: load_responses(warehouse, landed_files, "series"),
    )


def build_silver(
    warehouse: Warehouse, markets: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Rebuild the cleaned feed tables from the stored bronze tables."""
    fiscal, monthly, trade, series = warehouse.read_all(
        "bronze", TABLES["bronze"]
    ).values()
    clean_fiscal = with_market(
        cleaning.fiscal_sales(fiscal, settings.product), markets, "country"
    )
    clean_monthly = cleaning.monthly_sales(monthly)
    plans = {
        "clean_fiscal_sales": lambda: clean_fiscal,
        "clean_monthly_sales": lambda: with_market(clean_monthly, markets, "country"),
        "estimate_monthly_sales": lambda: cleaning.monthly_estimates(clean_fiscal),
        "clean_trade": lambda: cleaning.trade(trade),
        "clean_price_index": lambda: cleaning.price_index(series),
    }
    warehouse.replace_all("silver", plans)


def build_gold(
    warehouse: Warehouse,
    markets: DataFrame,
    landed_files: DataFrame,
    settings: Settings = DEFAULTS,
) -> None:
    """Rebuild the BI tables from the silver layer and the value chain table from landed files."""
    silver = warehouse.read_all("silver", TABLES["silver"])
    fiscal, monthly, estimates, trade, prices = silver.values()
    focus_year = settings.focus_year
    plans = {
        "market_growth": lambda: summaries.market_growth(fiscal, monthly, markets),
        "seasonality_vs_year": lambda: summaries.seasonality_vs_year(
            estimates, focus_year
        ),
        "segment_share_by_year": lambda: summaries.segment_share_by_year(
            monthly, markets
        ),
        "january_price_vs_sales": lambda: summaries.january_prices(
            prices, monthly, markets
        ),
        "latest_top_exporters": lambda: summaries.latest_top_exporters(trade),
        "value_chain_inferred_load": lambda: landed.value_chain(landed_files),
    }
    loads = warehouse.stage_all("gold", plans)
    (price_vs_sales,) = warehouse.read_staged(
        "gold", [loads["january_price_vs_sales"]]
    ).values()
    correlation_plans = {
        "price_correlation_summary": lambda: summaries.price_correlation(price_vs_sales)
    }
    warehouse.publish("gold", loads | warehouse.stage_all("gold", correlation_plans))


def run_feed_refresh(
    warehouse: Warehouse,
    input_dir: str,
    first_stage: str = "bronze",
    last_stage: str = "gold",
    *,
    table_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run ``first_stage`` through ``last_stage`` and return an inventory of the tables written.

    CSV sources are read from ``input_dir``. The Parquet tables ``landed_files`` and ``markets``
    are read from ``table_dir``, which defaults to ``input_dir``.
    """
    spark = warehouse.spark
    table_dir = table_dir or input_dir
    stages = layers_between(first_stage, last_stage)
    landed_files = read_landed_files(spark, table_dir)
    markets = read_table(spark, table_dir, "markets")
    if "bronze" in stages:
        load_bronze(warehouse, input_dir, landed_files)
    if "silver" in stages:
        build_silver(warehouse, markets, settings)
    if "gold" in stages:
        build_gold(warehouse, markets, landed_files, settings)
    inventories = (
        table_inventory(warehouse, layer, TABLES[layer]).select(
            lit(layer).alias("layer"), "*"
        )
        for layer in stages
    )
    return reduce(DataFrame.union, inventories)
