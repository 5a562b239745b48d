"""The three stages of the main refresh: raw CSV to bronze, bronze to silver, silver to gold."""

from collections.abc import Callable, Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from furrow.jobs.settings import DEFAULTS, Settings
from furrow.plans.bronze import landed
from furrow.plans.gold import prices, standings, volumes
from furrow.plans.gold.queries import GOLD_QUERIES
from furrow.plans.silver import brands, economy, sales, supply
from furrow.plans.silver.queries import SILVER_QUERIES
from furrow.sources.lineage import SOURCE_FILE
from furrow.sources.manifest import CsvSource
from furrow.sources.warehouse import StagedLoad, Plans, Warehouse

CSV_TABLES = (
    "trade_flows",
    "index_series",
    "annual_sales",
    "month_profile",
    "brand_shares",
    "segment_sales",
    "production",
)
TABLES = {
    "bronze": (*CSV_TABLES, "land_use"),
    "silver": tuple(SILVER_QUERIES),
    "gold": tuple(GOLD_QUERIES),
}
SILVER_FOR_GOLD = tuple(name for name in SILVER_QUERIES if name != "silver_land_use")

# Validates a layer's staged tables before they are visible to readers; raises to block publishing.
QualityGate = Callable[[Mapping[str, DataFrame]], None]


def validate_and_publish(
    warehouse: Warehouse,
    layer: str,
    loads: Mapping[str, StagedLoad],
    gate: QualityGate | None,
) -> dict[str, int]:
    """Publish staged tables together if they pass the quality gate, and return their row counts."""
    if gate:
        gate(warehouse.read_staged(layer, loads.values()))
    return warehouse.publish(layer, loads)


def load_bronze(
    warehouse: Warehouse,
    manifest: Collection[CsvSource],
    run_time: str,
    landed_files: DataFrame | None = None,
) -> dict[str, int]:
    """Overwrite the bronze tables in the manifest and return their row counts.

    ``land_use`` is also loaded if ``landed_files`` is given.
    """

    def read_source(source: CsvSource) -> DataFrame:
        return source.read(warehouse.spark).withColumn(
            SOURCE_FILE, lit(source.file_name)
        )

    def union_sources(table: str) -> DataFrame:
        source_dfs = (
            read_source(source) for source in manifest if source.table == table
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs
        )

    plans = {source.table: partial(union_sources, source.table) for source in manifest}
    if landed_files is not None:
        plans["land_use"] = partial(landed.land_use, landed_files)
    return warehouse.replace_all("bronze", plans, run_time)


def build_silver(
    warehouse: Warehouse,
    bronze: Mapping[str, DataFrame],
    markets: DataFrame,
    country_codes: DataFrame,
    run_time: str,
    settings: Settings = DEFAULTS,
    gate: QualityGate | None = None,
) -> dict[str, int]:
    """Atomically overwrite the silver tables and return their row counts.

    Land use is built only if it is in ``bronze``. Unified sales is built last because it reads
    the staged tables.
    """
    year_range = settings.first_year, settings.last_year
    plans = {
        "silver_trade_flows": lambda: supply.trade_flows(
            bronze["trade_flows"], country_codes
        ),
        "silver_annual_indices": lambda: economy.annual_indices(
            bronze["index_series"], *year_range
        ),
        "silver_production": lambda: supply.rank_production(
            bronze["production"], country_codes
        ),
        "silver_annual_sales": lambda: sales.annual_sales(bronze["annual_sales"]),
        "silver_segment_sales": lambda: sales.segment_sales(bronze["segment_sales"]),
        "silver_month_profile": lambda: sales.month_profile(bronze["month_profile"]),
        "silver_brands": lambda: brands.rank_brands(bronze["brand_shares"], markets),
    }
    if "land_use" in bronze:
        plans["silver_land_use"] = lambda: economy.arable_land(
            bronze["land_use"], country_codes
        )
    loads = warehouse.stage_all("silver", plans, run_time)

    def build_unified_sales() -> DataFrame:
        sources = ("silver_annual_sales", "silver_segment_sales", "silver_production")
        staged = warehouse.read_staged("silver", [loads[name] for name in sources])
        return sales.unified_sales(*staged.values(), markets)

    loads |= warehouse.stage_all(
        "silver", {"silver_unified_sales": build_unified_sales}, run_time
    )
    return validate_and_publish(warehouse, "silver", loads, gate)


def build_gold(
    warehouse: Warehouse,
    run_time: str,
    settings: Settings = DEFAULTS,
    gate: QualityGate | None = None,
) -> dict[str, int]:
    """Atomically rebuild the gold tables from the silver layer and return their row counts."""
    loads = warehouse.stage_all("gold", gold_plans(warehouse, settings), run_time)
    return validate_and_publish(warehouse, "gold", loads, gate)


def gold_plans(warehouse: Warehouse, settings: Settings = DEFAULTS) -> Plans:
    """Return the plans that build each gold table from the stored silver tables."""
    silver = warehouse.read_all("silver", SILVER_FOR_GOLD)
    unified_sales = silver["silver_unified_sales"]
    return {
        "gold_market_summary": lambda: volumes.market_summary(unified_sales),
        "gold_monthly_demand": lambda: volumes.monthly_demand(
            silver["silver_annual_sales"], silver["silver_month_profile"]
        ),
        "gold_segment_trend": lambda: volumes.segment_trend(
            silver["silver_segment_sales"]
        ),
        "gold_price_vs_sales": lambda: prices.price_vs_sales(
            silver["silver_annual_indices"],
            unified_sales,
            settings.home_country,
            settings.peer_country,
            settings.first_year,
            settings.last_year,
        ),
        "gold_top_exporters": lambda: standings.top_exporters(
            silver["silver_trade_flows"]
        ),
        "gold_brand_share": lambda: standings.brand_share(silver["silver_brands"]),
    }
