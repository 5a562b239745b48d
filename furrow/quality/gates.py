"""Quality gates for the silver and gold layers. Reported table names omit the layer prefix."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from furrow.plans.gold.volumes import WORLD_ROW
from furrow.quality.checks import (
    in_range,
    min_rows,
    no_nulls,
    positive,
    run_checks,
    subtotals,
    sums_to_100,
    totals_match,
)

# Minimum year, month and brand counts, and the allowed deviation of share totals from 100.
MIN_YEARS, MIN_MONTHS, MIN_BRANDS = 20, 12, 5
MONTH_SUM_TOLERANCE = 0.5
BRAND_SUM_TOLERANCE = 1.0


def _strip_layer_prefix(
    tables: Mapping[str, DataFrame], layer: str
) -> dict[str, DataFrame]:
    return {name.removeprefix(f"{layer}_"): df for name, df in tables.items()}


def silver_gate(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the report for the 22 checks that silver must pass before promotion to gold."""
    checks = {
        "annual_sales": [
            min_rows(MIN_YEARS),
            *no_nulls("calendar_year", "total_units_sold"),
        ],
        "month_profile": [
            min_rows(MIN_MONTHS),
            sums_to_100("avg_share_pct", ["market_id"], MONTH_SUM_TOLERANCE),
        ],
        "brands": [
            min_rows(MIN_BRANDS),
            sums_to_100("market_share_2023_pct", ["market_id"], BRAND_SUM_TOLERANCE),
        ],
        "segment_sales": [
            min_rows(10),
            *no_nulls("year", "total_units"),
            in_range("under_40hp_share_pct"),
        ],
        "production": [min_rows(15)],
        "trade_flows": [min_rows(100)],
        "annual_indices": [min_rows(20), *no_nulls("year", "avg_farm_equip_ppi")],
        "land_use": [min_rows(50)],
        "unified_sales": [
            min_rows(50),
            *no_nulls("year", "country", "units_sold"),
            positive("units_sold"),
        ],
    }
    return run_checks(spark, _strip_layer_prefix(tables, "silver"), checks)


def gold_gate(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the report for gold's 24 blocking checks and two warning-only reconciliations."""
    checks = {
        "market_summary": [
            min_rows(50),
            *no_nulls("year", "country", "units_sold"),
            in_range("country_share_pct"),
            subtotals(
                "units_sold", ["year"], col("data_type") == WORLD_ROW["data_type"]
            ),
        ],
        "monthly_demand": [
            min_rows(200),
            *no_nulls("fiscal_year", "fiscal_month", "estimated_monthly_units"),
            positive("estimated_monthly_units"),
        ],
        "segment_trend": [min_rows(40), *no_nulls("year", "hp_category", "units_sold")],
        "price_vs_sales": [min_rows(20), *no_nulls("year")],
        "top_exporters": [
            min_rows(10),
            *no_nulls("reporter_name", "export_rank", "total_fob_value_usd"),
            totals_match("total_fob_value_usd", col("summary_type") == "cumulative"),
        ],
        "brand_share": [
            min_rows(MIN_BRANDS),
            *no_nulls("brand", "market_share_rank"),
            in_range("market_share_2023_pct_norm"),
        ],
    }
    return run_checks(spark, _strip_layer_prefix(tables, "gold"), checks)
