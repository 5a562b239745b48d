"""The silver tables, computed from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from furrow.plans.bronze import landed
from furrow.plans.silver import brands, economy, sales, supply
from furrow.session import run_concurrently
from furrow.sources.tables import read_landed_files, read_table, read_tables


def silver_annual_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fiscal-year sales per market after revisions, with growth and a provisional flag."""
    return sales.annual_sales(read_table(spark, data_dir, "annual_sales"))


def silver_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasonal profiles with calendar months, demand seasons and a cumulative share."""
    return sales.month_profile(read_table(spark, data_dir, "month_profile"))


def silver_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brands ranked within their market, with normalised shares and a domestic flag."""
    return brands.rank_brands(*read_tables(spark, data_dir, "brand_shares", "markets"))


def silver_segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return horsepower-band sales per market and year, with shares, growth and dominant band."""
    return sales.segment_sales(read_table(spark, data_dir, "segment_sales"))


def silver_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production with standard country names, export and retention ratios, yearly rank."""
    return supply.rank_production(
        *read_tables(spark, data_dir, "production", "country_codes")
    )


def silver_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated trade lines with country names and unit values."""
    return supply.trade_flows(
        *read_tables(spark, data_dir, "trade_flows", "country_codes")
    )


def silver_annual_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices and farm income per zone on a yearly spine, with growth rates."""
    return economy.annual_indices(read_table(spark, data_dir, "index_series"))


def silver_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arable land from 1990 onwards for countries in the lookup table."""
    land_use = landed.land_use(read_landed_files(spark, data_dir))
    return economy.arable_land(land_use, read_table(spark, data_dir, "country_codes"))


def silver_unified_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all sales sources in long format, using estimates only where retail data is missing."""
    return sales.unified_sales(
        sales.get_latest_annual_reports(read_table(spark, data_dir, "annual_sales")),
        sales.get_latest_segment_reports(read_table(spark, data_dir, "segment_sales")),
        supply.with_production_country_name(
            *read_tables(spark, data_dir, "production", "country_codes")
        ),
        read_table(spark, data_dir, "markets"),
    )


SILVER_QUERIES = {
    query.__name__: query
    for query in (
        silver_annual_sales,
        silver_month_profile,
        silver_brands,
        silver_segment_sales,
        silver_production,
        silver_trade_flows,
        silver_annual_indices,
        silver_land_use,
        silver_unified_sales,
    )
}


def silver_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return all silver tables as lazy DataFrames, keyed by table name."""
    plans = run_concurrently(
        spark, lambda query: query(spark, data_dir), SILVER_QUERIES.values()
    )
    return dict(zip(SILVER_QUERIES, plans.values()))
