"""Gold tables and headline KPIs, computed from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from furrow.plans.gold import headlines, prices, standings, volumes
from furrow.plans.silver import queries as silver
from furrow.plans.silver.sales import with_month_and_season, get_latest_annual_reports
from furrow.session import run_concurrently
from furrow.sources.tables import read_table, read_tables


def gold_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly volume, world share, growth and 5-year CAGR per country, plus a world row."""
    return volumes.market_summary(silver.silver_unified_sales(spark, data_dir))


def gold_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each market's fiscal-year sales to months using its seasonal profile."""
    month_profile = with_month_and_season(read_table(spark, data_dir, "month_profile"))
    return volumes.monthly_demand(
        silver.silver_annual_sales(spark, data_dir), month_profile
    )


def gold_segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, share and growth per market, year and horsepower band."""
    return volumes.segment_trend(silver.silver_segment_sales(spark, data_dir))


def gold_price_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each zone's yearly prices and farm income to home and peer country sales."""
    return prices.price_vs_sales(
        silver.silver_annual_indices(spark, data_dir),
        silver.silver_unified_sales(spark, data_dir),
    )


def gold_top_exporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank exporting countries by value, per year and across all years."""
    trade_flows, country_codes = read_tables(
        spark, data_dir, "trade_flows", "country_codes"
    )
    return standings.top_exporters_from_raw(trade_flows, country_codes)


def gold_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's brands with cumulative shares, tiers and horsepower labels."""
    return standings.brand_share_from_raw(
        *read_tables(spark, data_dir, "brand_shares", "markets")
    )


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for the latest world totals, top five countries, peak month and top exporter."""
    return headlines.headline_cards(
        gold_market_summary(spark, data_dir),
        get_latest_annual_reports(read_table(spark, data_dir, "annual_sales")),
        read_table(spark, data_dir, "month_profile"),
        gold_top_exporters(spark, data_dir),
    )


def price_sales_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate home and peer country sales with each zone's prices and farm income."""
    return prices.sales_correlations(gold_price_vs_sales(spark, data_dir))


GOLD_QUERIES = {
    query.__name__: query
    for query in (
        gold_market_summary,
        gold_monthly_demand,
        gold_segment_trend,
        gold_price_vs_sales,
        gold_top_exporters,
        gold_brand_share,
    )
}


def gold_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return all gold tables as lazy DataFrames, keyed by table name."""
    plans = run_concurrently(
        spark, lambda query: query(spark, data_dir), GOLD_QUERIES.values()
    )
    return dict(zip(GOLD_QUERIES, plans.values()))
