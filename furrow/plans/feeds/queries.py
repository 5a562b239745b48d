"""Feed table queries, computed from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from furrow.plans.bronze import landed
from furrow.plans.feeds import cleaning, summaries
from furrow.plans.markets import with_market
from furrow.sources.tables import read_landed_files, read_table, read_tables


def _load_fiscal_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fiscal_sales(read_table(spark, data_dir, "fiscal_sales"))


def clean_fiscal_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hauler sales from the fiscal-year feed, with parsed years and units."""
    markets = read_table(spark, data_dir, "markets")
    return with_market(_load_fiscal_sales(spark, data_dir), markets, "country")


def clean_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly dealer sales with standard band codes, a date and a country."""
    raw_sales, markets = read_tables(spark, data_dir, "monthly_sales", "markets")
    return with_market(cleaning.monthly_sales(raw_sales), markets, "country")


def estimate_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate fiscal-year totals to months using fixed weights and add the crop season."""
    return cleaning.monthly_estimates(clean_fiscal_sales(spark, data_dir))


def clean_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed trade records that have a positive value."""
    return cleaning.trade(landed.trade_responses(read_landed_files(spark, data_dir)))


def clean_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed price observations since 2000 that have a positive value."""
    return cleaning.price_index(
        landed.series_responses(read_landed_files(spark, data_dir))
    )


def market_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly volume and growth per market from both sales feeds."""
    raw_sales, markets = read_tables(spark, data_dir, "monthly_sales", "markets")
    return summaries.market_growth(
        _load_fiscal_sales(spark, data_dir), cleaning.monthly_sales(raw_sales), markets
    )


def seasonality_vs_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's average estimated sales per month with the same month of 2023."""
    return summaries.seasonality_vs_year(
        cleaning.monthly_estimates(_load_fiscal_sales(spark, data_dir))
    )


def segment_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dealer sales by year, band and country, with their share of the yearly total."""
    raw_sales, markets = read_tables(spark, data_dir, "monthly_sales", "markets")
    return summaries.segment_share_by_year(cleaning.monthly_sales(raw_sales), markets)


def january_price_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each zone's January equipment price to its yearly unit sales."""
    raw_sales, markets = read_tables(spark, data_dir, "monthly_sales", "markets")
    return summaries.january_prices(
        clean_price_index(spark, data_dir), cleaning.monthly_sales(raw_sales), markets
    )


def latest_top_exporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 exporters by value for the latest year in the trade feed."""
    return summaries.latest_top_exporters(clean_trade(spark, data_dir))
