"""The standard views of each BI table, computed from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from furrow.functions.labels import surrogate_key
from furrow.plans.bronze import landed
from furrow.plans.feeds import queries as feeds
from furrow.plans.measures import explores
from furrow.plans.silver.sales import get_latest_annual_reports
from furrow.sources.tables import read_landed_files, read_table, read_tables


def _with_row_key(df: DataFrame, *dimensions: str) -> DataFrame:
    """Insert surrogate key ``pk`` before the measures, concatenating ``dimensions`` in order."""
    columns = df.columns
    first_measure_idx = 1 + len(dimensions)
    row_key = surrogate_key(*dimensions).alias("pk")
    return df.select(
        *columns[:first_measure_idx], row_key, *columns[first_measure_idx:]
    )


def market_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly market volumes by country, by year and by both."""
    levels = {
        "country": ["country"],
        "year": ["year"],
        "country_year": ["country", "year"],
    }
    return explores.market_measures(feeds.market_growth(spark, data_dir), levels)


def seasonality_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate seasonality across all markets by crop season and by month."""
    levels = {"season": ["season"], "month": ["season", "month_num"]}
    measures = explores.seasonality_measures(
        feeds.seasonality_vs_year(spark, data_dir), levels
    )
    return _with_row_key(measures, "month_num", "season")


def segment_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by horsepower band, by year and by both."""
    levels = {
        "segment": ["segment_label"],
        "year": ["year"],
        "segment_year": ["segment_label", "year"],
    }
    return explores.segment_measures(
        feeds.segment_share_by_year(spark, data_dir), levels
    )


def price_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate equipment prices and sales by zone and by year."""
    levels = {"zone": ["zone_id"], "year": ["year"]}
    return explores.price_measures(
        feeds.january_price_vs_sales(spark, data_dir), levels
    )


def exporter_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-country and combined totals for the top exporters, with display text."""
    levels = {"country": ["exporter_country", "data_year"], "year": ["data_year"]}
    measures = explores.exporter_measures(
        feeds.latest_top_exporters(spark, data_dir), levels
    )
    return _with_row_key(measures, "exporter_country", "data_year")


def value_chain_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum margins and count stages by zone and by stage."""
    stages = landed.value_chain(read_landed_files(spark, data_dir))
    return explores.value_chain_measures(
        stages, {"zone": ["zone_id"], "stage": ["stage"]}
    )


def market_seasonality_explore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly volumes per country, with monthly demand for the home country only."""
    return explores.market_seasonality(
        feeds.market_growth(spark, data_dir),
        get_latest_annual_reports(read_table(spark, data_dir, "annual_sales")),
        *read_tables(spark, data_dir, "month_profile", "markets"),
    )
