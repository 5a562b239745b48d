"""Dashboard queries with the default filters, computed from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from furrow.plans.dashboard import diagnostics, overview
from furrow.plans.markets import sales_series, with_market
from furrow.sources.tables import read_table, read_tables

UPPER_BANDS = ("40-100HP", "100+HP")
FEATURED_STATES = ("Drail Delta", "Haskavña", "Oskum, East", "Quelask", "Others")


def _load_sales_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    reports, *reference_tables = read_tables(
        spark, data_dir, "annual_sales", "markets", "index_series"
    )
    return [sales_series(reports), *reference_tables]


def latest_sales_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest sales in 2010-2024 and percent change, raw and formatted."""
    return overview.latest_sales_card(
        sales_series(read_table(spark, data_dir, "annual_sales"))
    )


def market_history_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's all-time peak sales, CAGR and top brand."""
    reports, brand_shares = read_tables(spark, data_dir, "annual_sales", "brand_shares")
    return overview.history_cards(sales_series(reports), brand_shares)


def selected_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest sales mix for the two upper horsepower bands."""
    reports = read_table(spark, data_dir, "segment_sales")
    return overview.segment_mix(reports, selection=UPPER_BANDS)


def selected_segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's yearly sales since 2010 in the two upper bands, with their total."""
    reports = read_table(spark, data_dir, "segment_sales")
    return overview.segment_trend(reports, selection=UPPER_BANDS)


def selected_states_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crop and farm profiles of the featured states, ranked per zone by ascending share."""
    return overview.state_profiles(
        read_table(spark, data_dir, "markets"), FEATURED_STATES
    )


def segment_preference_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest sales mix across all bands, with its state and farm size."""
    reports, markets = read_tables(spark, data_dir, "segment_sales", "markets")
    return with_market(
        overview.segment_mix(reports), markets, "zone_id", "state", "avg_farm_ha"
    )


def top_states_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five named markets per zone by share."""
    return overview.top_states(read_table(spark, data_dir, "markets"))


def driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each market's sales with the five demand drivers, ranked by magnitude."""
    return diagnostics.driver_correlations(*_load_sales_inputs(spark, data_dir))


def rainfall_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join market sales to zone rainfall, flagging years with a rainfall deficit."""
    return diagnostics.rainfall_vs_sales(*_load_sales_inputs(spark, data_dir))


def support_price_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join market sales since 2015 to the zone's crop support price and its YoY change."""
    return diagnostics.support_price_vs_sales(*_load_sales_inputs(spark, data_dir))


def support_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each market's sales since 2015 with its zone's crop support price."""
    return diagnostics.support_price_correlation(*_load_sales_inputs(spark, data_dir))


def land_mechanisation_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate vehicle density with arable land area for every zone."""
    return diagnostics.land_mechanisation(read_table(spark, data_dir, "index_series"))
