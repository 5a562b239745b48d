"""Analyst reports, computed from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.series import filter_latest_periods
from furrow.plans.gold.queries import gold_segment_trend, gold_top_exporters
from furrow.plans.gold.volumes import monthly_demand
from furrow.plans.markets import sales_series
from furrow.plans.reports import indices, sales, trade
from furrow.plans.reports.analyst_sql import SALES_TREND, run_sql
from furrow.plans.silver import queries as silver
from furrow.plans.silver.sales import with_month_and_season, get_latest_annual_reports
from furrow.sources.tables import read_table, read_tables


def sql_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing averages and year-over-year changes per market using Spark SQL."""
    series = sales_series(read_table(spark, data_dir, "annual_sales"))
    return run_sql(spark, SALES_TREND, sales=series)


def trade_flow_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum raw trade lines by year, reporter and flow."""
    return trade.flow_profile(read_table(spark, data_dir, "trade_flows"))


def reporter_export_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each reporter's exports over all years to show what the country ranking excludes."""
    return trade.reporter_totals(
        *read_tables(spark, data_dir, "trade_flows", "country_codes")
    )


def export_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and new destinations per exporter and year, with growth since its first year."""
    return trade.market_reach(
        *read_tables(spark, data_dir, "trade_flows", "country_codes")
    )


def bilateral_trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly trade balances per country pair, with partner-reported (mirror) imports."""
    return trade.trade_balances(
        *read_tables(spark, data_dir, "trade_flows", "country_codes")
    )


def top_exporters_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five exporters for each year, including ties."""
    return trade.yearly_top_exporters(gold_top_exporters(spark, data_dir))


def approx_unit_value_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median unit value per exporter and year, and count the lines at or above it.

    An approximation would suffice, but the exact median is cheaper here than a sketch per group.
    """
    return trade.unit_value_medians(read_table(spark, data_dir, "trade_flows"))


def production_sorted_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all production rows, numbered in report order."""
    return trade.production_listing(read_table(spark, data_dir, "production"))


def sales_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the year coverage of unified sales by country and data type."""
    return sales.coverage_profile(silver.silver_unified_sales(spark, data_dir))


def dominant_segment_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the years in which each horsepower band was dominant in each market."""
    return sales.dominant_segment_years(silver.silver_segment_sales(spark, data_dir))


def recent_segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last three years of the segment trend, with growth based on the full history."""
    return filter_latest_periods(gold_segment_trend(spark, data_dir), "year", n=3)


def domestic_brand_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of domestic and foreign brands in each market."""
    return sales.domestic_brand_split(silver.silver_brands(spark, data_dir))


def season_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean monthly demand for each market's high, medium and low season."""
    reports, month_profile = read_tables(
        spark, data_dir, "annual_sales", "month_profile"
    )
    return sales.season_profile(
        get_latest_annual_reports(reports), with_month_and_season(month_profile)
    )


def latest_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly demand for the latest fiscal year reported by any market."""
    latest_sales = filter_latest_periods(
        silver.silver_annual_sales(spark, data_dir), "year_start"
    )
    return monthly_demand(
        latest_sales,
        with_month_and_season(read_table(spark, data_dir, "month_profile")),
    )


def monthly_trend_on_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales on a date spine, so gaps do not misalign growth comparisons."""
    return sales.monthly_trend(read_table(spark, data_dir, "monthly_sales"))


def observed_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's seasonal profile and peak month from dealer-reported sales."""
    return sales.observed_month_profile(read_table(spark, data_dir, "monthly_sales"))


def index_annual_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-year means for each published series from 2000 onwards."""
    return indices.annual_averages(read_table(spark, data_dir, "index_series"))


def approx_median_income_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag farm incomes at or above the approximate median across all zones and years."""
    return indices.high_income_flags(read_table(spark, data_dir, "index_series"))
