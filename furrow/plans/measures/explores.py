"""Measures for each BI table. To drill down, add dimensions to an aggregation level.

Values already rounded in the source table are summed as decimals, so every level adds up to the
same total regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    try_divide,
)

from furrow.functions.display import billions_text, grouped_text
from furrow.functions.numeric import exact_sum
from furrow.operators.rollups import Levels, aggregate_by_level
from furrow.plans.gold.volumes import monthly_estimate
from furrow.plans.markets import HOME_COUNTRY


def _mean(column: str) -> Column:
    return try_divide(exact_sum(column), count(column))


def market_measures(market_growth: DataFrame, levels: Levels) -> DataFrame:
    """Compute total volume, mean growth and distinct country count at each level."""
    measures = {
        "total_units_sold": F.sum("units_sold"),
        "total_units_sold_thousands": exact_sum("units_sold_thousands"),
        "avg_yoy_growth": _mean("yoy_pct"),
        "country_count": count_distinct("country"),
    }
    return aggregate_by_level(market_growth, levels, measures)


def seasonality_measures(seasonality: DataFrame, levels: Levels) -> DataFrame:
    """Compute mean monthly share, mean monthly volume and focus-year volume at each level."""
    measures = {
        "avg_monthly_share": _mean("avg_pct_share"),
        "avg_units_thousands": _mean("avg_units_thousands"),
        "focus_units_thousands": exact_sum("focus_units_thousands"),
    }
    return aggregate_by_level(seasonality, levels, measures)


def segment_measures(segment_shares: DataFrame, levels: Levels) -> DataFrame:
    """Compute total volume, mean volume and mean share of yearly sales at each level."""
    measures = {
        "total_units": F.sum("units_sold"),
        "avg_annual_units": avg("units_sold"),
        "avg_segment_share": _mean("pct_of_year"),
    }
    return aggregate_by_level(segment_shares, levels, measures)


def price_measures(price_and_sales: DataFrame, levels: Levels) -> DataFrame:
    """Compute the mean and maximum price index and mean and total sales at each level."""
    measures = {
        "avg_ppi": _mean("ppi_value"),
        "max_ppi": F.max("ppi_value"),
        "avg_sales_thousands": _mean("units_thousands"),
        "total_units": F.sum("total_units"),
    }
    return aggregate_by_level(price_and_sales, levels, measures)


def exporter_measures(exporters: DataFrame, levels: Levels) -> DataFrame:
    """Sum export value and units at each level and add formatted display columns."""
    measures = {
        "export_value_usd_bn": exact_sum("export_value_usd_bn"),
        "total_units_exported": F.sum("total_units"),
    }
    return aggregate_by_level(exporters, levels, measures).withColumns(
        {
            "value_text": billions_text("export_value_usd_bn"),
            "units_text": grouped_text("total_units_exported"),
        }
    )


def value_chain_measures(stages: DataFrame, levels: Levels) -> DataFrame:
    """Sum margins (without compounding) and count stages at each level."""
    measures = {"total_value_add": F.sum("margin_pct"), "stage_count": count("*")}
    return aggregate_by_level(stages, levels, measures)


def market_seasonality(
    market_growth: DataFrame,
    annual_sales: DataFrame,
    month_profile: DataFrame,
    markets: DataFrame,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return yearly volumes per country, with monthly demand for markets in ``home_country``.

    Both sides are aggregated to one row per market and year before the join to avoid fan-out.
    Equal shares within a market are grouped and counted before being joined to its annual sales.
    """
    volumes = market_growth.groupBy("market_id", "year", "country").agg(
        count("*").alias("market_rows"), F.sum("units_sold").alias("units_sold")
    )
    share_groups = month_profile.groupBy("market_id", "avg_share_pct").agg(
        count("*").alias("month_rows"),
        count("avg_share_pct").alias("known_shares"),
        exact_sum("avg_share_pct").alias("shares"),
    )
    demand = (
        share_groups.join(
            markets.where(col("country") == home_country), "market_id", "left_semi"
        )
        .join(annual_sales, "market_id")
        .groupBy("market_id", col("calendar_year").alias("year"))
        .agg(
            F.sum(monthly_estimate() * col("month_rows")).alias("estimated_units"),
            *(F.sum(name).alias(name) for name in ("month_rows", "known_shares")),
            exact_sum("shares").alias("shares"),
        )
    )
    mean_share = try_divide(exact_sum("shares"), F.sum("known_shares"))
    return (
        volumes.join(demand, ["market_id", "year"], "left")
        .groupBy("country", "year")
        .agg(
            F.sum("market_rows").alias("market_rows"),
            F.sum("units_sold").alias("total_units_sold"),
            coalesce(F.sum("month_rows"), lit(0)).alias("month_rows"),
            F.sum("estimated_units").alias("estimated_units"),
            mean_share.alias("avg_monthly_share"),
        )
    )
