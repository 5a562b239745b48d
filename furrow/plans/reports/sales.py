"""Sales profiles: coverage, bands, brands, seasons and months."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number, when

from furrow.functions import fiscal
from furrow.functions.numeric import (
    exact_ratio,
    exact_sum,
    percent_of,
    round_double,
    round_estimate,
)
from furrow.functions.windows import growth_pct, series_window, trailing_average
from furrow.operators.joins import join_summary
from furrow.operators.series import fill_missing_periods
from furrow.plans.gold.volumes import monthly_estimate
from furrow.plans.silver.brands import NORMALISED_SHARE
from furrow.plans.silver.economy import FIRST_YEAR, LAST_YEAR
from furrow.plans.silver.sales import ALL_BANDS


def coverage_profile(unified_sales: DataFrame) -> DataFrame:
    """Compute the row count, year range and total units per country and data type."""
    market_total = when(col("hp_category") == ALL_BANDS, col("units_sold"))
    return unified_sales.groupBy("country", "data_type").agg(
        count("*").alias("row_count"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.sum(market_total).alias("total_units"),
    )


def dominant_segment_years(segment_sales: DataFrame) -> DataFrame:
    """Count the years in which each band was dominant in each market."""
    return segment_sales.groupBy("market_id", "dominant_segment").agg(
        count("*").alias("years_as_dominant")
    )


def domestic_brand_split(brands: DataFrame) -> DataFrame:
    """Count each market's domestic, foreign and unclassified brands and sum their shares."""
    return brands.groupBy("market_id", "is_domestic_brand").agg(
        count("*").alias("num_brands"),
        round_double(exact_sum(NORMALISED_SHARE), 2).alias("total_share_pct"),
    )


def season_profile(annual_sales: DataFrame, month_profile: DataFrame) -> DataFrame:
    """Compute mean monthly demand and share for each market's high, medium and low season.

    Equal shares within a season are grouped and counted before being joined to annual sales. The
    join for a skewed market with many distinct shares is spread across several tasks.
    """
    share_groups = month_profile.groupBy(
        "market_id", "season_group", "avg_share_pct"
    ).agg(
        count("avg_share_pct").alias("months"),
        exact_sum("avg_share_pct").alias("shares"),
    )
    sales_with_year_count = annual_sales.withColumn(
        "years", count("*").over(Window.partitionBy("market_id"))
    )
    joined = join_summary(
        share_groups,
        sales_with_year_count.dropna(subset="market_id"),
        ["market_id"],
        "inner",
    )
    joined = joined.withColumn("estimate", monthly_estimate())
    estimated_units = F.sum(col("estimate") * col("months"))
    estimated_months = F.sum(when(col("estimate").isNotNull(), col("months")))
    return joined.groupBy("market_id", "season_group").agg(
        exact_ratio(estimated_units, estimated_months, 0).alias("avg_monthly_units"),
        exact_ratio(exact_sum("shares"), F.sum("months"), 2).alias("avg_share_pct"),
        F.max("years").alias("years_of_data"),
    )


def _aggregate_monthly_sales(monthly_sales: DataFrame) -> DataFrame:
    return (
        monthly_sales.where(col("year").isNotNull() & col("month").between(1, 12))
        .groupBy("market_id", "year", "month")
        .agg(F.sum("units_sold").alias("units_sold"))
    )


def monthly_trend(
    monthly_sales: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return each market's sales on a monthly spine, with YoY growth and a three-month mean."""
    totals = _aggregate_monthly_sales(
        monthly_sales.where(col("year").between(first_year, last_year))
    )
    month_index = (col("year") * 12 + col("month") - 1).alias("slot")
    gap_filled = fill_missing_periods(
        totals.select("market_id", month_index, "units_sold"), ["market_id"], "slot"
    )
    market_window = series_window(["market_id"], "slot")
    year = (col("slot") / 12).cast("int")
    month = col("slot") % 12 + 1
    return gap_filled.select(
        "market_id",
        fiscal.month_start(year, month).alias("month_date"),
        "units_sold",
        growth_pct("units_sold", market_window, periods=12).alias("yoy_pct"),
        F.round(trailing_average("units_sold", market_window, 3)).alias("ma3_units"),
    )


def observed_month_profile(monthly_sales: DataFrame) -> DataFrame:
    """Average each market's monthly shares over complete fiscal years and flag the peak month."""
    fiscal_year_window = Window.partitionBy(
        "market_id", fiscal.fiscal_start_year("year", "month")
    )
    # Repartition by market so the yearly totals, means and peak ranking share one shuffle.
    complete_years = (
        _aggregate_monthly_sales(monthly_sales)
        .repartition("market_id")
        .withColumns(
            {
                "months": count("units_sold").over(fiscal_year_window),
                "year_units": F.sum("units_sold").over(fiscal_year_window),
            }
        )
        .where((col("months") == 12) & (col("year_units") > 0))
    )
    mean_share = round_estimate(avg(percent_of("units_sold", "year_units", None)), 2)
    monthly_means = complete_years.groupBy(
        "market_id",
        fiscal.fiscal_month("month").alias("fiscal_month"),
        col("month").alias("calendar_month"),
    ).agg(mean_share.alias("avg_share_pct"), count("*").alias("years_of_data"))
    ranking_window = Window.partitionBy("market_id").orderBy(
        desc("avg_share_pct"), "fiscal_month"
    )
    return monthly_means.withColumn("is_peak", row_number().over(ranking_window) == 1)
