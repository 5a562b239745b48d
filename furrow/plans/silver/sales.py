"""Silver retail sales by year, month and horsepower band, plus a unified long-format table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit

from furrow.functions.fiscal import DEMAND_SEASONS, calendar_month, season_of
from furrow.functions.labels import contains_any, dominant_label
from furrow.functions.numeric import percent_of, row_total
from furrow.functions.windows import centered_average, growth_pct, series_window
from furrow.operators.joins import join_summary
from furrow.operators.reshape import unpivot_segments
from furrow.operators.totals import with_running_total
from furrow.plans.markets import get_latest_reports, with_market

# Keywords in a report's source column that mark its figures as provisional.
PROVISIONAL_ANNUAL = ("Provisional", "provisional")
PROVISIONAL_SEGMENT = ("Provisional", "YTD")

# Label-to-column mapping of the horsepower bands in a market's total. Excludes four-wheel drives.
BANDS = {
    "<40HP": "under_40hp_units",
    "40-100HP": "hp40_to_100_units",
    "100+HP": "over_100hp_units",
}
ALL_BANDS = "all"


def get_latest_annual_reports(reports: DataFrame) -> DataFrame:
    """Return the latest annual reports, with ``calendar_year`` set to the fiscal year's end."""
    return get_latest_reports(reports, "year_start").withColumn(
        "calendar_year", col("year_end")
    )


def segment_total() -> Column:
    """Return a segment report's reported total, falling back to the sum of its bands."""
    return row_total(list(BANDS.values()), reported="total_2wd_4wd")


def get_latest_segment_reports(reports: DataFrame) -> DataFrame:
    """Return the latest segment report per market and year, with ``total_units`` added."""
    return get_latest_reports(reports, "year").withColumn(
        "total_units", segment_total()
    )


def annual_sales(reports: DataFrame) -> DataFrame:
    """Return the latest sales per market and fiscal year, with growth and a centred average."""
    year_window = series_window(["market_id"], "year_start")
    return get_latest_annual_reports(reports).select(
        "market_id",
        "fiscal_year",
        "year_start",
        "year_end",
        "calendar_year",
        "total_units_sold",
        growth_pct("total_units_sold", year_window).alias("yoy_growth_pct"),
        F.round(centered_average("total_units_sold", year_window)).alias(
            "rolling_avg_3yr"
        ),
        contains_any("source", PROVISIONAL_ANNUAL).alias("is_provisional"),
        "source",
    )


def with_month_and_season(profile: DataFrame) -> DataFrame:
    """Add the calendar month and demand season derived from each row's fiscal month."""
    calendar_df = profile.withColumn("calendar_month", calendar_month("month"))
    return calendar_df.withColumn(
        "season_group", season_of("calendar_month", DEMAND_SEASONS)
    )


def month_profile(profile: DataFrame) -> DataFrame:
    """Return each market's monthly profile with calendar month, season and cumulative share."""
    cumulative_df = with_running_total(
        profile,
        by=["market_id"],
        order={"month": asc_nulls_first("month")},
        value="avg_share_pct",
        name="cumulative_share_pct",
    )
    return with_month_and_season(cumulative_df).select(
        "market_id",
        "month",
        "calendar_month",
        "month_name",
        "avg_share_pct",
        "cumulative_share_pct",
        "season_label",
        "season_group",
        "notes",
    )


def segment_sales(reports: DataFrame) -> DataFrame:
    """Return the latest band sales per market and year, with shares, growth and dominant band."""
    year_window = series_window(["market_id"], "year")
    bands = list(BANDS.values())
    return get_latest_segment_reports(reports).select(
        "market_id",
        "year",
        *bands,
        "hp_4wd_units",
        "total_units",
        *(
            percent_of(b, "total_units", 1).alias(b.replace("_units", "_share_pct"))
            for b in bands
        ),
        growth_pct("total_units", year_window).alias("yoy_growth_pct"),
        dominant_label(BANDS).alias("dominant_segment"),
        contains_any("source", PROVISIONAL_SEGMENT).alias("is_provisional"),
        "source",
    )


def unified_sales(
    annual: DataFrame, segments: DataFrame, production: DataFrame, markets: DataFrame
) -> DataFrame:
    """Union the three cleaned sales sources into one long-format table.

    Retail figures take precedence: production estimates are used only for markets with no retail
    report. Rows with ``hp_category`` 'all' are totals, included alongside the per-band rows.
    """
    annual_totals_df = annual.select(
        "market_id",
        col("calendar_year").alias("year"),
        lit(ALL_BANDS).alias("hp_category"),
        col("total_units_sold").alias("units_sold"),
        lit("annual").alias("source"),
    )
    categories = {**BANDS, ALL_BANDS: "total_units"}
    unpivoted_df = unpivot_segments(
        segments, ["market_id", "year"], categories, "hp_category", "units_sold"
    ).withColumn("source", lit("segment"))
    retail_df = with_market(
        annual_totals_df.unionByName(unpivoted_df), markets, "country", "country_code"
    )

    retail_markets_df = (
        annual.select("market_id").union(segments.select("market_id")).distinct()
    )
    estimates_df = join_summary(
        production, retail_markets_df, ["market_id"], "left_anti"
    ).select(
        "market_id",
        "year",
        col("country_name").alias("country"),
        "country_code",
        lit("production_domestic").alias("data_type"),
        lit(ALL_BANDS).alias("hp_category"),
        col("domestic_sales_estimate").cast("bigint").alias("units_sold"),
        lit("production").alias("source"),
    )
    return estimates_df.unionByName(
        retail_df.withColumn("data_type", lit("retail_sales"))
    )
