"""Sales volumes by country, by month and by horsepower band."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from furrow.functions.fiscal import calendar_year, month_label
from furrow.functions.numeric import allocate, percent_of
from furrow.functions.windows import growth_pct, rolling_cagr, series_window
from furrow.operators.joins import join_large_summary
from furrow.operators.ranking import flag_top_n
from furrow.operators.reshape import unpivot_segments
from furrow.operators.rollups import aggregate_by_level
from furrow.plans.silver.sales import ALL_BANDS, BANDS

# Labels for the yearly total row across all countries.
WORLD_ROW = {"country": "World", "country_code": "WLD", "data_type": "aggregate"}


def market_totals(unified_sales: DataFrame) -> DataFrame:
    """Filter unified sales to positive all-band totals that can be summed by country and year."""
    totals = unified_sales.where(
        (col("hp_category") == ALL_BANDS) & (col("units_sold") > 0)
    )
    return totals.where(col("year").isNotNull() & col("country").isNotNull())


def market_summary(unified_sales: DataFrame) -> DataFrame:
    """Compute volume, world share, growth and five-year CAGR per country and year.

    An extra world row sums the reporting countries, so changes in coverage affect its growth.
    """
    # Group by the label columns too, so the yearly rollup and top-N ranking reuse this shuffle.
    volumes = (
        market_totals(unified_sales)
        .groupBy("year", "country", "country_code", "data_type")
        .agg(F.sum("units_sold").alias("units_sold"))
    )
    yearly_totals = aggregate_by_level(
        volumes,
        levels={"country": ["year", "country"], "world": ["year"]},
        measures={
            "units_sold": F.sum("units_sold"),
            "country_code": F.min("country_code"),
            "data_type": F.min("data_type"),
        },
    )
    is_world = col("level") == "world"
    world_units = F.max(when(is_world, col("units_sold"))).over(
        Window.partitionBy("year")
    )
    country_window = series_window(["level", "country"], "year")
    return (
        flag_top_n(yearly_totals, volumes, "country", "units_sold", n=5, name="is_top5")
        .withColumn("global_units", world_units)
        .select(
            "year",
            *(
                when(is_world, label).otherwise(col(c)).alias(c)
                for c, label in WORLD_ROW.items()
            ),
            "units_sold",
            "global_units",
            percent_of("units_sold", "global_units", 2).alias("country_share_pct"),
            growth_pct("units_sold", country_window).alias("yoy_growth_pct"),
            rolling_cagr("units_sold", country_window, periods=5).alias("cagr_5yr_pct"),
            (is_world | col("is_top5")).alias("is_top5"),
        )
    )


def monthly_estimate() -> Column:
    """Allocate ``total_units_sold`` to a month by ``avg_share_pct``, to the nearest unit."""
    return allocate("total_units_sold", "avg_share_pct", to_nearest=True)


def monthly_demand(annual_sales: DataFrame, month_profile: DataFrame) -> DataFrame:
    """Allocate each market's fiscal-year sales to months, without redistributing remainders."""
    year_of_month = calendar_year("calendar_year", "calendar_month")
    return join_large_summary(
        month_profile, annual_sales, ["market_id"], "inner"
    ).select(
        "market_id",
        "fiscal_year",
        "year_start",
        "year_end",
        "calendar_year",
        col("month").alias("fiscal_month"),
        "calendar_month",
        "month_name",
        month_label(year_of_month, "calendar_month").alias("month_label"),
        "total_units_sold",
        "avg_share_pct",
        monthly_estimate().alias("estimated_monthly_units"),
        "season_label",
        "season_group",
        "yoy_growth_pct",
        "rolling_avg_3yr",
        "is_provisional",
    )


def segment_trend(segment_sales: DataFrame) -> DataFrame:
    """Unpivot sales to one row per market, year and band, with the band's share and growth.

    Four-wheel drives are excluded from the total, so the four shares may sum to more than 100.
    """
    yearly_cols = ["total_units", "dominant_segment", "is_provisional"]
    category_cols = {**BANDS, "4WD": "hp_4wd_units"}
    band_sales = unpivot_segments(
        segment_sales,
        ["market_id", "year", *yearly_cols],
        category_cols,
        "hp_category",
        "units_sold",
    )
    band_window = series_window(["market_id", "hp_category"], "year")
    return band_sales.select(
        "market_id",
        "year",
        "hp_category",
        col("units_sold").cast("bigint").alias("units_sold"),
        percent_of("units_sold", "total_units", 1).alias("share_pct"),
        *yearly_cols,
        growth_pct("units_sold", band_window).alias("yoy_segment_growth_pct"),
    )
