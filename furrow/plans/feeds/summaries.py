"""BI summaries of the cleaned feeds. Sales are aggregated per market before joining markets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    lag,
    lit,
    struct,
    when,
)

from furrow.functions.columns import alias_columns
from furrow.functions.labels import recode
from furrow.functions.numeric import (
    BILLION,
    THOUSAND,
    exact_ratio,
    exact_sum,
    percent_change,
    percent_of,
    rescale,
)
from furrow.functions.statistics import pearson
from furrow.functions.windows import series_window
from furrow.operators.ranking import top_k_in_latest_period
from furrow.operators.totals import with_group_totals
from furrow.plans.feeds.cleaning import month_and_season_columns
from furrow.plans.markets import with_market
from furrow.plans.silver.supply import EXPORT

FOCUS_YEAR = 2023

# Maps each band code to its display label.
BAND_LABELS = {
    "sub40HP": "< 40 HP",
    "mid40to100HP": "40–100 HP",
    "plus100HP": "100+ HP",
}


def _sum_units_by(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys).agg(F.sum("units_sold").alias("units_sold"))


def market_growth(
    fiscal_sales: DataFrame, monthly_sales: DataFrame, markets: DataFrame
) -> DataFrame:
    """Compute yearly volume and growth per market for the fiscal-year and monthly feeds."""
    year = col("calendar_year").alias("year")
    all_sales = fiscal_sales.select(
        "market_id", lit("fiscal").alias("feed"), year, "units_sold"
    ).union(monthly_sales.select("market_id", lit("monthly"), "year", "units_sold"))
    yearly_sales = _sum_units_by(
        all_sales.where(col("year").isNotNull()), "market_id", "feed", "year"
    )
    prev_units = lag("units_sold").over(series_window(["market_id", "feed"], "year"))
    return (
        with_market(yearly_sales, markets, "country")
        .withColumn("prev_units", prev_units)
        .select(
            "market_id",
            "feed",
            "year",
            "country",
            "units_sold",
            lit(None).cast("double").alias("market_value_usd"),
            "prev_units",
            percent_change("units_sold", "prev_units", 2).alias("yoy_pct"),
            rescale("units_sold", THOUSAND, 1).alias("units_sold_thousands"),
        )
    )


def seasonality_vs_year(
    estimates: DataFrame, focus_year: int = FOCUS_YEAR
) -> DataFrame:
    """Compare each market's average estimate per month with the same month of ``focus_year``."""
    focus_year_units = when(col("calendar_year") == focus_year, col("estimated_units"))
    measures = {
        "avg_pct_share": F.round(avg("pct_share"), 2),
        "avg_units_thousands": rescale(avg("estimated_units"), THOUSAND, 1),
        "years_of_data": count("calendar_year"),
        "focus_units_thousands": rescale(F.sum(focus_year_units), THOUSAND, 1),
    }
    monthly_stats = estimates.groupBy("market_id", "month_num").agg(
        *alias_columns(measures)
    )
    return monthly_stats.select("market_id", *month_and_season_columns(), *measures)


def segment_share_by_year(monthly_sales: DataFrame, markets: DataFrame) -> DataFrame:
    """Sum units by year, band and country, with their share of the year's all-country total."""
    market_sales = _sum_units_by(monthly_sales, "market_id", "year", "hp_category")
    country_sales = _sum_units_by(
        with_market(market_sales, markets, "country"), "year", "hp_category", "country"
    )
    with_totals = with_group_totals(
        country_sales.withColumn("segment_label", recode("hp_category", BAND_LABELS)),
        ["year"],
        {"year_total": F.sum("units_sold")},
    )
    return with_totals.withColumn(
        "pct_of_year", percent_of("units_sold", "year_total", 1)
    )


def january_prices(
    prices: DataFrame,
    monthly_sales: DataFrame,
    markets: DataFrame,
    series_id: str = "equip_ppi",
) -> DataFrame:
    """Join each zone's January price, taken from the latest file, to its sales for that year."""
    latest_price = F.max(struct("file_id", "index_val"))["index_val"]
    january_ppi = (
        prices.where((col("series_id") == series_id) & (col("month") == 1))
        .groupBy("zone_id", "year")
        .agg(F.round(latest_price, 2).alias("ppi_value"))
    )
    market_sales = with_market(
        _sum_units_by(monthly_sales, "market_id", "year"), markets, "zone_id"
    )
    return january_ppi.join(
        _sum_units_by(market_sales, "zone_id", "year"), ["zone_id", "year"]
    ).select(
        "zone_id",
        "year",
        "ppi_value",
        col("units_sold").alias("total_units"),
        rescale("units_sold", THOUSAND, 1).alias("units_thousands"),
    )


def price_correlation(prices_and_sales: DataFrame) -> DataFrame:
    """Correlate January prices with yearly sales for each zone."""
    return prices_and_sales.groupBy("zone_id").agg(
        lit("pearson_corr_ppi_vs_units").alias("metric"),
        count("total_units").alias("n"),
        pearson("ppi_value", "total_units", 4).alias("value"),
    )


def latest_top_exporters(trade: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` exporters for the latest year with trade records of any flow type.

    Non-export flows are kept in the aggregate and sorted last, so that the latest year can be
    found without parsing the feed twice.
    """
    is_export = col("flow_type").eqNullSafe(EXPORT).alias("is_export")
    totals = trade.groupBy("year", is_export, "exporter_country", "exporter_code").agg(
        exact_ratio(exact_sum("trade_value_usd"), lit(BILLION), 3).alias(
            "export_value_usd_bn"
        ),
        F.sum("quantity_units").alias("total_units"),
    )
    sort_order = [
        desc("is_export"),
        desc("export_value_usd_bn"),
        asc_nulls_last("exporter_country"),
        asc_nulls_last("exporter_code"),
    ]
    top_exporters = top_k_in_latest_period(
        totals, "year", sort_order, k, "export_rank"
    ).where("is_export")
    return top_exporters.select(
        "export_rank",
        "exporter_country",
        "exporter_code",
        "export_value_usd_bn",
        "total_units",
        col("year").alias("data_year"),
    )
