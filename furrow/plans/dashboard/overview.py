"""Overview metrics: latest sales, horsepower band mix and top markets."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    lag,
    max_by,
    min_by,
    struct,
    when,
)

from furrow.functions.display import lakh_text, signed_percent_text
from furrow.functions.labels import is_selected
from furrow.functions.numeric import (
    THOUSAND,
    compound_growth_pct,
    exact_sum,
    percent_change,
    percent_of,
    rescale,
)
from furrow.functions.windows import series_window
from furrow.operators.joins import lookup
from furrow.operators.ranking import with_row_number, top_k_per_group
from furrow.operators.reshape import unpivot_segments
from furrow.operators.revisions import latest_per_key
from furrow.operators.totals import with_group_totals
from furrow.plans.markets import get_latest_reports
from furrow.plans.silver.brands import SHARE
from furrow.plans.silver.sales import BANDS, segment_total

# The dashboard's default range of fiscal years, by start year.
FIRST_SHOWN, LAST_SHOWN = 2010, 2024

# Label of the catch-all row for a zone's unlisted markets or a market's unlisted brands.
OTHERS_LABEL = "Others"


def latest_sales_card(
    sales: DataFrame, first_year: int = FIRST_SHOWN, last_year: int = LAST_SHOWN
) -> DataFrame:
    """Return each market's latest sales in the year range, with the percent change.

    The change is 0 if there is no previous value in the range.
    """
    prev_units = lag("units_sold").over(series_window(["market_id"], "year_start"))
    sales_in_range = sales.where(col("year_start").between(first_year, last_year))
    latest = latest_per_key(
        sales_in_range.withColumn("previous", prev_units), ["market_id"], "year_start"
    )
    change_pct = when(col("previous").isNull(), 0.0).otherwise(
        percent_change("units_sold", "previous", None)
    )
    return latest.select(
        "market_id",
        "year_start",
        "units_sold",
        change_pct.alias("change_pct"),
        lakh_text("units_sold").alias("units_text"),
        signed_percent_text(change_pct).alias("change_text"),
    )


def history_cards(sales: DataFrame, brand_shares: DataFrame) -> DataFrame:
    """Return each market's peak year, CAGR from first to last year, and top brand.

    Ties are broken by earliest year and by ascending brand name.
    """
    first_year = F.min("year_start")
    last_year = F.max("year_start")
    first_units = min_by("units_sold", "year_start")
    last_units = max_by("units_sold", "year_start")
    history = sales.groupBy("market_id").agg(
        max_by("year_start", struct("units_sold", -col("year_start"))).alias(
            "peak_year"
        ),
        F.max("units_sold").alias("peak_units"),
        first_year.alias("first_year"),
        last_year.alias("last_year"),
        compound_growth_pct(last_units, first_units, last_year - first_year, 1).alias(
            "cagr_pct"
        ),
    )
    brands = brand_shares.where((col("brand") != OTHERS_LABEL) & col(SHARE).isNotNull())
    top_brands = top_k_per_group(brands, ["market_id"], [desc(SHARE), "brand"], k=1)
    lookup_cols = {"leading_brand": "brand", "leading_share_pct": SHARE}
    return lookup(history, top_brands, {"market_id": "market_id"}, lookup_cols)


def segment_mix(reports: DataFrame, selection: Collection[str] = ()) -> DataFrame:
    """Return each market's latest shares for the selected bands, raw and normalised to 100%."""
    latest = top_k_per_group(
        reports.where(col("year").isNotNull()),
        by=["market_id"],
        order=[desc("year"), desc("report_id")],
        k=1,
    ).withColumn("total", segment_total())
    shares = (
        unpivot_segments(
            latest, ["market_id", "year", "total"], BANDS, "hp_category", "units"
        )
        .where(is_selected("hp_category", selection))
        .select(
            "market_id",
            "year",
            "hp_category",
            col("units").cast("bigint").alias("units_sold"),
            percent_of("units", "total", 1).alias("share_pct"),
        )
    )
    selected_total = exact_sum("share_pct", over=Window.partitionBy("market_id"))
    return shares.withColumn(
        "selected_share_pct", percent_of("share_pct", selected_total, 2)
    )


def segment_trend(
    reports: DataFrame, first_year: int = FIRST_SHOWN, selection: Collection[str] = ()
) -> DataFrame:
    """Return each market's yearly sales per selected band, and their total, since ``first_year``.

    The dashboard's end year is not applied, so the current year is still included.
    """
    latest_reports = get_latest_reports(
        reports.where(col("year") >= first_year), "year"
    )
    group_keys = ["market_id", "year"]
    band_sales = unpivot_segments(
        latest_reports, group_keys, BANDS, "hp_category", "units"
    )
    return band_sales.where(is_selected("hp_category", selection)).select(
        *group_keys,
        "hp_category",
        col("units").cast("bigint").alias("units_sold"),
        rescale("units", THOUSAND).alias("units_thousands"),
        F.sum("units").over(Window.partitionBy(*group_keys)).alias("stack_units"),
    )


def state_profiles(markets: DataFrame, selection: Collection[str] = ()) -> DataFrame:
    """Return the selected markets' farm profiles, ranked within each zone by ascending share.

    Row numbers come from a single global sort, so even a large zone is distributed across tasks.
    """
    profile_cols = [
        "dominant_hp",
        "key_crop",
        "avg_farm_ha",
        "irrigation_pct",
        "smallholder_pct",
    ]
    output_cols = ["market_id", "state", "share_pct", *profile_cols]
    selected = markets.where(is_selected("state", selection)).select(
        "zone_id", *output_cols
    )
    numbered = with_row_number(
        selected, ["zone_id", asc_nulls_last("share_pct"), "market_id"], "place"
    )
    position = (col("place") - col("first") + 1).cast("int").alias("position")
    with_zone_offsets = with_group_totals(
        numbered, ["zone_id"], {"first": F.min("place")}
    )
    return with_zone_offsets.select("zone_id", position, *output_cols)


def top_states(markets: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` named markets per zone by published share, with their farm profiles."""
    named_markets = markets.where(col("state") != OTHERS_LABEL)
    sort_order = [desc_nulls_last("share_pct"), "market_id"]
    return top_k_per_group(named_markets, ["zone_id"], sort_order, k).select(
        "zone_id",
        "position",
        "market_id",
        "state",
        "share_pct",
        "dominant_hp",
        "avg_farm_ha",
        "irrigation_pct",
        "smallholder_pct",
    )
