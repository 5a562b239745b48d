"""Landing-page KPI cards, as rows of ``kpi``, ``position``, ``label`` and ``value``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, lit, when

from furrow.functions.columns import ColumnOrName, as_column, record
from furrow.functions.numeric import as_double, exact_sum
from furrow.operators.ranking import top_k_in_latest_period
from furrow.plans.gold.volumes import WORLD_ROW

# Mappings from KPI name to source column.
WORLD_CARDS = {
    "world_units": "units_sold",
    "world_yoy_pct": "yoy_growth_pct",
    "world_cagr_pct": "cagr_5yr_pct",
}
COUNTRY_CARDS = {
    "top_country_units": "units_sold",
    "top_country_share_pct": "country_share_pct",
}
EXPORTER_CARDS = {
    "top_exporter_bn_usd": "total_fob_value_bn_usd",
    "top_exporter_share_pct": "value_share_pct",
}


def _build_cards(
    kpi_cols: Mapping[str, str], label_col: str, position: ColumnOrName | None = None
) -> Column:
    position_expr = lit(1) if position is None else as_column(position)
    label_expr = col(label_col).cast("string")
    return array(
        *(
            record(
                kpi=lit(kpi),
                position=position_expr,
                label=label_expr,
                value=as_double(column),
            )
            for kpi, column in kpi_cols.items()
        )
    )


def market_cards(summary: DataFrame, num_countries: int = 5) -> DataFrame:
    """Build the latest year's cards for world volume, world growth and the top countries."""
    is_world = col("data_type") == WORLD_ROW["data_type"]
    sort_order = [is_world.desc(), desc("units_sold"), "country"]
    latest = top_k_in_latest_period(
        summary, "year", sort_order, num_countries + 1, "place"
    )
    cards = when(is_world, _build_cards(WORLD_CARDS, "year")).otherwise(
        _build_cards(COUNTRY_CARDS, "country", col("place") - 1)
    )
    return latest.select(inline(cards))


def peak_month_card(annual_sales: DataFrame, month_profile: DataFrame) -> DataFrame:
    """Build the card for the month with the highest mean demand share across all markets.

    The monthly demand table repeats each profile row once per year of its market's sales. Weighting
    by that year count gives the same mean without joining the profile to every year.
    """
    year_counts = annual_sales.groupBy("market_id").agg(count("*").alias("years"))
    shares = (
        month_profile.dropna(subset=["month_name", "avg_share_pct"])
        .groupBy("market_id", "month_name")
        .agg(exact_sum("avg_share_pct").alias("shares"), count("*").alias("rows"))
    )
    weighted_sum = exact_sum("shares", times="years")
    total_weight = F.sum(col("rows") * col("years"))
    grouped_by_month = shares.join(year_counts, "market_id").groupBy("month_name")
    return (
        grouped_by_month.agg((weighted_sum / total_weight).alias("mean"))
        .orderBy(F.round("mean", 10).desc(), "month_name")
        .limit(1)
        .select(inline(_build_cards({"peak_month_share_pct": "mean"}, "month_name")))
    )


def exporter_cards(exporters: DataFrame) -> DataFrame:
    """Build the value and share cards for the top exporter across all years."""
    return (
        exporters.where(
            (col("summary_type") == "cumulative") & (col("export_rank") == 1)
        )
        .orderBy("reporter_name")
        .limit(1)
        .select(inline(_build_cards(EXPORTER_CARDS, "reporter_name")))
    )


def headline_cards(
    summary: DataFrame,
    annual_sales: DataFrame,
    month_profile: DataFrame,
    exporters: DataFrame,
) -> DataFrame:
    """Union all KPI cards, omitting any with no source row. Ties are broken by ascending label."""
    cards = market_cards(summary).unionByName(
        peak_month_card(annual_sales, month_profile)
    )
    return cards.unionByName(exporter_cards(exporters))
