"""Profiles of customs trade lines and production."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    when,
)

from furrow.functions.numeric import (
    BILLION,
    MILLION,
    exact_ratio,
    exact_sum,
    percent_change,
    unit_value,
)
from furrow.operators.ranking import compute_group_medians, with_row_number
from furrow.plans.silver.supply import (
    EXPORT,
    FLOW_LABELS,
    TRADE_LINE_KEYS,
    is_country,
    with_country,
)


def flow_profile(trade_lines: DataFrame) -> DataFrame:
    """Compute raw line count, value in millions and quantity per year, reporter and flow."""
    return trade_lines.groupBy("year", "reporter_code", "flow_code").agg(
        count("*").alias("trade_records"),
        exact_ratio(exact_sum("fob_value_usd"), lit(MILLION), 1).alias(
            "total_fob_value_usd_m"
        ),
        F.sum("qty").alias("total_qty"),
    )


def reporter_totals(trade_lines: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Sum deduplicated exports per reporter and flag those included in the country ranking."""
    exports = (
        trade_lines.where(col("flow_code") == EXPORT)
        .select(*TRADE_LINE_KEYS)
        .distinct()
    )
    totals = exports.groupBy("reporter_code").agg(
        exact_ratio(exact_sum("fob_value_usd"), lit(BILLION), 2).alias(
            "total_fob_bn_usd"
        ),
        F.sum("qty").alias("total_units"),
    )
    return with_country(totals, country_codes, "reporter").select(
        col("reporter_code").alias("reporter_m49"),
        "reporter_iso2",
        "reporter_name",
        is_country("reporter_iso2", "reporter_name").alias("is_ranked"),
        "total_fob_bn_usd",
        "total_units",
    )


def _filter_country_pairs(pairs: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Keep pairs of two distinct countries with a non-null year, and add their country names."""
    pairs = pairs.dropna(subset="year").where(
        col("reporter_code") != col("partner_code")
    )
    for role in ("reporter", "partner"):
        enriched = with_country(pairs, country_codes, role)
        pairs = enriched.where(is_country(f"{role}_iso2", f"{role}_name"))
    return pairs


def market_reach(trade_lines: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Count total and new destinations per exporter and year, with growth since its first year.

    Lines are first deduplicated by year and country pair to keep window partitions small.
    """
    exports = trade_lines.where(
        (col("flow_code") == EXPORT) & (col("fob_value_usd") > 0)
    )
    pairs = exports.select("year", "reporter_code", "partner_code").distinct()
    first_export_year = F.min("year").over(
        Window.partitionBy("reporter_code", "partner_code")
    )
    reporter_window = Window.partitionBy("reporter_code").orderBy("year")
    expansion_pct = percent_change(
        "destinations", first("destinations").over(reporter_window), None
    )
    return (
        _filter_country_pairs(pairs, country_codes)
        .repartition("reporter_code")
        .withColumn("is_new", col("year") == first_export_year)
        .groupBy("reporter_code", "reporter_name", "year")
        .agg(
            count("*").alias("destinations"),
            count_if("is_new").alias("new_destinations"),
        )
        .withColumns(
            {
                "first_year": first("year").over(reporter_window),
                "expansion_pct": expansion_pct,
            }
        )
    )


def trade_balances(trade_lines: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Compute exports, imports, balance and partner-reported imports per year and country pair.

    Trade lines are deduplicated, keeping the maximum value.
    """
    is_export = col("flow_code") == EXPORT
    value = col("value")
    pair_totals = (
        trade_lines.where(col("flow_code").isin(*FLOW_LABELS))
        .groupBy(*TRADE_LINE_KEYS)
        .agg(F.max("primary_value_usd").alias("value"))
        .groupBy("year", "reporter_code", "partner_code")
        .agg(
            exact_sum(when(is_export, value)).alias("exports_usd"),
            exact_sum(when(~is_export, value)).alias("imports_usd"),
            exact_sum(when(is_export, value).otherwise(-value)).alias("balance_usd"),
        )
    )
    pair_keys = ("reporter_code", "partner_code")
    pair_window = Window.partitionBy(
        "year", least(*pair_keys), greatest(*pair_keys)
    ).orderBy(*pair_keys)
    mirror_imports = (
        offset_fn("imports_usd").over(pair_window) for offset_fn in (lag, lead)
    )
    return _filter_country_pairs(pair_totals, country_codes).select(
        "year",
        "reporter_code",
        "reporter_name",
        "partner_code",
        "partner_name",
        "exports_usd",
        "imports_usd",
        "balance_usd",
        coalesce(*mirror_imports).alias("mirror_imports_usd"),
    )


def yearly_top_exporters(exporters: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` exporters for each year, including ties."""
    top_exporters = exporters.where(
        (col("summary_type") == "annual") & (col("export_rank") <= k)
    )
    return top_exporters.select(
        "year",
        "export_rank",
        "reporter_name",
        "reporter_iso2",
        "total_fob_value_bn_usd",
        "value_share_pct",
    )


def unit_value_medians(trade_lines: DataFrame) -> DataFrame:
    """Compute each exporter's yearly median unit value and count distinct lines at or above it."""
    group_keys = ["year", "reporter_code"]
    unit_values = (
        trade_lines.where((col("flow_code") == EXPORT) & (col("qty") > 0))
        .where(col("fob_value_usd").isNotNull())
        .select(*group_keys, "partner_code", "fob_value_usd", "qty")
        .distinct()
        .select(*group_keys, unit_value("fob_value_usd", "qty").alias("usd_per_unit"))
    )
    return compute_group_medians(
        unit_values, group_keys, "usd_per_unit"
    ).withColumnsRenamed(
        {
            "n": "line_count",
            "median": "median_usd_per_unit",
            "reach": "lines_at_or_above",
        }
    )


def production_listing(production: DataFrame) -> DataFrame:
    """Number all production rows in report order: by year, then units produced descending."""
    produced_col = "vehicles_produced_units"
    exported_col = "vehicles_exported_units"
    return with_row_number(
        production.select("year", "market_id", "country", produced_col, exported_col),
        order=[
            "year",
            desc_nulls_last(produced_col),
            "market_id",
            "country",
            exported_col,
        ],
    )
