"""Silver supply-side tables: production and trade flows by country."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from furrow.functions.labels import recode
from furrow.functions.numeric import percent_of, unit_value
from furrow.operators.joins import join_summary, lookup
from furrow.operators.ranking import rank_within
from furrow.operators.revisions import dedupe

EXPORT = "X"
FLOW_LABELS = {EXPORT: "Export", "M": "Import"}

# Codes that represent groups of countries.
AGGREGATE_CODES = ("WLD", "EU")

# Deduplication key: customs lines that match on these columns are resubmissions of one line.
TRADE_LINE_KEYS = (
    "year",
    "reporter_code",
    "flow_code",
    "partner_code",
    "fob_value_usd",
    "qty",
)


def is_country(iso2_col: str, name_col: str) -> Column:
    """Return whether a code resolved to a country name and is not an aggregate code."""
    return col(name_col).isNotNull() & (
        ~col(iso2_col).isin(*AGGREGATE_CODES)
    ).eqNullSafe(True)


def with_country(
    trade_lines: DataFrame, country_codes: DataFrame, prefix: str
) -> DataFrame:
    """Look up ``<prefix>_code``, and add ``<prefix>_iso2`` and ``<prefix>_name``."""
    columns = {f"{prefix}_iso2": "iso2_code", f"{prefix}_name": "country_name"}
    return lookup(trade_lines, country_codes, {f"{prefix}_code": "m49_code"}, columns)


def with_production_country_name(
    production: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Add ``country_name`` from the country lookup, falling back to the source's spelling."""
    names_df = (
        country_codes.where(col("iso2_code").isNotNull())
        .groupBy(col("iso2_code").alias("country_code"))
        .agg(F.min("country_name").alias("country_name"))
    )
    joined_df = join_summary(production, names_df, ["country_code"])
    return joined_df.withColumn("country_name", coalesce("country_name", "country"))


def rank_production(production: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Rank all markets by production within each year, and add export and domestic shares."""
    produced_col = "vehicles_produced_units"
    exported_col = "vehicles_exported_units"
    ranked_df = rank_within(production, ["year"], produced_col, "rank")
    return with_production_country_name(ranked_df, country_codes).select(
        "market_id",
        "year",
        "country_name",
        "country_code",
        produced_col,
        exported_col,
        "domestic_sales_estimate",
        percent_of(exported_col, produced_col, 1).alias("export_intensity_pct"),
        percent_of("domestic_sales_estimate", produced_col, 1).alias(
            "domestic_retention_pct"
        ),
        col("rank").cast("int").alias("production_rank"),
        "notes",
    )


def trade_flows(trade_lines: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Deduplicate customs lines, and add reporter and partner names and the unit value."""
    flows_df = dedupe(
        trade_lines.select(*TRADE_LINE_KEYS, "net_wgt_kg", "primary_value_usd"),
        TRADE_LINE_KEYS,
    )
    for prefix in ("reporter", "partner"):
        flows_df = with_country(flows_df, country_codes, prefix)
    return flows_df.select(
        "year",
        col("reporter_code").alias("reporter_m49"),
        "reporter_iso2",
        "reporter_name",
        "flow_code",
        recode("flow_code", FLOW_LABELS).alias("flow_label"),
        col("partner_code").alias("partner_m49"),
        "partner_iso2",
        "partner_name",
        col("qty").alias("quantity_units"),
        col("net_wgt_kg").alias("net_weight_kg"),
        "fob_value_usd",
        "primary_value_usd",
        unit_value("fob_value_usd", "qty").alias("usd_per_unit"),
    )
