"""Parsers for the four landed feeds: trade and prices (JSON), land use and value chain (CSV)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from furrow.functions.parsing import json_text, parse_date, parse_decimal, parse_whole
from furrow.sources.landed_csv import read_landed_csv, read_landed_csv_inferred
from furrow.sources.lineage import SOURCE_FILE
from furrow.sources.responses import classify_responses, explode_responses

# The array field that holds each JSON feed's records, and the schema of a trade record.
RECORD_ARRAYS = {"trade": "data", "series": "observations"}
TRADE_FIELDS = (
    "period variant, reporterCode string, reporterDesc variant, partnerDesc variant, "
    "primaryValue string, netWgt string, qty string, cmdCode variant, flowCode variant"
)
LAND_USE_SCHEMA = (
    "area_code int, area_code_m49 string, area string, item_code int, item string, "
    "element_code int, element string, year_code int, year int, unit string, value double, "
    "flag string, note string"
)
SERIES_START = date(2000, 1, 1)


def _filter_feed(landed: DataFrame, feed: str) -> DataFrame:
    return landed.where(col("feed") == feed)


def trade_responses(landed: DataFrame) -> DataFrame:
    """Parse valid trade responses into one row per record. Numeric fields may arrive as strings."""
    records = explode_responses(
        _filter_feed(landed, "trade"),
        RECORD_ARRAYS["trade"],
        TRADE_FIELDS,
        keep=["file_id"],
    )
    return records.select(
        "file_id",
        json_text("period").alias("period"),
        parse_whole("reporterCode").alias("reporter_code"),
        json_text("reporterDesc").alias("reporter_desc"),
        json_text("partnerDesc").alias("partner_desc"),
        parse_decimal("primaryValue").alias("primary_value"),
        parse_decimal("netWgt").alias("net_wgt"),
        parse_decimal("qty").alias("qty"),
        json_text("cmdCode").alias("cmd_code"),
        json_text("flowCode").alias("flow_code"),
    )


def series_responses(landed: DataFrame, start: date = SERIES_START) -> DataFrame:
    """Return one row per price observation, with the date and value as raw strings.

    Observations dated before ``start`` are dropped; those with an unparseable date are kept.
    """
    observations = explode_responses(
        _filter_feed(landed, "series"),
        RECORD_ARRAYS["series"],
        "date string, value string",
        keep=["file_id", "zone_id", "series_id", "series_name"],
    )
    filtered = observations.where(coalesce(parse_date("date") >= start, lit(True)))
    return filtered.withColumnsRenamed({"date": "date_text", "value": "index_value"})


def response_statuses(landed: DataFrame) -> DataFrame:
    """Return the load status of every JSON response, including the reason if it was skipped."""
    trade_statuses, series_statuses = (
        classify_responses(
            _filter_feed(landed, feed), array_field, keep=["file_id", "feed"]
        )
        for feed, array_field in RECORD_ARRAYS.items()
    )
    return trade_statuses.unionByName(series_statuses)


def skipped_responses(landed: DataFrame, feed: str) -> DataFrame:
    """Return a JSON feed's responses that produced no records, with the reason in ``status``."""
    statuses = classify_responses(
        _filter_feed(landed, feed), RECORD_ARRAYS[feed], ["file_id", "file_name"]
    )
    return statuses.where(col("record_count") == 0).drop("record_count")


def land_use(landed: DataFrame) -> DataFrame:
    """Parse the land-use CSV files into one row per record, with the source file for lineage."""
    records = read_landed_csv(
        _filter_feed(landed, "land_use"),
        LAND_USE_SCHEMA,
        keep=["file_id", "zone_id", "file_name"],
    )
    return records.withColumn(SOURCE_FILE, col("file_name")).drop("file_name")


def value_chain(landed: DataFrame) -> DataFrame:
    """Parse the value-chain CSV files, which have no declared schema, into one row per stage.

    The schema is inferred across all files. Numeric columns are then converted to integers, so that
    a malformed value in one file cannot change the output schema.
    """
    string_cols = ["stage", "players"]
    numeric_cols = ["index_value_100", "margin_pct"]
    id_cols = ["file_id", "zone_id"]
    schema_hints = dict.fromkeys(string_cols, "string")
    stages = read_landed_csv_inferred(
        _filter_feed(landed, "value_chain"),
        string_cols + numeric_cols,
        id_cols,
        schema_hints,
    )
    integer_exprs = (
        parse_whole(col(name).cast("string")).alias(name) for name in numeric_cols
    )
    return stages.select(*id_cols, *string_cols, *integer_exprs)
