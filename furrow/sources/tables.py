"""Schemas and readers for the raw tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

SCHEMAS = {
    "country_codes": "m49_code bigint, iso2_code string, country_name string",
    "markets": (
        "market_id bigint, zone_id bigint, state string, country string, country_code string, "
        "share_pct double, dominant_hp string, key_crop string, avg_farm_ha double, "
        "irrigation_pct bigint, smallholder_pct bigint, vehicles_per_kha double, "
        "national_avg_kha double, net_sown_area_mha double, cagr_forecast_pct double"
    ),
    "annual_sales": (
        "report_id bigint, market_id bigint, fiscal_year string, year_start int, year_end int, "
        "total_units_sold bigint, source string, received_at timestamp_ntz"
    ),
    "month_profile": (
        "market_id bigint, month int, month_name string, avg_share_pct double, "
        "season_label string, notes string"
    ),
    "brand_shares": (
        "market_id bigint, brand string, parent_company string, country_of_origin string, "
        "market_share_2023_pct double, hp_range_focus string, key_models string, notes string"
    ),
    "segment_sales": (
        "report_id bigint, market_id bigint, year int, under_40hp_units int, "
        "hp40_to_100_units int, over_100hp_units int, hp_4wd_units int, total_2wd_4wd int, "
        "source string"
    ),
    "production": (
        "market_id bigint, country string, country_code string, year int, "
        "vehicles_produced_units int, vehicles_exported_units int, domestic_sales_estimate int, "
        "notes string"
    ),
    "trade_flows": (
        "year int, reporter_code bigint, flow_code string, partner_code bigint, "
        "net_wgt_kg double, fob_value_usd double, primary_value_usd double, qty int, "
        "received_at timestamp_ntz"
    ),
    "index_series": "zone_id bigint, series_id string, observation_date date, value double",
    "fiscal_sales": (
        "market_id bigint, fiscal_year string, state string, vehicle_type string, value int, "
        "units string, notes string"
    ),
    "monthly_sales": (
        "market_id bigint, year int, month int, hp_category string, drive_type string, "
        "units_sold int, received_at timestamp_ntz"
    ),
    "landed_files": (
        "file_id bigint, feed string, zone_id bigint, file_name string, series_id string, "
        "series_name string, http_status int, landed_at timestamp_ntz, body string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named raw tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed downloads, one row per file."""
    return read_table(spark, data_dir, "landed_files")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so it needs no Python worker."""
    records = array(*(struct(*map(lit, row)) for row in rows))
    typed_records = records.cast(ArrayType(StructType.fromDDL(schema)))
    return spark.range(0, 1, 1, 1).select(inline(typed_records))
