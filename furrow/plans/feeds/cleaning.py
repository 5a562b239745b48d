"""Row-level cleaning of the four feeds. All transformations are narrow (no shuffles).

Countries are joined separately, with ``plans.markets.with_market``, so that summaries can join
markets after aggregating.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, month, posexplode, trim, year

from furrow.functions import fiscal
from furrow.functions.labels import recode
from furrow.functions.numeric import THOUSAND, allocate
from furrow.functions.parsing import parse_date, parse_decimal, parse_integer

PRODUCT = "Haulers"

# Maps each horsepower label in the dealer feed to its band code.
BAND_CODES = {
    "< 40 HP": "sub40HP",
    "40 < 100 HP": "mid40to100HP",
    "100+ HP": "plus100HP",
}

# Typical percentage of annual sales in each month, January to December.
MONTH_WEIGHTS = (7.9, 4.8, 5.1, 6.4, 9.0, 10.6, 12.6, 9.6, 8.0, 6.2, 10.2, 9.6)


def fiscal_sales(raw_sales: DataFrame, product: str = PRODUCT) -> DataFrame:
    """Filter fiscal-year sales to one product, parse the start year and convert to units."""
    return raw_sales.where(col("vehicle_type") == product).select(
        "market_id",
        fiscal.fiscal_to_year("fiscal_year", "start").alias("calendar_year"),
        fiscal.short_fiscal_label("fiscal_year").alias("fiscal_year_label"),
        (col("value").cast("bigint") * THOUSAND).alias("units_sold"),
        col("value").alias("units_sold_thousands"),
        "notes",
    )


def monthly_sales(raw_sales: DataFrame) -> DataFrame:
    """Return dealer sales with a date and standard band codes. Unmapped labels are only trimmed."""
    return raw_sales.select(
        "market_id",
        "year",
        "month",
        fiscal.month_start("year", "month").alias("month_date"),
        recode(trim("hp_category"), BAND_CODES).alias("hp_category"),
        "drive_type",
        "units_sold",
    )


def month_and_season_columns() -> list[Column]:
    """Return ``month_num`` and the month name and crop season columns derived from it."""
    return [
        col("month_num"),
        fiscal.month_name("month_num").alias("month_name"),
        fiscal.season_of("month_num", fiscal.CROP_SEASONS).alias("season"),
    ]


def monthly_estimates(
    yearly_sales: DataFrame, weights: Sequence[float] = MONTH_WEIGHTS
) -> DataFrame:
    """Explode each cleaned fiscal-year row into twelve monthly estimates with their crop season.

    Estimates are truncated to whole units.
    """
    months = posexplode(lit([float(weight) for weight in weights])).alias(
        "at", "pct_share"
    )
    exploded = yearly_sales.select("*", months).withColumn("month_num", col("at") + 1)
    return exploded.select(
        *yearly_sales.drop("units_sold", "units_sold_thousands", "notes").columns,
        *month_and_season_columns(),
        allocate("units_sold", "pct_share", to_nearest=False).alias("estimated_units"),
        "pct_share",
    )


def trade(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Filter to trade records with a positive value and rename the columns for reporting."""
    return records.where(col("primary_value") > 0).select(
        *keep,
        parse_integer("period").alias("year"),
        col("reporter_desc").alias("exporter_country"),
        col("reporter_code").alias("exporter_code"),
        col("partner_desc").alias("partner_country"),
        col("primary_value").alias("trade_value_usd"),
        col("net_wgt").alias("net_weight_kg"),
        col("qty").alias("quantity_units"),
        col("cmd_code").alias("hs_code"),
        col("flow_code").alias("flow_type"),
    )


def price_index(observations: DataFrame) -> DataFrame:
    """Parse price observations and keep those with a positive value. Invalid dates become null."""
    parsed = observations.withColumns(
        {"obs_date": parse_date("date_text"), "index_val": parse_decimal("index_value")}
    )
    return parsed.where(col("index_val") > 0).select(
        "file_id",
        "zone_id",
        "series_id",
        "series_name",
        "obs_date",
        year("obs_date").alias("year"),
        month("obs_date").alias("month"),
        "index_val",
    )
