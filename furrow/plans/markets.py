"""Market lookups, home and peer countries, and the yearly sales series shared across plans."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from furrow.operators.revisions import latest_per_key

HOME_COUNTRY = "Avrenia"
PEER_COUNTRY = "Belmora"


def with_market(df: DataFrame, markets: DataFrame, *attribute_cols: str) -> DataFrame:
    """Left join market attributes and place them after ``market_id``. Unknown markets get nulls."""
    other_cols = [name for name in df.columns if name != "market_id"]
    joined = df.join(markets.select("market_id", *attribute_cols), "market_id", "left")
    return joined.select("market_id", *attribute_cols, *other_cols)


def get_latest_reports(reports: DataFrame, year_col: str) -> DataFrame:
    """Return the report with the highest ``report_id`` for each market and non-null year."""
    return latest_per_key(
        reports.where(col(year_col).isNotNull()), ["market_id", year_col], "report_id"
    )


def sales_series(annual_sales: DataFrame) -> DataFrame:
    """Return each market's ``units_sold`` by ``year_start``, dropping years revised to null."""
    return (
        get_latest_reports(annual_sales, "year_start")
        .withColumnRenamed("total_units_sold", "units_sold")
        .where(col("units_sold").isNotNull())
        .select("market_id", "fiscal_year", "year_start", "units_sold")
    )
