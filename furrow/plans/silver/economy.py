"""Economic indicators for each zone: prices, farm income and arable land."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from furrow.functions.labels import recode
from furrow.functions.numeric import exact_mean, rescale, round_double
from furrow.functions.windows import growth_pct, series_window
from furrow.operators.joins import join_summary
from furrow.operators.reshape import pivot_entities
from furrow.operators.series import fill_missing_periods

FIRST_YEAR, LAST_YEAR = 2000, 2025

# Source series ID for each yearly column. Columns in MAIN_INDICES also get a growth rate.
INDEX_SERIES = {
    "avg_farm_equip_ppi": "equip_ppi",
    "avg_farm_equip_ppi_detail": "equip_ppi_detail",
    "avg_corn_ppi": "corn_ppi",
    "avg_wheat_ppi": "wheat_ppi",
    "net_farm_income_bn_usd": "farm_income",
}
MAIN_INDICES = (
    "avg_farm_equip_ppi",
    "avg_corn_ppi",
    "avg_wheat_ppi",
    "net_farm_income_bn_usd",
)

# Maps official country names in the land-use files to the short names used everywhere else.
SHORT_NAMES = {
    "Federal Republic of Avrenia": "Avrenia",
    "Belmoran Federation": "Belmora",
}


def annual_indices(
    index_series: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Pivot yearly means of five series into columns, for every zone and year in the range."""
    year = F.year("observation_date")
    is_in_scope = col("series_id").isin(*INDEX_SERIES.values()) & year.between(
        first_year, last_year
    )
    # Out-of-scope rows become one null group per zone, so it gets a spine without a second scan.
    observations = index_series.select(
        "zone_id",
        when(is_in_scope, col("series_id")).alias("series_id"),
        when(is_in_scope, year).otherwise(first_year).alias("year"),
        when(is_in_scope, col("value")).alias("value"),
    )
    yearly_means = observations.groupBy("zone_id", "series_id", "year").agg(
        round_double(exact_mean("value"), 2).alias("mean")
    )
    # Repartition by zone so the pivot, gap filling and growth rates share one shuffle.
    pivoted = pivot_entities(
        yearly_means.repartition("zone_id"),
        ["zone_id", "year"],
        "series_id",
        "mean",
        INDEX_SERIES,
    )
    zone_window = series_window(["zone_id"], "year")
    return fill_missing_periods(
        pivoted, ["zone_id"], "year", first_year, last_year
    ).withColumns(
        {
            f"{index_col}_yoy_pct": growth_pct(index_col, zone_window)
            for index_col in MAIN_INDICES
        }
    )


def arable_land(
    land_use: DataFrame,
    country_codes: DataFrame,
    first_year: int = 1990,
    short_names: Mapping[str, str] = SHORT_NAMES,
) -> DataFrame:
    """Return arable area per country in the lookup table, in thousands and millions of hectares."""
    areas = land_use.where(
        col("element").ilike("area")
        & (col("year") >= first_year)
        & col("value").isNotNull()
    ).withColumn("country_name", recode("area", short_names))
    known_countries = country_codes.select("country_name").dropna().distinct()
    return join_summary(areas, known_countries, ["country_name"], "left_semi").select(
        "zone_id",
        "country_name",
        col("area_code_m49").alias("m49_code"),
        "year",
        col("value").alias("arable_land_1000_ha"),
        rescale("value", 1000, 3).alias("arable_land_mha"),
        "unit",
        "flag",
    )
