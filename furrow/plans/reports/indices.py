"""Profiles of the published price, income and weather series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from furrow.functions.numeric import round_double
from furrow.operators.series import compute_annual_means
from furrow.operators.totals import with_median
from furrow.plans.silver.economy import FIRST_YEAR


def annual_averages(index_series: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Resample each series to calendar-year means, regardless of its original frequency."""
    keys = ["zone_id", "series_id"]
    return compute_annual_means(
        index_series, keys, "observation_date", "value", first_year
    ).select(*keys, "year", round_double("mean", 1).alias("avg_value"), "observations")


def high_income_flags(index_series: DataFrame) -> DataFrame:
    """Flag farm-income observations at or above their approximate global median."""
    incomes = index_series.where(col("series_id") == "farm_income").drop("series_id")
    return with_median(incomes, [], "value", "median_income").withColumn(
        "high_income_flag", col("value") >= col("median_income")
    )
