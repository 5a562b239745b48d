"""Export the market summary to CSV and build country and world forecasts from the export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from furrow.forecasting.baselines import growth_rate_forecast
from furrow.forecasting.ensemble import BOUND_FACTORS, WEIGHTS, ensemble_forecast
from furrow.forecasting.queries import REPORT_CUTOFF
from furrow.forecasting.series import Series, next_periods
from furrow.functions.numeric import truncate_to_long
from furrow.operators.joins import join_summary
from furrow.plans.gold.volumes import WORLD_ROW
from furrow.sources.lineage import without_lineage
from furrow.sources.text_files import read_csv, write_csv

SUMMARY = "gold_market_summary"
OUTLOOK = "country_forecast"
SUMMARY_SCHEMA = (
    "year int, country string, country_code string, data_type string, units_sold bigint, "
    "global_units bigint, country_share_pct double, yoy_growth_pct double, cagr_5yr_pct double, "
    "is_top5 boolean"
)


def country_outlook(
    summary: DataFrame,
    cutoff_year: int = REPORT_CUTOFF,
    growth_since: int = 2021,
    horizon: int = 2,
) -> DataFrame:
    """Return the ensemble forecast for the ``horizon`` years after the end of each series.

    The first step also includes trend and moving-average baselines. The world total is forecast
    from its own series rather than summed from the country forecasts.
    """
    is_world = col("data_type").eqNullSafe(WORLD_ROW["data_type"])
    series = Series(
        summary.withColumn("is_world", is_world), ["country", "is_world"], "year"
    )
    ensemble_df = ensemble_forecast(series, cutoff_year, next_periods(horizon))
    step = col("year") - col("forecast_year") + 1
    return join_summary(
        ensemble_df, growth_rate_forecast(series, growth_since), series.keys
    ).select(
        *series.keys,
        step.alias("step"),
        "year",
        "n_train",
        "status",
        *(
            truncate_to_long(name).alias(name)
            for name in ("ensemble_units", *WEIGHTS, *BOUND_FACTORS)
        ),
        *(
            when(step == 1, col(name)).alias(name)
            for name in ("trend_forecast", "ma3_forecast")
        ),
    )


def export_summary(
    summary: DataFrame, output_dir: str, single_file: bool = False
) -> None:
    """Overwrite the CSV export of the market summary, without lineage columns."""
    write_csv(without_lineage(summary), f"{output_dir}/{SUMMARY}", single_file)


def forecast_from_export(
    spark: SparkSession, output_dir: str, single_file: bool = False
) -> DataFrame:
    """Forecast from the exported summary only, overwrite the outlook CSV, and read it back."""
    outlook = country_outlook(
        read_csv(spark, f"{output_dir}/{SUMMARY}", SUMMARY_SCHEMA)
    )
    write_csv(outlook, f"{output_dir}/{OUTLOOK}", single_file)
    return read_csv(spark, f"{output_dir}/{OUTLOOK}", outlook.schema)
