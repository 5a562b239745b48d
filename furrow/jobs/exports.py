"""Export gold tables as JSON and forecasts as CSV for consumers outside Spark."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, explode, lit, map_from_arrays

from furrow.forecasting import ensemble, planning
from furrow.forecasting.queries import FORECAST_YEARS, REPORT_CUTOFF, market_sales
from furrow.session import materialize, run_concurrently
from furrow.sources.lineage import without_lineage
from furrow.sources.tables import read_tables
from furrow.sources.text_files import read_csv, write_csv, write_json


def export_json(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    single_file: bool = False,
    plain: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite one JSON directory per table, without lineage columns, and read each back.

    JSON Lines repeats the column names in every record, so part files are gzipped unless
    ``plain`` is set. Single-file output is never compressed, so that it stays splittable.
    """

    def export_table(name: str) -> DataFrame:
        df = without_lineage(tables[name])
        path = f"{output_dir}/{name}"
        write_json(df, path, single_file, gzip=not (plain or single_file))
        return spark.read.schema(df.schema).json(path)

    return run_concurrently(spark, export_table, tables)


def column_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and ``non_null_count`` for each column of each table."""

    def count_non_nulls(name: str) -> DataFrame:
        columns = tables[name].columns
        non_null_counts = map_from_arrays(lit(columns), array(*map(count, columns)))
        counts = tables[name].agg(
            count("*").alias("row_count"), non_null_counts.alias("filled")
        )
        return counts.select(
            lit(name).alias("table_name"),
            explode("filled").alias("column_name", "non_null_count"),
            "row_count",
        )

    coverage = reduce(DataFrame.union, map(count_non_nulls, tables))
    return coverage.select("table_name", "column_name", "row_count", "non_null_count")


def export_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    cutoff_year: int = REPORT_CUTOFF,
    years: Sequence[int] = FORECAST_YEARS,
    single_file: bool = False,
) -> dict[str, DataFrame]:
    """Forecast every market, overwrite one CSV directory per report, and read each back.

    The models are fitted once; the totals and accuracy reports share the materialized result.
    """
    segment_sales, markets = read_tables(spark, data_dir, "segment_sales", "markets")
    ensemble_df = ensemble.ensemble_forecast(
        market_sales(spark, data_dir), cutoff_year, years
    )
    forecasts = materialize(ensemble_df, "forecasts")
    reports = {
        "forecast_total": ensemble.forecast_report(forecasts),
        "forecast_accuracy": ensemble.accuracy_report(forecasts, years[0]),
        "forecast_hp_segments": planning.segment_mix_forecast(segment_sales),
        "forecast_emerging_states": planning.penetration_upside(markets),
    }

    def export_report(name: str) -> DataFrame:
        df, path = reports[name], f"{output_dir}/{name}"
        write_csv(df, path, single_file)
        return read_csv(spark, path, df.schema)

    return run_concurrently(spark, export_report, reports)
