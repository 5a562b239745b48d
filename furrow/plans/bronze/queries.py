"""Load reports for the landed feeds, computed from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from furrow.plans.bronze import landed
from furrow.sources.tables import read_landed_files


def response_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of every landed API response, with the reason if it was skipped."""
    return landed.response_statuses(read_landed_files(spark, data_dir))
