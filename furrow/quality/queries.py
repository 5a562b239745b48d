"""Quality reports on a folder of raw tables. They persist nothing and failed checks never raise."""

from pyspark.sql import DataFrame, SparkSession

from furrow.plans.gold.queries import gold_tables
from furrow.plans.silver.queries import silver_tables
from furrow.quality import gates
from furrow.quality.markets import market_quality
from furrow.sources.tables import read_tables


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and observed value of every silver layer check."""
    return gates.silver_gate(spark, silver_tables(spark, data_dir))


def gold_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and observed value of every gold layer check."""
    return gates.gold_gate(spark, gold_tables(spark, data_dir))


def market_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each market against the silver thresholds."""
    tables = read_tables(
        spark, data_dir, "annual_sales", "month_profile", "brand_shares"
    )
    return market_quality(*tables)
