"""Deduplicate by key, keeping the latest revision or a deterministically chosen row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, xxhash64


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Keep the row with the highest ``version`` for each key, preserving its null values.

    Rows with the same key and version must be identical. Each column is aggregated separately, so
    Spark can prune unused columns and use hash instead of sort aggregation if the rest are numeric.
    """
    value_cols = [name for name in df.columns if name not in (*keys, version)]
    latest_values = [max_by(name, version).alias(name) for name in value_cols]
    return (
        df.groupBy(*keys)
        .agg(F.max(version).alias(version), *latest_values)
        .select(*df.columns)
    )


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one whole row per key. Unlike ``dropDuplicates``, this is independent of row order."""
    value_cols = [col(name) for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    fingerprint = xxhash64(*value_cols, *(column.isNull() for column in value_cols))
    fingerprinted = df.withColumn("_fingerprint", fingerprint)
    return latest_per_key(fingerprinted, keys, "_fingerprint").drop("_fingerprint")
