"""Upsert changed rows into a partitioned Parquet table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from furrow.operators.revisions import latest_per_key
from furrow.sources import folders
from furrow.sources.tables import literal_table
from furrow.sources.warehouse import FULL_OVERWRITE_OPTIONS, Warehouse


@dataclass(frozen=True)
class KeyedTable:
    """A table that stores only the row with the highest ``version`` for each key.

    ``partition_by`` must be a low-cardinality key column, such as a year. Columns prefixed with an
    underscore are internal to merges. Concurrent writers are not supported.
    """

    warehouse: Warehouse
    layer: str
    name: str
    schema: str
    keys: Sequence[str]
    version: str
    partition_by: str

    @property
    def spark(self) -> SparkSession:
        """The warehouse's Spark session."""
        return self.warehouse.spark

    @property
    def path(self) -> str:
        """The directory containing the table's partitions."""
        return self.warehouse.path(self.layer, self.name)

    def read(self) -> DataFrame:
        """Read the table without its internal columns. It is empty before the first merge."""
        stored_df = self._stored()
        return stored_df.drop(
            *(name for name in stored_df.columns if name.startswith("_"))
        )

    def upsert(self, changes_df: DataFrame) -> None:
        """Insert new keys and replace older versions. This operation is idempotent."""

        def merge_latest_records(stored_df: DataFrame) -> DataFrame:
            combined_df = stored_df.union(changes_df.select(*stored_df.columns))
            return latest_per_key(combined_df, self.keys, self.version)

        self.merge(changes_df, merge_latest_records)

    def merge(
        self, changes_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions affected by ``changes_df``, applying ``merge_fn`` to their rows.

        The merged partitions are fully staged before they overwrite the stored ones, and the next
        merge completes any interrupted overwrite, so a failure at any point causes no data loss.
        """
        self._publish_staged()
        stored_df = self._stored()
        if folders.exists(self.spark, self.path):
            stored_df = stored_df.where(self._in_partitions_of(changes_df))
        merged_df = merge_fn(stored_df).hint("rebalance", self.partition_by)
        merged_df.write.options(**FULL_OVERWRITE_OPTIONS).parquet(
            self._staging, "overwrite", self.partition_by
        )
        self._publish_staged()
        if folders.count_matching(self.spark, f"{self.path}/{self.partition_by}=*"):
            self.warehouse.register(self.layer, self.name, self.path)

    def _stored(self) -> DataFrame:
        if not folders.exists(self.spark, self.path):
            return literal_table(self.spark, [], self.schema)
        return self._read(self.path)

    @property
    def _staging(self) -> str:
        return f"{self.path}.staged"

    def _read(self, path: str) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def _in_partitions_of(self, changes_df: DataFrame) -> Column:
        # Literal values enable partition pruning. Only one value per partition is collected.
        partition_col = col(self.partition_by)
        values = [
            row[0] for row in changes_df.select(partition_col).distinct().collect()
        ]
        return partition_col.isin(values) | (
            partition_col.isNull() & lit(None in values)
        )

    def _publish_staged(self) -> None:
        # The _SUCCESS marker exists only while the staged data is complete but not yet published.
        success_marker = f"{self._staging}/_SUCCESS"
        if folders.exists(self.spark, success_marker):
            writer = self._read(self._staging).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.path, "overwrite", self.partition_by)
            folders.rename(self.spark, success_marker, f"{self._staging}/_PUBLISHED")
