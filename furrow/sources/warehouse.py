"""A layered warehouse of Parquet tables with a load history.

Each table has two directories, ``<root>/<layer>/<table>/a`` and ``b``. A load is written to the
inactive one. It becomes visible when a new file is added to the layer's history, listing the active
directory of every table in the layer. This makes multi-table updates atomic.
"""

import json
import logging
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from furrow.session import run_concurrently, create_work_folder
from furrow.sources import folders
from furrow.sources.lineage import with_lineage
from furrow.sources.tables import literal_table

log = logging.getLogger(__name__)

# The layer for reports on job inputs, such as quality gate results.
REPORTS = "reports"

HISTORY_SCHEMA = (
    "table_name string, version bigint, operation string, num_output_rows bigint, "
    "num_files bigint, written_at timestamp, run_time string"
)

# Overwrite all partitions and write a _SUCCESS marker, regardless of the session defaults.
FULL_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

Plans = Mapping[str, Callable[[], DataFrame]]

# Jobs publish from multiple threads, and each history file is derived from the previous one.
_PUBLISH_LOCK = threading.Lock()


class MissingTableError(LookupError):
    """Raised when a table has no published load."""


class StagedLoad(NamedTuple):
    """Metadata for a table load that is fully written but not yet published."""

    table_name: str
    folder: str
    num_output_rows: int
    num_files: int
    run_time: str | None


@dataclass(frozen=True)
class Warehouse:
    """Layers of tables stored under one root directory.

    With a ``catalog_prefix``, tables are also registered as ``<prefix>_<layer>.<table>`` for SQL
    and BI tools. Jobs always read by path, so they can restart without a persistent catalog.
    """

    spark: SparkSession
    root: str
    catalog_prefix: str | None = None

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared directory for the application's lifetime."""
        return cls(spark, create_work_folder(spark, "warehouse"))

    def path(self, layer: str, table: str) -> str:
        """Return a table's root directory."""
        return f"{self.root}/{layer}/{table}"

    def create_namespace(self, layer: str) -> None:
        """Create a layer's directory and catalog schema if they do not exist."""
        folders.create(self.spark, f"{self.root}/{layer}")
        if self.catalog_prefix:
            self.spark.sql(
                "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)",
                {"name": self._namespace(layer)},
            )

    def stage(
        self,
        layer: str,
        table: str,
        rows: DataFrame,
        run_time: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> StagedLoad:
        """Write rows to a table's inactive directory without publishing them.

        If ``run_time`` is given, the layer's lineage columns are added.
        """
        folder = (
            "b" if self._published(layer).get(table, {}).get("folder") == "a" else "a"
        )
        path = f"{self.path(layer, table)}/{folder}"
        folders.check_safe_to_overwrite(self.spark, path)
        if run_time:
            rows = with_lineage(rows, layer, run_time)
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write.options(
            **FULL_OVERWRITE_OPTIONS
        )
        writer.partitionBy(*partition_by).parquet(path, "overwrite")
        num_files = folders.count_matching(
            self.spark, f"{path}/{'*/' * len(partition_by)}*.parquet"
        )
        return StagedLoad(table, folder, observation.get["rows"], num_files, run_time)

    def stage_all(
        self, layer: str, plans: Plans, run_time: str | None = None
    ) -> dict[str, StagedLoad]:
        """Stage independent tables concurrently.

        ``plans`` maps each table to a function that builds its DataFrame, so one table can be
        written while the next is still being planned.
        """
        return run_concurrently(
            self.spark,
            lambda table: self.stage(layer, table, plans[table](), run_time),
            plans,
        )

    def read_staged(
        self, layer: str, loads: Iterable[StagedLoad]
    ) -> dict[str, DataFrame]:
        """Read staged loads, keyed by table name, for validation or downstream processing."""
        paths = {
            load.table_name: f"{self.path(layer, load.table_name)}/{load.folder}"
            for load in loads
        }
        return run_concurrently(
            self.spark, lambda table: self.spark.read.parquet(paths[table]), paths
        )

    def publish(self, layer: str, loads: Mapping[str, StagedLoad]) -> dict[str, int]:
        """Publish staged loads atomically and return their row counts."""
        now = datetime.now(timezone.utc).isoformat(timespec="milliseconds")
        with _PUBLISH_LOCK:
            self.create_namespace(layer)
            entries = self._published(layer)
            for table, load in loads.items():
                version = entries.get(table, {}).get("version", -1) + 1
                commit_info = {
                    "version": version,
                    "operation": "overwrite",
                    "written_at": now,
                }
                entries[table] = load._asdict() | commit_info
            next_file = (
                f"{self._history_folder(layer)}/{self._publications(layer)}.json"
            )
            folders.write_text(
                self.spark, next_file, "\n".join(map(json.dumps, entries.values()))
            )
        for table, load in loads.items():
            self.register(layer, table, f"{self.path(layer, table)}/{load.folder}")
            log.info("Stored %s.%s: %d rows", layer, table, load.num_output_rows)
        return {table: load.num_output_rows for table, load in loads.items()}

    def replace(
        self,
        layer: str,
        table: str,
        rows: DataFrame,
        run_time: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Stage and publish one table, allowing schema changes, and return its row count."""
        load = self.stage(layer, table, rows, run_time, partition_by)
        return self.publish(layer, {table: load})[table]

    def replace_all(
        self, layer: str, plans: Plans, run_time: str | None = None
    ) -> dict[str, int]:
        """Stage multiple tables, publish them atomically and return their row counts."""
        return self.publish(layer, self.stage_all(layer, plans, run_time))

    def register(
        self, layer: str, table: str, path: str, schema: StructType | None = None
    ) -> None:
        """Register a Parquet directory in the catalog if ``catalog_prefix`` is set.

        By default it is registered as a view, which is replaced atomically. A directory that may
        still be empty requires a ``schema`` and is registered as an external table.
        """
        if not self.catalog_prefix:
            return
        self.create_namespace(layer)
        name = f"`{self._namespace(layer)}`.`{table}`"
        path = folders.qualify_path(self.spark, path)
        if schema is None:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`"
            )
        else:
            folders.create(self.spark, path)
            table_ddl = f"({schema.toDDL()}) USING parquet LOCATION '{path}'"
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {table_ddl}")

    def location(self, layer: str, table: str) -> str:
        """Return the directory containing a table's published data."""
        entry = self._published(layer).get(table)
        if entry is None:
            raise MissingTableError(
                f"{layer}.{table} has not been published under {self.root}."
            )
        return f"{self.path(layer, table)}/{entry['folder']}"

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table's published snapshot, which stays valid until the second subsequent load."""
        return self.spark.read.parquet(self.location(layer, table))

    def read_all(self, layer: str, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read multiple published tables, keyed by name."""
        return run_concurrently(
            self.spark, lambda table: self.read(layer, table), tables
        )

    def read_available(self, layer: str, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read ``tables``, logging and skipping any that are missing or unreadable."""

        def try_read(table: str) -> DataFrame | None:
            try:
                return self.read(layer, table)
            except (MissingTableError, PySparkException, Py4JJavaError) as error:
                log.warning("Cannot read %s.%s: %s", layer, table, error)
                return None

        dfs_by_table = run_concurrently(self.spark, try_read, tables)
        return {table: df for table, df in dfs_by_table.items() if df is not None}

    def history(self, layer: str) -> DataFrame:
        """Return a layer's load history, with one row per table load."""
        folder = self._history_folder(layer)
        if not folders.exists(self.spark, folder):
            return literal_table(self.spark, [], HISTORY_SCHEMA)
        return self.spark.read.schema(HISTORY_SCHEMA).json(folder).distinct()

    def _namespace(self, layer: str) -> str:
        return f"{self.catalog_prefix}_{layer}"

    def _history_folder(self, layer: str) -> str:
        return f"{self.root}/history/{layer}"

    def _publications(self, layer: str) -> int:
        return folders.count_matching(
            self.spark, f"{self._history_folder(layer)}/[0-9]*.json"
        )

    def _published(self, layer: str) -> dict[str, dict]:
        """Return the latest history entry for each table in a layer."""
        num_commits = self._publications(layer)
        latest_file = f"{self._history_folder(layer)}/{num_commits - 1}.json"
        lines = (
            folders.read_text(self.spark, latest_file).splitlines()
            if num_commits
            else []
        )
        return {entry["table_name"]: entry for entry in map(json.loads, lines)}
