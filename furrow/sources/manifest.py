"""Ingestion manifest that maps CSV files to bronze tables."""

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from furrow.sources.tables import SCHEMAS
from furrow.sources.text_files import read_csv


@dataclass(frozen=True)
class CsvSource:
    """A CSV file or folder that feeds a bronze table. Several sources may feed the same table.

    ``constants`` adds literal columns missing from the file, such as ``market_id`` for a
    single-market file or ``series_id`` for a single-series file.
    """

    table: str
    path: str
    schema: str | None = None
    delimiter: str = ","
    multiline: bool = True
    constants: Mapping[str, str | int] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        """The last component of the path."""
        return self.path.rstrip("/").rpartition("/")[2]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source with its declared or inferred schema, and add the constant columns."""
        constant_cols = {
            name: lit(value).cast("bigint" if isinstance(value, int) else "string")
            for name, value in self.constants.items()
        }
        df = read_csv(spark, self.path, self.schema, self.delimiter, self.multiline)
        return df.withColumns(constant_cols)


def build_csv_manifest(
    input_dir: str, tables: Iterable[str], custom_sources: Collection[CsvSource] = ()
) -> list[CsvSource]:
    """Return ``custom_sources`` plus a ``<input_dir>/<table>.csv`` source for each other table."""
    custom_tables = {source.table for source in custom_sources}
    defaults = (
        CsvSource(name, f"{input_dir}/{name}.csv", SCHEMAS[name]) for name in tables
    )
    return [
        *custom_sources,
        *(source for source in defaults if source.table not in custom_tables),
    ]


def read_manifest(path: str) -> list[CsvSource]:
    """Read sources from a local JSON file containing a list of ``CsvSource`` objects."""
    return [
        CsvSource(**entry)
        for entry in json.loads(Path(path).read_text(encoding="utf-8"))
    ]
