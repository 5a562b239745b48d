"""Read and write CSV and JSON files. CSV has a header row and escapes quotes by doubling them."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from furrow.sources import folders

_CSV_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Gzip files are not splittable, so cap their size regardless of the table's size.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 500_000,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    delimiter: str = ",",
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or directory. Empty or unparseable fields become null.

    A ``schema`` is applied by position, ignoring the header names. Without one, column names come
    from the header and types are inferred.

    Quoted fields may contain line breaks, so each file is read by a single task. Disable
    ``multiline`` for sources known to have one record per line, so Spark can split large files.
    """
    reader = spark.read.options(**_CSV_DIALECT, sep=delimiter, multiLine=multiline)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with CSV files, preserving whitespace and microsecond precision."""
    writer = _build_overwrite_writer(df, path, single_file)
    writer.options(**_CSV_DIALECT, timestampNTZFormat=_MICROSECONDS).csv(path)


def write_json(
    df: DataFrame, path: str, single_file: bool = False, gzip: bool = False
) -> None:
    """Overwrite ``path`` with UTF-8 JSON Lines files, optionally compressed as ``.json.gz``."""
    _build_overwrite_writer(df, path, single_file).options(
        **(_GZIP_OPTIONS if gzip else {})
    ).json(path)


def _build_overwrite_writer(
    df: DataFrame, path: str, single_file: bool
) -> DataFrameWriter:
    folders.check_safe_to_overwrite(df.sparkSession, path)
    # Use repartition rather than coalesce so that only the write runs in a single task.
    return (df.repartition(1) if single_file else df).write.mode("overwrite")
