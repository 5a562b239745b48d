"""Helpers for building small DataFrames and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow.crosscheck import load_statement
from furrow.sources.tables import SCHEMAS


def create_df(spark, schema, rows):
    """Create a DataFrame from a DDL schema string and rows."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def evaluate(spark, expression, schema, rows):
    """Evaluate ``expression`` on each row and return the results in input order."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


def run_duckdb(data_dir, sql):
    """Run ``sql`` in DuckDB on the raw tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir) / f"{table}.parquet")
            ).create_view(table)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_sql_statement(data_dir, name):
    """Run the library's SQL statement ``name`` in DuckDB and return its rows."""
    return run_duckdb(data_dir, load_statement(name))[1]


def _sort_key(row):
    values = (float(f"{round(v, 6):.7g}") if isinstance(v, float) else v for v in row)
    return [(value is not None, value) for value in values]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-7)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that rows match, including duplicates, ignoring order and floating-point noise."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_matches_statement(df, data_dir, name):
    """Assert that ``df`` has the columns and rows returned by the library's SQL statement ``name``."""
    columns, rows = run_duckdb(data_dir, load_statement(name))
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def physical_plan(df):
    """Return the physical plan as text. This is the final AQE plan once ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
