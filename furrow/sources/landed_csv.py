"""Parse landed CSV downloads, stored one file per row with the full text in ``body``.

Spark's CSV reader expects files and ``from_csv`` expects one record with a known field count, so
bodies are split with built-in string functions. This runs in the scan task, without a shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    every,
    get,
    lit,
    ltrim,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from furrow.functions.parsing import parse_as

# A field is zero or more quoted sections, then anything up to the next comma or line ending. A
# record is either a line without quotes (the common fast path) or a list of such fields.
_FIELD = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf'([^"\r\n]*+|{_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)'
_TYPE_INFERENCE_ORDER = ("bigint", "double", "date")


def _fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(field, r'\A"|"("?)', "$1")
        return when(field.startswith('"'), unquoted).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def parse_csv_records(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per CSV data record, with the ``keep`` columns, ``_fields`` and ``_header``.

    A byte-order mark and blank lines are ignored, and a null body produces no rows.
    """
    text = ltrim("body", lit("\N{BYTE ORDER MARK}"))
    lines = array_remove(regexp_extract_all(text, lit(_RECORD)), "")
    # Use outer generators: for inner ones, Spark adds a filter that parses the body again.
    return (
        files.select(*keep, transform(lines, _fields).alias("_records"))
        .withColumn("_header", get("_records", 0))
        .select(
            *keep, "_header", posexplode_outer("_records").alias("_line", "_fields")
        )
        .where(col("_line") > 0)
    )


def _parse_field_by_position(position: Column | int, data_type: str) -> Column:
    return parse_as(nullif(get("_fields", position), lit("")), data_type)


def read_landed_csv(files: DataFrame, schema: str, keep: Sequence[str]) -> DataFrame:
    """Parse CSV bodies, applying ``schema`` by position and ignoring header names.

    Empty, missing or unparseable fields become null; extra fields are ignored.
    """
    typed_cols = (
        _parse_field_by_position(position, field.dataType.simpleString()).alias(
            field.name
        )
        for position, field in enumerate(StructType.fromDDL(schema))
    )
    return parse_csv_records(files, keep).select(*keep, *typed_cols)


def _parse_field_by_name(name: str, data_type: str) -> Column:
    return _parse_field_by_position(
        array_position("_header", name).cast("int") - 1, data_type
    )


def infer_landed_types(files: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type that fits each column's values across all files.

    Empty fields fit every type. Runs one aggregation that scans all values and collects one row.
    """

    def infer_type(name: str) -> Column:
        is_empty = _parse_field_by_name(name, "string").isNull()
        candidate_types = (
            when(
                every(is_empty | _parse_field_by_name(name, data_type).isNotNull()),
                data_type,
            )
            for data_type in _TYPE_INFERENCE_ORDER
        )
        return coalesce(*candidate_types, lit("string")).alias(name)

    return (
        parse_csv_records(files, []).agg(*map(infer_type, columns)).first().asDict()
        if columns
        else {}
    )


def read_landed_csv_inferred(
    files: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    hints: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse ``columns`` from CSV bodies with inferred types, using each file's own header.

    A column missing from a file's header is null, and unrequested columns are ignored. ``hints``
    overrides inferred types, for example to keep codes such as ``007`` as strings.
    """
    hints = hints or {}
    types = {
        **infer_landed_types(files, [name for name in columns if name not in hints]),
        **hints,
    }
    typed_cols = (
        _parse_field_by_name(name, types[name]).alias(name) for name in columns
    )
    return parse_csv_records(files, keep).select(*keep, *typed_cols)
