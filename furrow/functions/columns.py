"""Small helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column in the mapping to its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def record(**fields: ColumnOrName) -> Column:
    """Build a struct from the named fields."""
    return struct(*alias_columns(fields))


def explode_records(records: Iterable[Column]) -> Column:
    """Explode ``records`` into one row per struct, with one column per field."""
    return inline(array(*records))
