"""Column expressions for flags, bands and labels."""

import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, when

from furrow.functions.columns import ColumnOrName, as_column


def case_when(rules: Mapping[str, Column], default: str) -> Column:
    """Return the first matching rule's label, else ``default``. Null conditions count as false."""
    return coalesce(
        *(when(condition, label) for label, condition in rules.items()), lit(default)
    )


def recode(value: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace the values listed in ``mapping`` and pass all others through."""
    value = as_column(value)
    return coalesce(*(when(value == old, new) for old, new in mapping.items()), value)


def contains_any(text: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Check whether ``text`` contains any of ``substrings`` (case-sensitive). Nulls propagate."""
    return reduce(
        operator.or_, (as_column(text).contains(substring) for substring in substrings)
    )


def is_selected(value: ColumnOrName, selection: Collection[str]) -> Column:
    """Check whether ``value`` is in ``selection``. An empty selection matches every row."""
    return as_column(value).isin(*selection) if selection else lit(True)


def dominant_label(columns: Mapping[str, str]) -> Column:
    """Return the label of the first column that is greater than or equal to all later columns.

    Comparisons with null count as false, so an all-null row gets the last label.
    """
    labels = list(columns)
    values = [col(name) for name in columns.values()]
    rules = {
        label: reduce(
            operator.and_, (values[index] >= other for other in values[index + 1 :])
        )
        for index, label in enumerate(labels[:-1])
    }
    return case_when(rules, default=labels[-1])


def surrogate_key(first: ColumnOrName, *rest: ColumnOrName) -> Column:
    """Concatenate the key parts with underscores, returning null if any part is null."""
    concat_args = [as_column(first).cast("string")]
    for part in rest:
        concat_args += [lit("_"), as_column(part).cast("string")]
    return concat(*concat_args)
