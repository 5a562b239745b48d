"""Fiscal years, months and seasons. By default a fiscal year runs from April to March."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    lpad,
    make_date,
    pmod,
    substring,
    substring_index,
    try_add,
    when,
)

from furrow.functions.columns import ColumnOrName, as_column
from furrow.functions.labels import case_when
from furrow.functions.parsing import parse_integer

APRIL = 4
MONTH_NAMES = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]


class Seasons(NamedTuple):
    """A mapping of seasons to calendar months, with a default season for unlisted months."""

    months: Mapping[str, Sequence[int]]
    otherwise: str


DEMAND_SEASONS = Seasons({"HIGH": (6, 7, 8), "LOW": (12, 1, 2)}, "MEDIUM")
CROP_SEASONS = Seasons(
    {"Kharif (Jun–Sep)": (6, 7, 8, 9), "Rabi (Oct–Feb)": (10, 11, 12, 1, 2)},
    "Harvest / Slack (Mar–May)",
)


def fiscal_to_year(label: ColumnOrName, anchor: str = "start") -> Column:
    """Return the ``start`` year (2023) or ``end`` year (2024) of a label such as ``2023-24``."""
    offset = {"start": 0, "end": 1}[anchor]
    return try_add(parse_integer(substring_index(label, "-", 1)), lit(offset))


def fiscal_label(start_year: ColumnOrName) -> Column:
    """Format the label of the fiscal year that starts in ``start_year``, such as ``1999-00``."""
    year = as_column(start_year).cast("bigint")
    end_suffix = lpad(pmod(year + 1, 100).cast("string"), 2, "0")
    return concat(year.cast("string"), lit("-"), end_suffix)


def short_fiscal_label(label: ColumnOrName) -> Column:
    """Convert a label such as ``2023-24`` to ``FY23-24`` using fixed character positions."""
    return concat(lit("FY"), substring(label, 3, 2), lit("-"), substring(label, 6, 2))


def calendar_month(fiscal_month: ColumnOrName, start_month: int = APRIL) -> Column:
    """Convert a fiscal month to a calendar month. Months outside 1 to 12 wrap around."""
    return (
        pmod(as_column(fiscal_month).cast("bigint") + (start_month - 2), 12) + 1
    ).cast("int")


def fiscal_month(month: ColumnOrName, start_month: int = APRIL) -> Column:
    """Convert a calendar month to a fiscal month."""
    return (pmod(as_column(month).cast("bigint") - start_month, 12) + 1).cast("int")


def fiscal_start_year(
    year: ColumnOrName, month: ColumnOrName, start_month: int = APRIL
) -> Column:
    """Return the start year of the fiscal year containing a calendar year and month."""
    return as_column(year).cast("bigint") - (as_column(month) < start_month).cast("int")


def calendar_year(
    end_year: ColumnOrName, month: ColumnOrName, start_month: int = APRIL
) -> Column:
    """Return the calendar year of a calendar month in the fiscal year ending in ``end_year``."""
    end_month = (start_month - 2) % 12 + 1
    return as_column(end_year).cast("bigint") - (as_column(month) > end_month).cast(
        "int"
    )


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of a month, or null if the year or month is out of range."""
    year, month = as_column(year), as_column(month)
    return when(
        year.between(1, 9999) & month.between(1, 12), make_date(year, month, lit(1))
    )


def month_name(month: ColumnOrName) -> Column:
    """Return the three-letter English abbreviation of a calendar month."""
    return get(lit(MONTH_NAMES), as_column(month) - 1)


def month_label(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return a label such as ``Jul 2024``, or null if the year does not have four digits."""
    year = as_column(year)
    label = concat(month_name(month), lit(" "), year.cast("string"))
    return when(year.between(1000, 9999), label)


def season_of(month: ColumnOrName, seasons: Seasons) -> Column:
    """Map a calendar month to its season."""
    rules = {
        name: as_column(month).isin(*months) for name, months in seasons.months.items()
    }
    return case_when(rules, seasons.otherwise)
