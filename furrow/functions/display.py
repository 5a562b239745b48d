"""Number formatting for reports. Ties round away from zero, and nulls propagate."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, format_string, lit, when

from furrow.functions.columns import ColumnOrName, as_column
from furrow.functions.numeric import LAKH, as_double, rescale


def _format_number(template: str, number: Column) -> Column:
    # Adding 0.0 normalises negative zero to positive zero.
    return when(number.isNotNull(), format_string(template, number + 0.0))


def lakh_text(units: ColumnOrName) -> Column:
    """Format units in lakhs (hundreds of thousands), such as ``9.12L``."""
    return _format_number("%.2fL", rescale(units, LAKH))


def format_lakh_range(low: ColumnOrName, high: ColumnOrName) -> Column:
    """Format a range in lakhs, such as ``8.39L – 9.85L``."""
    return concat(lakh_text(low), lit(" – "), lakh_text(high))


def signed_percent_text(percent: ColumnOrName) -> Column:
    """Format a percentage with an explicit sign, such as ``+2.5%``."""
    return _format_number("%+.1f%%", as_double(percent))


def grouped_text(value: ColumnOrName, places: int = 0) -> Column:
    """Format a number with thousands separators, such as ``912,000``."""
    return format_number(F.round(value, places), places)


def billions_text(billions: ColumnOrName) -> Column:
    """Format an amount given in billions of dollars, such as ``$1,234.567B``."""
    return concat(lit("$"), grouped_text(billions, 3), lit("B"))


def format_range(low: ColumnOrName, high: ColumnOrName, unit: str) -> Column:
    """Format a range with its unit, such as ``20–75 HP``."""
    low = as_column(low).cast("string")
    high = as_column(high).cast("string")
    return concat(low, lit("–"), high, lit(f" {unit}"))
