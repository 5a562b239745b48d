"""Ratios, unit scaling and exact decimal arithmetic.

A zero divisor gives null, and halves round away from zero. Money and published shares are summed as
decimals, so that a total does not depend on how the rows were partitioned.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lit,
    rint,
    signum,
    try_divide,
    when,
    zeroifnull,
)

from furrow.functions.columns import ColumnOrName, as_column

THOUSAND = 1_000
LAKH = 100_000
MILLION = 1_000_000
BILLION = 1_000_000_000

EXACT_DECIMAL_TYPE = "decimal(38,9)"
# Doubles of this size have no fraction left. They are summed as doubles, so nothing overflows.
EXACT_DECIMAL_LIMIT = 1e16


def as_double(value: ColumnOrName) -> Column:
    """``value`` as a double."""
    return as_column(value).cast("double")


def round_double(value: ColumnOrName, places: int | None) -> Column:
    """``value`` as a double with ``places`` decimals, or unrounded for ``None``."""
    return as_double(value if places is None else F.round(value, places))


def round_estimate(value: Column, places: int) -> Column:
    """Round the result of a long computation so that noise cannot tip an exact half downward."""
    return F.round(F.round(value, 10), places)


def round_to_integer(value: Column) -> Column:
    """The same as ``round(value)`` for a double, without a detour through text on every row."""
    to_even = rint(value)
    is_half = F.abs(value - to_even) == 0.5
    return when(is_half, value + signum(value) * 0.5).otherwise(to_even + 0.0)


def truncate_to_long(value: ColumnOrName) -> Column:
    """``value`` cut toward zero; null if it does not fit a bigint."""
    return as_column(value).try_cast("bigint")


def rescale(value: ColumnOrName, unit: int, places: int | None = None) -> Column:
    """``value`` counted in a larger ``unit``, such as thousands."""
    return round_double(as_double(value) / unit, places)


def percent_of(part: ColumnOrName, whole: ColumnOrName, places: int | None) -> Column:
    """``part`` as a percentage of ``whole``."""
    return round_double(try_divide(as_double(part), as_double(whole)) * 100, places)


def percent_change(
    value: ColumnOrName, base: ColumnOrName, places: int | None
) -> Column:
    """The change from ``base`` to ``value`` as a percentage of ``base``."""
    return percent_of(as_double(value) - as_double(base), base, places)


def compound_growth_pct(
    value: ColumnOrName, base: ColumnOrName, periods: Column, places: int | None
) -> Column:
    """The steady growth per period that leads from a positive ``base`` to ``value``, in percent."""
    value, base = as_double(value), as_double(base)
    factor = F.pow(try_divide(value, base), try_divide(lit(1), periods))
    return when((base > 0) & (value >= 0), round_double((factor - 1) * 100, places))


def allocate(total: ColumnOrName, share_pct: ColumnOrName, to_nearest: bool) -> Column:
    """A percentage of ``total`` in whole units, rounded or cut. No remainder is handed out."""
    part = as_double(total) * as_column(share_pct) / 100
    return truncate_to_long(round_to_integer(part) if to_nearest else part)


def unit_value(value: ColumnOrName, quantity: ColumnOrName) -> Column:
    """The value of one unit as a whole number; null unless the quantity is positive."""
    quantity = as_column(quantity)
    return when(quantity > 0, round_to_integer(try_divide(as_double(value), quantity)))


def row_total(parts: list[str], reported: ColumnOrName | None = None) -> Column:
    """The reported total if there is one, else the sum of ``parts``; null if a part is missing."""
    first, *rest = (col(part).cast("bigint") for part in parts)
    total = sum(rest, first)
    return total if reported is None else coalesce(as_column(reported), total)


def split_exact_parts(value: ColumnOrName) -> tuple[Column, Column]:
    """A value as two terms: itself as it is written, to nine decimals, or else a huge double."""
    is_huge = F.abs(as_double(value)) >= EXACT_DECIMAL_LIMIT
    written = when(is_huge, 0).otherwise(as_column(value)).cast("decimal(25,9)")
    return written, when(is_huge, as_double(value))


def combine_exact_parts(decimals: Column, huge: Column) -> Column:
    """The double nearest to the sums of both ``exact_parts``."""
    return as_double(decimals) + zeroifnull(huge)


def exact_sum(
    value: ColumnOrName,
    times: ColumnOrName | None = None,
    over: WindowSpec | None = None,
) -> Column:
    """Aggregate: the double nearest to the decimal sum of the values as they are written.

    A row stands for ``times`` rows. Sums of up to 15 digits can be summed again without any loss.
    """
    parts = split_exact_parts(value)
    if times is not None:
        parts = [part * as_column(times).cast("decimal(12,0)") for part in parts]
    return combine_exact_parts(
        *(F.sum(part) if over is None else F.sum(part).over(over) for part in parts)
    )


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate: the double nearest to the decimal mean of the values as they are written."""
    decimals, huge = split_exact_parts(value)
    return combine_exact_parts(avg(decimals), try_divide(F.sum(huge), count(value)))


def rounded_quotient(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """The bigint nearest to a quotient of integers or decimals, without floating point."""
    denominator = as_column(denominator)
    halves = call_function(
        "div", as_column(numerator) * 2, when(denominator != 0, denominator)
    )
    return halves - call_function("div", halves, lit(2))


def exact_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int, times: int = 1
) -> Column:
    """``times * numerator / denominator`` of the numbers as written, rounded once, as a double.

    Dividing wide decimals would round at six places, and rounding that again can move the last
    digit. Their products keep six places too, so both sides first move three places to the left.
    Figures too large for that are divided as doubles.
    """
    top = as_column(numerator)
    bottom = as_column(denominator)
    rough = try_divide(as_double(top), as_double(bottom)) * times
    fits = (greatest(F.abs(top), F.abs(bottom)) < 1e21) & (
        F.abs(rough) < EXACT_DECIMAL_LIMIT / 10**places
    )
    scaled = top.try_cast(EXACT_DECIMAL_TYPE) * (times * 10**places * THOUSAND)
    exact = rounded_quotient(
        scaled, bottom.try_cast(EXACT_DECIMAL_TYPE) * THOUSAND
    ) / float(10**places)
    return when(fits, exact).otherwise(F.round(rough, places))
