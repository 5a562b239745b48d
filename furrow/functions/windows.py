"""Window functions for time series growth rates and moving averages.

Offsets count rows, not calendar periods; call ``operators.series.fill_missing_periods`` first if
missing periods should count. Aggregate the input to one row per key and period beforehand, so
that the size of each window partition is bounded by the number of periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import avg, lag, lit

from furrow.functions.columns import ColumnOrName, as_column
from furrow.functions.numeric import compound_growth_pct, percent_change


def series_window(keys: Sequence[ColumnOrName], period: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``period``."""
    return Window.partitionBy(*keys).orderBy(period)


def period_delta(value: ColumnOrName, window: WindowSpec) -> Column:
    """Return the difference from the previous row."""
    return as_column(value) - lag(value).over(window)


def growth_pct(
    value: ColumnOrName, window: WindowSpec, places: int | None = 2, periods: int = 1
) -> Column:
    """Return the percentage change from the value ``periods`` rows earlier."""
    return percent_change(value, lag(value, periods).over(window), places)


def rolling_cagr(value: ColumnOrName, window: WindowSpec, periods: int = 5) -> Column:
    """Return the compound growth rate per row over the last ``periods`` rows, in percent."""
    return compound_growth_pct(value, lag(value, periods).over(window), lit(periods), 2)


def centered_average(
    value: ColumnOrName, window: WindowSpec, radius: int = 1
) -> Column:
    """Return the centered moving average, using up to ``radius`` rows on either side."""
    return avg(value).over(window.rowsBetween(-radius, radius))


def trailing_average(value: ColumnOrName, window: WindowSpec, size: int) -> Column:
    """Return the moving average of the last ``size`` rows (fewer at the start of a series)."""
    return avg(value).over(window.rowsBetween(1 - size, Window.currentRow))
