"""Long-format time series and the column expressions shared by all forecasting models."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    max_by,
    sequence,
    sort_array,
    try_divide,
    when,
)

from furrow.functions.columns import alias_columns, record
from furrow.functions.numeric import as_double, percent_of
from furrow.functions.windows import series_window

# Annual growth factor and MAPE to assume when no model can be fitted.
FALLBACK_GROWTH = 1.02
FALLBACK_MAPE = 8.0

# A MAPE below this percentage is floating-point noise and is treated as zero.
NEGLIGIBLE_MAPE = 1e-6


@dataclass(frozen=True)
class Series:
    """Time series whose ``rows`` hold one non-null ``value`` per ``keys`` and integer ``period``."""

    rows: DataFrame
    keys: Sequence[str] = ("market_id",)
    period: str = "year_start"
    value: str = "units_sold"

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by series keys and ordered by period."""
        return series_window(self.keys, self.period)

    def through(self, cutoff: int) -> "Series":
        """Return the training set: all periods up to and including ``cutoff``."""
        return replace(self, rows=self.rows.where(col(self.period) <= cutoff))

    def since(self, start_period: int) -> "Series":
        """Filter to periods at or after ``start_period``."""
        return replace(self, rows=self.rows.where(col(self.period) >= start_period))

    def summarise(self, **aggregates: Column) -> DataFrame:
        """Return one row per series with the named aggregates."""
        return self.rows.groupBy(*self.keys).agg(*alias_columns(aggregates))

    def gather(self, **aggregates: Column) -> DataFrame:
        """Collect each series into one row with a ``points`` array sorted by period.

        The array size is bounded by the number of periods. The partition count is explicit because
        fitting is CPU-intensive relative to the data size, and adaptive query execution would
        otherwise coalesce the partitions into a few long-running tasks.
        """
        spark = self.rows.sparkSession
        num_partitions = spark.sparkContext.defaultParallelism
        shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
        if shuffle_partitions and shuffle_partitions.isdigit():
            num_partitions = max(num_partitions, int(shuffle_partitions))
        points = sort_array(collect_list(record(period=self.period, value=self.value)))
        repartitioned = replace(
            self, rows=self.rows.repartition(num_partitions, *self.keys)
        )
        return repartitioned.summarise(points=points, **aggregates)

    def last_point(self, cutoff: int | None = None) -> Column:
        """Aggregate to the latest ``period`` and ``value``, optionally at or before ``cutoff``."""
        period = col(self.period)
        if cutoff is not None:
            period = when(period <= cutoff, period)
        return record(period=F.max(period), value=max_by(self.value, period))

    def points_at(self, periods: Sequence[int]) -> Column:
        """Aggregate the points at ``periods`` into an array, with null values for missing periods."""
        period = col(self.period)
        value = col(self.value)
        return array(
            *(
                record(period=lit(p), value=F.max(when(period == p, value)))
                for p in periods
            )
        )


def explode_periods(periods: Sequence[int] | Column) -> Column:
    """Explode a list or array column into one row per period."""
    return explode(periods if isinstance(periods, Column) else lit(list(periods)))


def next_periods(horizon: int) -> Column:
    """Return the ``horizon`` periods after the last entry in each series' ``points`` array."""
    last_period = element_at("points", -1)["period"]
    return sequence(last_period + 1, last_period + horizon)


def project_growth(
    point: Column, period: Column, growth: float = FALLBACK_GROWTH
) -> Column:
    """Project the value of ``point`` to ``period`` at a constant growth factor."""
    return point["value"] * F.pow(lit(growth), as_double(period) - point["period"])


def filter_scorable_points(points: Column) -> Column:
    """Keep points with a non-null, non-zero value, for which percentage error is defined."""
    return F.filter(points, lambda point: point["value"] != 0)


def mape(actuals: Column, forecast: Callable[[Column], Column]) -> Column:
    """Compute the mean absolute percentage error of ``forecast(period)`` on non-zero ``actuals``."""

    def add_error(total: Column, point: Column) -> Column:
        actual = as_double(point["value"])
        return total + percent_of(
            F.abs(actual - forecast(point["period"])), F.abs(actual), None
        )

    def compute_mean(total: Column) -> Column:
        error = try_divide(total, array_size(filter_scorable_points(actuals)))
        return when(error < NEGLIGIBLE_MAPE, 0.0).otherwise(error)

    return aggregate(filter_scorable_points(actuals), lit(0.0), add_error, compute_mean)
