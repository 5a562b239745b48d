"""Fit a model to each series, falling back to constant growth when it cannot be fitted."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    get,
    lit,
    map_from_entries,
    try_element_at,
    when,
)

from furrow.forecasting.batches import Estimator, estimate
from furrow.forecasting.series import Series, explode_periods, project_growth, mape
from furrow.functions.columns import record
from furrow.functions.numeric import as_double

MIN_TRAINING_VALUES = 10


@dataclass(frozen=True)
class Model:
    """An estimator, its output schema and a forecast function of ``(fields, last_value, steps)``."""

    estimator: Estimator
    schema: str
    steps_ahead: Callable[[Column, Column, Column], Column]
    padded: bool = False


@dataclass(frozen=True)
class FitSpec:
    """Specification for training ``model`` up to ``through`` and storing the fit in column ``name``.

    Training values are treated as consecutive steps, regardless of gaps between their periods.
    """

    model: Model
    through: int
    name: str = "fit"

    def estimates(self) -> Column:
        """Build the fit column from ``points``. Short or constant series use the fallback."""
        train_points = F.filter("points", lambda point: point["period"] <= self.through)
        model = self.model
        values = train_points["value"]
        n_train = array_size(train_points)
        can_fit = (n_train >= MIN_TRAINING_VALUES) & (
            array_min(values) < array_max(values)
        )
        return record(
            n_train=n_train,
            last=try_element_at(train_points, lit(-1)),
            fields=estimate(
                model.estimator, model.schema, when(can_fit, values), model.padded
            ),
        )

    @property
    def has_values(self) -> Column:
        """Whether the series has training data. Can be evaluated before the fit column is added."""
        return get("points", 0)["period"] <= self.through

    @property
    def n_train(self) -> Column:
        """The number of training values."""
        return col(self.name)["n_train"]

    @property
    def fields(self) -> Column:
        """The estimator's output, or null for a series that uses the fallback."""
        return col(self.name)["fields"]

    @property
    def status(self) -> Column:
        """The fit status: ``fitted`` or ``fallback``."""
        return when(self.fields.isNull(), "fallback").otherwise("fitted")

    def forecast(self, period: Column) -> Column:
        """Return the forecast for a period after the training data."""
        last_point = col(self.name)["last"]
        steps = period - last_point["period"]
        prediction = self.model.steps_ahead(
            self.fields, as_double(last_point["value"]), steps
        )
        return when(self.fields.isNull(), project_growth(last_point, period)).otherwise(
            prediction
        )

    @property
    def holdout_mape(self) -> Column:
        """The MAPE on all values after the training cutoff, for both fitted and fallback series."""
        return mape(
            F.filter("points", lambda point: point["period"] > self.through),
            self.forecast,
        )


def with_fits(series_df: DataFrame, *fits: FitSpec) -> DataFrame:
    """Add fit columns to the output of ``Series.gather`` in one round trip to the Python workers."""
    return series_df.withColumns({fit.name: fit.estimates() for fit in fits})


def fitted_forecast(
    series: Series, model: Model, through: int, until: int, field_names: Sequence[str]
) -> DataFrame:
    """Train up to ``through`` and forecast every period up to ``until``.

    Each row includes the ``actual`` value if available, the model fields in ``field_names``, and
    the series' ``mape`` over those actual values.
    """
    fit = FitSpec(model, through)
    period = col(series.period)
    return (
        with_fits(series.through(until).gather().where(fit.has_values), fit)
        .withColumn("mape", fit.holdout_mape)
        .withColumn(series.period, explode_periods(range(through + 1, until + 1)))
        .select(
            *series.keys,
            series.period,
            fit.n_train.alias("n_train"),
            fit.status.alias("status"),
            try_element_at(map_from_entries("points"), period).alias("actual"),
            fit.forecast(period).alias("forecast"),
            *(fit.fields[name].alias(name) for name in field_names),
            "mape",
        )
    )
