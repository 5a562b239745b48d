"""Apply a NumPy estimator to the series in each Arrow batch.

An estimator takes a matrix with one row per period and one column per series, and returns one array
per result field. It is vectorized across series and loops only over time.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Estimator = Callable[[np.ndarray], dict[str, np.ndarray]]

# Small enough for the working arrays to fit in the CPU cache.
SERIES_PER_BATCH = 512


def estimate(
    estimator: Estimator, schema: str, values: Column, padded: bool = False
) -> Column:
    """Apply ``estimator`` to an array column. Null arrays and non-finite results yield null.

    Each estimator call receives series of equal length or, if ``padded``, left-padded with NaN.
    """
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)
    # Pickle the estimators by value so executors do not need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])

    def estimate_batch(arrays: pa.Array) -> pa.Array:
        lengths = arrays.value_lengths().fill_null(0).to_numpy()
        group_keys = np.sign(lengths) if padded else lengths
        results = [pa.nulls(np.count_nonzero(lengths == 0), arrow_type)]
        for key in np.unique(group_keys[lengths > 0]):
            group = arrays.filter(group_keys == key)
            for start in range(0, len(group), SERIES_PER_BATCH):
                results.append(
                    _apply_estimator(
                        estimator, group.slice(start, SERIES_PER_BATCH), arrow_type
                    )
                )
        return pa.concat_arrays(results).take(
            np.argsort(np.argsort(group_keys, kind="stable"))
        )

    return arrow_udf(estimate_batch, result_type)(values.cast("array<double>"))


def _apply_estimator(
    estimator: Estimator, arrays: pa.ListArray, arrow_type: pa.StructType
) -> pa.StructArray:
    if len(arrays) == 1:
        # NumPy sums a single column in a different order; duplicate it for batch-independent results.
        return _apply_estimator(estimator, arrays.take([0, 0]), arrow_type)[:1]
    lengths = arrays.value_lengths().to_numpy()
    has_value = np.arange(lengths.max(), 0, -1) <= lengths[:, None]
    matrix = np.full(has_value.shape, np.nan)
    matrix[has_value] = arrays.flatten().to_numpy()
    with np.errstate(all="ignore"):
        fields = estimator(matrix.T.copy())
    is_finite = np.isfinite(np.vstack(list(fields.values()))).all(axis=0)
    columns = [
        pa.array(fields[field.name].T.tolist(), field.type) for field in arrow_type
    ]
    return pa.StructArray.from_arrays(
        columns, fields=list(arrow_type), mask=pa.array(~is_finite)
    )


def inner(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the inner product along the first axis."""
    return np.einsum("t...,t...->...", left, right)


def select_min_loss(loss: np.ndarray, *candidates: np.ndarray) -> list[np.ndarray]:
    """Select each series' lowest-``loss`` entry from arrays of shape (candidate, series)."""
    best_index = np.argmin(np.nan_to_num(loss, nan=np.inf), axis=0), np.arange(
        loss.shape[1]
    )
    return [
        np.broadcast_to(candidate, loss.shape)[best_index] for candidate in candidates
    ]
