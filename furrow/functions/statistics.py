"""Statistical aggregates that return null when undefined, rather than NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, sqrt, try_divide, var_pop, when

from furrow.functions.columns import ColumnOrName
from furrow.functions.numeric import as_double, round_estimate


def pearson(x: ColumnOrName, y: ColumnOrName, places: int) -> Column:
    """Return the Pearson correlation across non-null pairs, or null if either column is constant."""
    x, y = as_double(x), as_double(y)
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    both_have_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(both_have_variance, round_estimate(r, places))
