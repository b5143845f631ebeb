"""Statistics on arrays of doubles, for use over rolling windows."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    get,
    pandas_udf,
    shiftright,
    sort_array,
    transform,
    zip_with,
)

Statistic = Callable[[Column], Column]


def median(values: Column) -> Column:
    """Return the median of an array, averaging the two middle values if its length is even."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            get(sorted_values, shiftright(size - 1, 1))
            + get(sorted_values, shiftright(size, 1))
        ) / 2

    # Bind the array to a lambda variable so it is sorted once, however often ``median_of_sorted`` references it.
    return transform(array(sort_array(values)), median_of_sorted)[0]


def median_absolute_deviation(values: Column) -> Column:
    """Return the unscaled median absolute deviation (MAD) of an array."""
    medians = array_repeat(median(values), F.size(values))
    return median(
        zip_with(
            values, medians, lambda value, median_value: F.abs(value - median_value)
        )
    )


def numpy_statistic(func: Callable[[np.ndarray], float]) -> Statistic:
    """Wrap a Python function in a pandas UDF, for statistics that Spark's array functions cannot express."""

    @pandas_udf("double")
    def statistic(windows: pd.Series) -> pd.Series:
        return windows.map(func).astype("float64")

    return statistic
