"""Data quality checks for required columns."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, when
from pyspark.sql.types import DoubleType, FloatType

from tickloom.functions.numbers import is_finite


def split_required(
    df: DataFrame, required_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and rows missing a required value, which get a ``missing_columns`` array.

    A value is missing if it is null or a non-finite number; empty strings and zero are valid.
    """
    checks = {name: _is_present(df, name) for name in required_cols}
    is_valid = reduce(and_, checks.values(), lit(True))
    missing_cols = array_compact(
        array(*(when(~check, name) for name, check in checks.items()))
    )
    return df.filter(is_valid), df.filter(~is_valid).withColumn(
        "missing_columns", missing_cols
    )


def _is_present(df: DataFrame, col_name: str) -> Column:
    not_null = col(col_name).isNotNull()
    is_float = isinstance(df.schema[col_name].dataType, (DoubleType, FloatType))
    return not_null & is_finite(col_name) if is_float else not_null
