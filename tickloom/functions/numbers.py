"""Numeric parsing and arithmetic that return null for invalid input instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, lit, regexp_replace, try_divide, when

from tickloom.functions import ColumnOrName, as_column

DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_NUMBER_PATTERN = rf"^ *{DECIMAL_PATTERN}(?:[eE][+-]?\d+)? *\z"


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Uses a range to allow Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Check that a value is finite and positive. Spark orders NaN above infinity, so ``> 0`` alone would accept it."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinity with null so that they do not propagate through aggregations."""
    return when(F.abs(value) < math.inf, as_column(value))


def parse_number(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a finite double; return null for ``N/A``, ``inf``, ``12d``, etc."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), finite(text.try_cast("double")))


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a long without casting through double; return null unless the value is exactly a 64-bit integer."""
    text = as_column(text)
    rounded = when(
        text.rlike(_NUMBER_PATTERN), text.try_cast("decimal(19,0)").try_cast("long")
    )

    def get_significant_digits(number_text: Column) -> Column:
        return btrim(regexp_replace(number_text, r"[eE].*|\D", ""), lit("0"))

    is_exact = get_significant_digits(text) == get_significant_digits(
        rounded.cast("string")
    )
    return coalesce(text.try_cast("long"), when(is_exact, rounded))


def percent_change(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is zero."""
    return try_divide(as_column(new) - as_column(old), old) * 100
