"""Number and timestamp formatting for the dashboard and reports. Numbers use half-even rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    concat,
    format_number,
    lit,
    substring_index,
    timestamp_add,
    translate,
    typeof,
    unix_micros,
    when,
)

from tickloom.functions import ColumnOrName, as_column


def money_text(amount: ColumnOrName) -> Column:
    """Format a dollar amount, e.g. ``$1,234.50`` or ``$-12.00``."""
    return concat(lit("$"), _round_two_decimals(as_column(amount)))


def percent_text(percent: ColumnOrName) -> Column:
    """Format a percentage, e.g. ``1234.50%``."""
    return _append_unit(_round_two_decimals(as_column(percent)), "%")


def billions_text(count: ColumnOrName) -> Column:
    """Format an integer in billions, e.g. ``1234.50B``."""
    return _append_unit(
        format_number(as_column(count).cast("decimal(20,0)") / 1_000_000_000, 2), "B"
    )


def count_text(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. ``1,234,567``."""
    return format_number(count, 0)


def days_text(days: ColumnOrName) -> Column:
    """Format a duration in whole days, e.g. ``1234 days``."""
    return _append_unit(format_number(days, 0), " days")


def minute_text(instant: ColumnOrName) -> Column:
    """Format a timestamp to the minute in UTC, e.g. ``2024-07-01 06:00``."""
    return substring_index(_format_utc_timestamp(instant), ":", 2)


def second_text(instant: ColumnOrName) -> Column:
    """Format a timestamp to the second in UTC, e.g. ``2024-07-01 06:00:00``."""
    return substring_index(_format_utc_timestamp(instant), ".", 1)


def _append_unit(number_text: Column, unit: str) -> Column:
    return concat(translate(number_text, ",", ""), lit(unit))


def _round_two_decimals(number: Column) -> Column:
    """Format the exact value to two decimals. Spark uses a double's shortest representation, inexact for large values.

    Large doubles are therefore decomposed into multiples of 1/1024, which is exact for any that fit in a decimal.
    """
    double = number.cast("double")
    remainder = double % 2.0**52
    high_part = ((double - remainder) / 2.0**52).try_cast("long").cast(
        "decimal(19,0)"
    ) * lit(Decimal(2**52))
    low_part = (remainder * 1024).try_cast("long").cast("decimal(19,0)") * lit(
        Decimal(1) / 1024
    )
    exact = high_part.try_cast("decimal(35,0)") + bround(low_part, 2)
    is_large = (typeof(number) == "double") & F.abs(double).between(2.0**42, 2.0**114)
    return when(is_large, format_number(exact, 2)).otherwise(format_number(number, 2))


def _format_utc_timestamp(instant: ColumnOrName) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch).cast("string")
