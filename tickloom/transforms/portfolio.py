"""Transforms for holdings (one row per purchased lot) and their underlying trades."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    lit,
    raise_error,
    sign,
    trim,
    upper,
    when,
)

from tickloom.functions.dates import to_utc_date
from tickloom.operators.quality import split_required

LOT_REQUIRED_COLUMNS = ("user_id", "symbol", "quantity", "purchase_price")


def holding_days(as_of: datetime) -> Column:
    """Return the number of days since purchase, which is negative for a future purchase date."""
    return datediff(lit(to_utc_date(as_of)), "purchase_date").cast("long")


def transform_portfolio(holdings: DataFrame, as_of: datetime) -> DataFrame:
    """Build the rows of the portfolio table.

    Casts amounts to double and adds the cost basis and holding period. No rows are dropped.
    """
    quantity = col("quantity").cast("double")
    price = col("purchase_price").cast("double")
    return holdings.withColumns(
        {
            "quantity": quantity,
            "purchase_price": price,
            "cost_basis": quantity * price,
            "holding_days": holding_days(as_of),
            "transformed_at": lit(as_of),
        }
    )


def to_decimal_lots(holdings: DataFrame) -> DataFrame:
    """Return complete lots with decimal amounts and ``cost_basis``, so sums do not depend on row order.

    Accepts the database snapshot or the portfolio table, which stores amounts as doubles. An amount
    that overflows its source decimal type raises an error.
    """
    complete_df, _ = split_required(holdings, LOT_REQUIRED_COLUMNS)
    quantity = _as_decimal("quantity", places=8)
    price = _as_decimal("purchase_price", places=2)
    return complete_df.withColumns(
        {"quantity": quantity, "purchase_price": price, "cost_basis": quantity * price}
    )


def filter_valid_trades(transactions: DataFrame) -> DataFrame:
    """Keep buys and sells with a user, a symbol and a positive quantity, and add an ``is_purchase`` flag."""
    trade_type = upper(trim("transaction_type"))
    has_keys = col("user_id").isNotNull() & col("symbol").isNotNull()
    trades = transactions.filter(
        has_keys & (col("quantity") > 0) & trade_type.isin("BUY", "SELL")
    )
    return trades.withColumn("is_purchase", trade_type == "BUY").drop(
        "transaction_type"
    )


def _as_decimal(column: str, places: int) -> Column:
    """Cast a column to its source decimal type, clamping boundary values that round out of range as doubles."""
    dtype = f"decimal(18,{places})"
    max_value = Decimal(10**18 - 1).scaleb(-places)
    clamped = when(
        F.abs(column) == float(max_value),
        (sign(column).cast("int") * max_value).cast(dtype),
    )
    overflow_error = when(
        col(column).isNotNull(), raise_error(f"A {column} is too large for {dtype}")
    )
    return coalesce(col(column).try_cast(dtype), clamped, overflow_error)
