"""Trade analytics: position reconciliation, FIFO realized gains and market price comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    desc,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.dates import utc_day, utc_midnight
from tickloom.operators.ordered import asof_join, running_totals
from tickloom.operators.picking import top_per_key
from tickloom.operators.skew import (
    ROW_OVERHEAD_BYTES,
    filter_by_allowlist,
    broadcast_or_salted_join,
)
from tickloom.session import checkpoint, checkpoint_and_count
from tickloom.sources.watchlist import STOCK

POSITION_KEY = ("user_id", "symbol")

# Precision is low enough that Spark preserves the scale when these are added or multiplied by a price.
_QUANTITY_TYPE = "decimal(18,8)"
_TOTAL_QUANTITY_TYPE = "decimal(36,8)"
_MONEY_TYPE = "decimal(37,10)"


def reconcile_positions(holdings: DataFrame, trades: DataFrame) -> DataFrame:
    """Reconcile holdings with purchases minus sales per user and symbol, using exact decimal arithmetic."""
    signed_quantity = when(col("is_purchase"), col("quantity")).otherwise(
        -col("quantity")
    )
    lots = holdings.select(*POSITION_KEY, col("quantity").alias("held")).dropna()
    entries = lots.unionByName(
        trades.select(*POSITION_KEY, signed_quantity.alias("traded")),
        allowMissingColumns=True,
    )
    held_qty, traded_qty = (
        coalesce(F.sum(name), lit(0)) for name in ("held", "traded")
    )
    status = (
        when(held_qty == traded_qty, "matched")
        .when(count("traded") == 0, "no_trades")
        .when(count("held") == 0, "no_holdings")
        .otherwise("mismatch")
    )
    quantities = {
        "held_quantity": held_qty,
        "traded_quantity": traded_qty,
        "difference": held_qty - traded_qty,
    }
    quantity_columns = [
        total.cast("decimal(38,8)").alias(name) for name, total in quantities.items()
    ]
    return entries.groupBy(*POSITION_KEY).agg(*quantity_columns, status.alias("status"))


def compute_fifo_gains(trades: DataFrame) -> DataFrame:
    """Compute each sale's FIFO cost basis and realized gain, matching the n-th unit sold to the n-th bought.

    Running totals over a position's purchases give the cumulative cost of its first x units. Each sale
    covers a range of units, and its cost is the difference in cumulative cost between the range bounds.
    Every sale therefore needs two as-of lookups, regardless of how many purchases it spans.
    """
    quantity = col("quantity")
    price = col("price")
    valid_trades = trades.dropna(subset=["price", "transaction_date"]).drop(
        "created_at"
    )
    total_exprs = {"units": quantity, "amount": quantity * price}
    cumulative_trades = checkpoint(
        running_totals(
            valid_trades,
            [*POSITION_KEY, "is_purchase"],
            ["transaction_date", "id"],
            total_exprs,
        )
    )
    end = col("units").cast(_TOTAL_QUANTITY_TYPE)
    start = (end - quantity).cast(_TOTAL_QUANTITY_TYPE)

    prior_cost = (col("amount").cast(_MONEY_TYPE) - quantity * price).cast(_MONEY_TYPE)
    purchase_lot = struct(
        start.alias("start"), prior_cost.alias("paid_before"), quantity, price
    )
    purchases = cumulative_trades.filter("is_purchase").select(
        *POSITION_KEY, start.alias("unit"), purchase_lot.alias("lot")
    )
    sale_columns = ["id", *POSITION_KEY, "quantity", "price"]
    sale_ranges = cumulative_trades.filter(~col("is_purchase")).select(
        *sale_columns, start.alias("start"), end.alias("end")
    )
    sale_bounds = sale_ranges.unpivot(sale_columns, ["start", "end"], "edge", "unit")

    lot = col("lot")
    consumed_qty = least(col("unit") - lot["start"], lot["quantity"]).cast(
        _QUANTITY_TYPE
    )
    sales = (
        asof_join(sale_bounds, purchases, POSITION_KEY, "unit")
        .groupBy(*sale_columns)
        .agg(
            _cumulative_delta(lot["start"] + consumed_qty, _TOTAL_QUANTITY_TYPE)
            .cast(_QUANTITY_TYPE)
            .alias("matched_quantity"),
            _cumulative_delta(
                lot["paid_before"] + consumed_qty * lot["price"], _MONEY_TYPE
            ).alias("cost"),
        )
    )
    gain = col("matched_quantity") * price - col("cost")
    amount_columns = col("cost").cast("double").alias("cost_basis"), gain.cast(
        "double"
    ).alias("realized_gain")
    return sales.select(
        "id", *POSITION_KEY, quantity, "matched_quantity", *amount_columns
    )


def with_market_price(transactions: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each transaction's as-of market price and the ratio of its trade price to that price.

    Quotes are available immediately and closes from the next day. A quote of any age takes precedence over a close.
    """
    is_bar = col("asset_type") == STOCK
    day = utc_day("observed_at")
    prices = observations.select(
        "symbol",
        when(is_bar, utc_midnight(date_add(day, 1)))
        .otherwise(col("observed_at"))
        .alias("at"),
        "precedence",
        when(~is_bar, col("price")).alias("quote"),
        when(~is_bar, day).alias("quote_date"),
        when(is_bar, col("price")).alias("bar"),
        when(is_bar, day).alias("bar_date"),
    )
    events = transactions.select(
        "id", "symbol", "price", col("transaction_date").alias("at")
    )
    market_price = coalesce("quote", "bar")
    return asof_join(
        events, _prune_prices(prices, events), ["symbol"], "at", ["precedence"]
    ).select(
        "id",
        "symbol",
        when(col("quote").isNotNull(), "quote")
        .when(col("bar").isNotNull(), "bar")
        .alias("price_source"),
        coalesce("quote_date", "bar_date").alias("price_date"),
        market_price.alias("market_price"),
        (col("price").cast("double") / market_price).alias("price_ratio"),
    )


def _prune_prices(prices: DataFrame, events: DataFrame) -> DataFrame:
    """Keep each traded symbol's latest quote and close per day, or per timestamp on days with a trade.

    Prices are scanned once and reduced before the shuffle.
    """
    trade_days, trade_day_count = checkpoint_and_count(
        events.select("symbol", utc_day("at").alias("day")).dropna().distinct()
    )
    filtered_prices = filter_by_allowlist(
        prices, "symbol", trade_days.select("symbol").distinct()
    )
    # Hash the join key to keep the lookup small. A collision only retains extra prices for a day without trades.
    trade_day_lookup = trade_days.select(
        xxhash64("symbol", "day").alias("hash"), lit(True).alias("traded")
    )
    keyed_prices = filtered_prices.withColumn("day", utc_day("at")).withColumn(
        "hash", xxhash64("symbol", "day")
    )
    flagged_prices = broadcast_or_salted_join(
        keyed_prices,
        trade_day_lookup,
        ["hash"],
        "left",
        trade_day_count * ROW_OVERHEAD_BYTES,
    )
    group_keys = [
        "symbol",
        "day",
        col("quote").isNull(),
        when(col("traded"), col("at")),
    ]
    return checkpoint(
        top_per_key(
            flagged_prices, group_keys, [desc("at"), desc("precedence")]
        ).select(*prices.columns)
    )


def _cumulative_delta(running_total: Column, decimal_type: str) -> Column:
    """Return the change in a running purchase total between the start and end of a sale's unit range."""
    start_total, end_total = (
        F.max(when(col("edge") == bound, running_total.cast(decimal_type)))
        for bound in ("start", "end")
    )
    return coalesce(end_total - start_total, lit(0)).cast(decimal_type)
