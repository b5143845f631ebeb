"""Streaming jobs for crypto quotes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.dates import utc_hour
from tickloom.operators.skew import prefilter_by_keys
from tickloom.session import checkpoint
from tickloom.streaming.runner import for_each_batch
from tickloom.transforms.crypto import (
    candles,
    filter_coin_quotes,
    get_latest_quotes,
    filter_market_quotes,
)
from tickloom.warehouse import Warehouse
from tickloom.warehouse.specs import BucketSpec, TableSpec, partition_by_day

STREAMED_QUOTES = TableSpec(
    "streamed_quotes",
    """quote_id bigint, timestamp timestamp, crypto_id string, price_usd double, market_cap double,
    volume_24h double, change_24h double, price_category string""",
    required=("timestamp", "crypto_id", "price_usd"),
    period=partition_by_day("timestamp"),
)
QUOTE_BOARD = TableSpec(
    "quote_board",
    """crypto_id string, timestamp timestamp, price_usd double, market_cap double, volume_24h double,
    change_24h double""",
    buckets=BucketSpec(("crypto_id",)),
)
CANDLE_TICKS = TableSpec(
    "candle_ticks",
    "quote_id bigint, timestamp timestamp, crypto_id string, price_usd double",
    period=partition_by_day("timestamp"),
)
HOURLY_CANDLES = TableSpec(
    "hourly_candles",
    "crypto_id string, hour_start timestamp, open double, high double, low double, close double, quote_count bigint",
    period=partition_by_day("hour_start"),
    buckets=BucketSpec(("crypto_id",), count=4),
)


def append_once(quotes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each priced quote exactly once.

    A duplicate falls on the same day as its original, so only that day's partition is checked.
    """

    def append_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.table(STREAMED_QUOTES).insert_new(batch_df, ["quote_id"], "quote_id")

    return for_each_batch(
        filter_coin_quotes(quotes), warehouse, STREAMED_QUOTES.name, append_batch
    )


def maintain_board(quotes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest values for each coin. State is one row per coin, so it fits in Spark's state store."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.table(QUOTE_BOARD).upsert(checkpoint(batch_df), ["crypto_id"])

    return for_each_batch(
        get_latest_quotes(filter_coin_quotes(quotes)),
        warehouse,
        QUOTE_BOARD.name,
        upsert_batch,
    )


def maintain_candles(quotes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Recompute and upsert the hourly candles affected by each micro-batch."""
    keys = ["crypto_id", "hour_start"]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ticks_table = warehouse.table(CANDLE_TICKS)
        ticks_df = ticks_table.read(
            ticks_table.insert_new(batch_df, ["quote_id"], "quote_id").periods
        )
        stored_df, incoming_df = (
            df.withColumn("hour_start", utc_hour("timestamp"))
            for df in (ticks_df, batch_df)
        )
        affected_df = prefilter_by_keys(stored_df, incoming_df, keys, batch_df.count())
        warehouse.table(HOURLY_CANDLES).upsert(
            checkpoint(candles(affected_df, col("hour_start"))), keys
        )

    priced_df = filter_market_quotes(quotes).select(
        "quote_id", "timestamp", "crypto_id", "price_usd"
    )
    return for_each_batch(priced_df, warehouse, HOURLY_CANDLES.name, process_batch)
