"""Crypto quotes: validation, price categories, latest values and candles."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct, when

from tickloom.functions.labels import price_category
from tickloom.functions.numbers import finite, is_finite, is_positive

METRICS = ("market_cap", "volume_24h", "change_24h")
QUOTE_ORDER = ("timestamp", "quote_id")


def filter_priced_quotes(rows: DataFrame) -> DataFrame:
    """Keep rows with a finite price (even zero or negative), add ``price_category`` and null out non-finite metrics."""
    metrics = {name: finite(name) for name in METRICS if name in rows.columns}
    return rows.filter(is_finite("price_usd")).withColumns(
        {**metrics, "price_category": price_category("price_usd")}
    )


def transform_crypto(rows: DataFrame, as_of: datetime) -> DataFrame:
    """Build the rows of the crypto price table, without deduplicating."""
    return filter_priced_quotes(rows).withColumn("transformed_at", lit(as_of))


def filter_coin_quotes(rows: DataFrame) -> DataFrame:
    """Return priced quotes with a non-null ``crypto_id``."""
    return filter_priced_quotes(rows.filter(col("crypto_id").isNotNull()))


def filter_market_quotes(rows: DataFrame) -> DataFrame:
    """Return quotes usable for valuation: those with a non-null ``crypto_id`` and a positive price."""
    return filter_coin_quotes(rows.filter(is_positive("price_usd")))


def get_latest_quotes(
    quotes: DataFrame, order_by: Sequence[str] = QUOTE_ORDER
) -> DataFrame:
    """Return each coin's latest timestamp and price, and the latest non-null value of each metric.

    The metrics may come from different quotes. This is a single aggregation, so it also works on a stream.
    """
    latest_exprs = [
        max_by(name, when(col(name).isNotNull(), struct(*order_by))).alias(name)
        for name in ("price_usd", *METRICS)
    ]
    return quotes.groupBy("crypto_id").agg(
        F.max("timestamp").alias("timestamp"), *latest_exprs
    )


def candles(quotes: DataFrame, period: Column) -> DataFrame:
    """Compute OHLC prices and the quote count per coin and ``period``. Expects deduplicated quotes."""
    sort_key = struct(*QUOTE_ORDER)
    return quotes.groupBy("crypto_id", period).agg(
        min_by("price_usd", sort_key).alias("open"),
        F.max("price_usd").alias("high"),
        F.min("price_usd").alias("low"),
        max_by("price_usd", sort_key).alias("close"),
        count("*").alias("quote_count"),
    )
