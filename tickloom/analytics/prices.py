"""Normalize stock and crypto prices to common schemas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, lit, when

from tickloom.functions.dates import utc_day, utc_midnight
from tickloom.operators.indicators import daily_window, with_indicators
from tickloom.sources.watchlist import CRYPTO, STOCK
from tickloom.transforms.crypto import METRICS, candles, filter_market_quotes
from tickloom.transforms.stocks import filter_valid_bars


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Drop duplicate quotes. Duplicates are identical; ``crypto_id`` is in the key only to avoid a sort aggregate."""
    return quotes.dropDuplicates(["quote_id", "crypto_id"])


def union_prices(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union stock bars and crypto quotes by column name, filling missing columns with nulls."""
    stock_prices = bars.select(
        lit(STOCK).alias("asset_type"),
        col("bar_id").alias("source_id"),
        "symbol",
        utc_midnight("date").alias("observed_at"),
        col("close").alias("price"),
        "open",
        "high",
        "low",
        "volume",
    )
    crypto_prices = quotes.select(
        lit(CRYPTO).alias("asset_type"),
        col("quote_id").alias("source_id"),
        col("crypto_id").alias("symbol"),
        col("timestamp").alias("observed_at"),
        col("price_usd").alias("price"),
        *METRICS,
    )
    return stock_prices.unionByName(crypto_prices, allowMissingColumns=True)


def build_price_observations(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return all valid prices from raw bars and quotes, with a ``precedence`` column to break timestamp ties.

    Precedence is highest for the first version of a bar and for the last quote, so callers can select
    the latest price without deduplicating first.
    """
    precedence = when(col("asset_type") == STOCK, bitwise_not("source_id")).otherwise(
        col("source_id")
    )
    prices = union_prices(filter_valid_bars(bars), filter_market_quotes(quotes))
    return prices.select(
        "asset_type", "symbol", "observed_at", precedence.alias("precedence"), "price"
    )


def build_crypto_daily_bars(quotes: DataFrame) -> DataFrame:
    """Resample each coin's irregular quotes to daily bars and add the same indicators used for stocks."""
    daily_bars = candles(deduplicate_quotes(quotes), utc_day("timestamp").alias("day"))
    return with_indicators(daily_bars, daily_window("crypto_id", "day"))
