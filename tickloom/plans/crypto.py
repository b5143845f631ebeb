"""Queries over the archive of crypto quotes."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.prices import (
    build_crypto_daily_bars,
    union_prices,
    deduplicate_quotes,
)
from tickloom.dashboard.crypto import build_market_overview
from tickloom.plans import AS_OF
from tickloom.sources.tables import read_table
from tickloom.transforms.crypto import (
    METRICS,
    filter_coin_quotes,
    filter_market_quotes,
    transform_crypto,
)
from tickloom.transforms.stocks import clean_bars


def crypto_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Transform the full crypto archive, returning every quote that has a price, with its price category."""
    prices = transform_crypto(read_table(spark, folder, "crypto_quotes"), AS_OF)
    quote_cols = "quote_id", "timestamp", "crypto_id", "price_usd", *METRICS
    return prices.select(*quote_cols, "price_category", "transformed_at")


def crypto_latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest values for each coin, with its share of the total market cap."""
    return build_market_overview(
        filter_coin_quotes(read_table(spark, folder, "crypto_quotes"))
    )


def crypto_daily_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Build daily bars for each coin with returns, moving averages and volatility."""
    return build_crypto_daily_bars(
        filter_market_quotes(read_table(spark, folder, "crypto_quotes"))
    )


def unified_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Union cleaned stock bars and deduplicated crypto quotes into one price table."""
    quotes = deduplicate_quotes(
        filter_coin_quotes(read_table(spark, folder, "crypto_quotes"))
    )
    return union_prices(clean_bars(read_table(spark, folder, "stock_bars")), quotes)
