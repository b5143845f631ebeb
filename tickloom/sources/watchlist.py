"""The watchlist of stocks and coins covered by the jobs and the dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by

from tickloom.operators.skew import filter_by_allowlist
from tickloom.sources.tables import SCHEMAS, create_literal_df

STOCK = "stock"
CRYPTO = "crypto"


def build_watchlist(
    spark: SparkSession, stocks: Sequence[str] = (), coins: Sequence[str] = ()
) -> DataFrame:
    """Build a watchlist DataFrame from symbols given in code or on the command line."""
    assets = [(symbol, STOCK) for symbol in stocks] + [
        (symbol, CRYPTO) for symbol in coins
    ]
    entries = [
        {"entry_id": index, "symbol": symbol, "asset_type": asset_type}
        for index, (symbol, asset_type) in enumerate(assets, 1)
    ]
    return create_literal_df(spark, entries, SCHEMAS["watchlist"])


def get_watchlist_symbols(watchlist: DataFrame, asset_type: str) -> DataFrame:
    """Return the watchlist symbols for one asset type, including duplicates."""
    return watchlist.filter(col("asset_type") == asset_type).select("symbol")


def get_first_stock(watchlist: DataFrame) -> str | None:
    """Return the stock symbol with the lowest ``entry_id``, or None if there are no stocks."""
    return (
        watchlist.filter(col("asset_type") == STOCK)
        .agg(min_by("symbol", "entry_id"))
        .first()[0]
    )


def filter_watchlist_stocks(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep rows whose ``symbol`` is a stock on the watchlist."""
    return filter_by_allowlist(df, "symbol", get_watchlist_symbols(watchlist, STOCK))


def filter_watchlist_coins(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep rows whose ``crypto_id`` is a coin on the watchlist."""
    return filter_by_allowlist(
        df, "crypto_id", get_watchlist_symbols(watchlist, CRYPTO)
    )
