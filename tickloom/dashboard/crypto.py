"""Queries for the cryptocurrency tab."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, try_divide, upper, when

from tickloom.functions.display import money_text, percent_text
from tickloom.operators.picking import top_overall
from tickloom.session import checkpoint
from tickloom.transforms.crypto import METRICS, QUOTE_ORDER, get_latest_quotes

QUOTE_DISPLAY_LIMIT = 100


def newest_quotes(prices: DataFrame, count: int = QUOTE_DISPLAY_LIMIT) -> DataFrame:
    """Return the latest ``count`` quotes across all coins, with their rank in ``place``."""
    display_df = prices.select(*QUOTE_ORDER, "crypto_id", "price_usd", *METRICS)
    return top_overall(display_df, [*QUOTE_ORDER, "crypto_id"], count).drop("quote_id")


def get_latest_cap_and_volume(ranked_quotes: DataFrame) -> DataFrame:
    """Return each coin's latest row from :func:`newest_quotes`, for the market cap and volume charts."""
    return get_latest_quotes(
        ranked_quotes.withColumn("freshness", -col("place")), ["freshness"]
    )


def price_cards(ranked_quotes: DataFrame) -> DataFrame:
    """Build one card per coin in :func:`newest_quotes`, with its formatted latest price and 24-hour change."""
    return get_latest_cap_and_volume(ranked_quotes).select(
        "crypto_id",
        upper("crypto_id").alias("label"),
        "price_usd",
        "change_24h",
        money_text("price_usd").alias("price_text"),
        percent_text("change_24h").alias("change_text"),
        when(col("change_24h") >= 0, "normal")
        .otherwise("inverse")
        .alias("delta_color"),
    )


def price_trend(ranked_quotes: DataFrame) -> DataFrame:
    """Number each coin's :func:`newest_quotes` chronologically for the price comparison chart."""
    point_number = row_number().over(
        Window.partitionBy("crypto_id").orderBy(desc("place"))
    )
    return ranked_quotes.select(
        "crypto_id", point_number.alias("point_number"), "timestamp", "price_usd"
    )


def build_market_overview(quotes: DataFrame) -> DataFrame:
    """Return each coin's latest quote, regardless of age, and its share of the total market cap."""
    latest_df = checkpoint(get_latest_quotes(quotes))
    total_market_cap = latest_df.agg(F.sum("market_cap")).scalar()
    return latest_df.withColumn(
        "market_cap_share", try_divide("market_cap", total_market_cap)
    )
