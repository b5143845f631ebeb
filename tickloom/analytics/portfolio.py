"""Portfolio valuation and news exposure."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    max_by,
    sequence,
    struct,
    transform,
)

from tickloom.functions.dates import utc_day
from tickloom.functions.labels import sentiment_count_exprs
from tickloom.operators.skew import salted_join
from tickloom.session import checkpoint
from tickloom.sources.watchlist import STOCK

# Put symbol first because sort comparisons are fastest on the leading column.
ASSET_KEY = ("symbol", "asset_type")


def compute_valuation(lots: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute each lot's market value and unrealized gain at the latest price from ``build_price_observations``."""
    latest_prices = observations.groupBy(*ASSET_KEY).agg(
        _latest_price().alias("latest_price"),
        utc_day(F.max("observed_at")).alias("price_date"),
    )
    holdings = lots.select(
        "id", "user_id", *ASSET_KEY, "quantity", "purchase_price", "cost_basis"
    )
    quantity = col("quantity").cast("double")
    price = col("latest_price")
    return salted_join(holdings, latest_prices, ASSET_KEY).select(
        "id",
        "user_id",
        "symbol",
        "asset_type",
        col("cost_basis").cast("double").alias("cost_basis"),
        "latest_price",
        "price_date",
        (quantity * price).alias("market_value"),
        (quantity * (price - col("purchase_price").cast("double"))).alias(
            "unrealized_gain"
        ),
    )


def compute_value_history(
    holdings: DataFrame, observations: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute each user's end-of-day lot count and market value from ``start`` to ``end``, inclusive.

    Each asset's prices are collected into a forward-filled array with one entry per day. Lots are
    joined to that array before being exploded by day, so the join shuffles one row per lot instead
    of one per lot per day.
    """
    max_offset = (end - start).days

    def to_day_offset(day: Column) -> Column:
        return greatest(datediff(day, lit(start)), lit(0)).alias("offset")

    def get_price_as_of(day_offset: Column) -> Column:
        return array_max(
            F.filter("closes", lambda close: close["offset"] <= day_offset)
        )["price"]

    prices = (
        observations.filter(utc_day("observed_at") <= end)
        .groupBy(*ASSET_KEY, to_day_offset(utc_day("observed_at")))
        .agg(_latest_price().alias("price"))
        .groupBy(*ASSET_KEY)
        .agg(collect_list(struct("offset", "price")).alias("closes"))
        .select(
            *ASSET_KEY,
            transform(sequence(lit(0), lit(max_offset)), get_price_as_of).alias(
                "prices"
            )
        )
    )
    lots = (
        holdings.dropna(subset=["user_id", "symbol"])
        .filter((col("quantity") > 0) & (col("purchase_date") <= end))
        .select(
            "user_id",
            *ASSET_KEY,
            col("quantity").cast("double"),
            to_day_offset(col("purchase_date"))
        )
    )
    market_value = col("quantity") * get("prices", "held_on")
    return (
        salted_join(lots, prices, ASSET_KEY)
        .withColumn("held_on", explode(sequence("offset", lit(max_offset))))
        .groupBy("user_id", date_add(lit(start), "held_on").alias("day"))
        .agg(
            count("*").alias("lots"),
            count(market_value).alias("priced_lots"),
            coalesce(F.sum(market_value), lit(0.0)).alias("market_value"),
        )
    )


def compute_news_exposure(
    lots: DataFrame, articles: DataFrame, since: date
) -> DataFrame:
    """Return cost basis and news coverage for each user's stock positions with articles on or after ``since``."""
    stock_lots = lots.filter(col("asset_type") == STOCK)
    positions = stock_lots.groupBy("user_id", "symbol").agg(
        F.sum("cost_basis").cast("double").alias("cost_basis")
    )
    latest_title = max_by("title", struct("scraped_at", "headline_id")).alias(
        "latest_title"
    )
    coverage = (
        articles.filter(utc_day("scraped_at") >= since)
        .groupBy("symbol")
        .agg(*sentiment_count_exprs(), latest_title)
    )
    exposure = salted_join(checkpoint(positions), coverage, ["symbol"], "inner")
    return exposure.select(
        "user_id",
        "symbol",
        "cost_basis",
        "articles",
        "bullish",
        "bearish",
        "latest_title",
    )


def _latest_price() -> Column:
    return max_by("price", struct("observed_at", "precedence"))
