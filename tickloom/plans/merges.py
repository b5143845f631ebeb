"""Queries that load tables incrementally; some replay a batch to simulate a job retry."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.jobs import incremental
from tickloom.operators.batches import split_at
from tickloom.operators.indicators import INDICATORS
from tickloom.session import checkpoint
from tickloom.sources.tables import read_documents, read_table
from tickloom.transforms.stocks import BAR_KEY
from tickloom.warehouse import Warehouse

MAY = datetime(2024, 5, 1, tzinfo=UTC)
JUNE = datetime(2024, 6, 1, tzinfo=UTC)
LAST_WEEK = datetime(2024, 6, 24, tzinfo=UTC)


def stock_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert three overlapping extraction batches and return the latest version of each bar."""
    warehouse = Warehouse.scratch(spark)
    first, second, third = split_at(
        read_table(spark, folder, "stock_bars"),
        "extraction_timestamp",
        [JUNE, LAST_WEEK],
    )
    for batch in (first, second, third, second):
        incremental.upsert_bars(batch, warehouse)
    return warehouse.read(incremental.CURRENT_BARS)


def stock_indicator_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh stored indicators with the last week's new, late-arriving and restated bars."""
    warehouse = Warehouse.scratch(spark)
    initial_bars, updates = split_at(
        read_table(spark, folder, "stock_bars"), "extraction_timestamp", [LAST_WEEK]
    )
    incremental.refresh_indicators(
        initial_bars, warehouse, incremental.latest_version_order()
    )
    existing_keys = checkpoint(
        warehouse.read(incremental.STOCK_INDICATORS).select(
            *BAR_KEY, lit(True).alias("known")
        )
    )
    incremental.refresh_indicators(
        updates, warehouse, incremental.latest_version_order()
    )
    refreshed_df = warehouse.read(incremental.STOCK_INDICATORS).join(
        existing_keys, list(BAR_KEY), "left"
    )
    return refreshed_df.select(
        *BAR_KEY, "close", *INDICATORS, col("known").isNull().alias("is_new")
    )


def crypto_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Load each coin's last polled price per day, backfilling days without a poll from the history API."""
    warehouse = Warehouse.scratch(spark)
    incremental.upsert_live_prices(
        read_table(spark, folder, "crypto_quotes"), warehouse
    )
    incremental.backfill_from_history(
        read_documents(spark, folder, "history_payloads"), warehouse
    )
    return warehouse.read(incremental.CRYPTO_DAILY_PRICES).drop("quote_id")


def news_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge three headline batches into deduplicated articles with first and last seen times and occurrence counts."""
    warehouse = Warehouse.scratch(spark)
    batches = split_at(
        read_table(spark, folder, "headlines"), "scraped_at", [MAY, JUNE]
    )
    for batch_index in (0, 1, 2, 2):
        incremental.merge_headlines(batches[batch_index], warehouse)
    articles = warehouse.read(incremental.NEWS_ARTICLES)
    return articles.select(
        "symbol", "title", "url", "source", "first_seen", "last_seen", "times_seen"
    )


def holdings_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a holdings table with lots created before May, then run an insert-only merge of all lots twice."""
    warehouse = Warehouse.scratch(spark)
    lots = read_table(spark, folder, "user_holdings")
    incremental.initialise_holdings(lots.filter(col("created_at") < MAY), warehouse)
    for _ in range(2):
        incremental.insert_new_holdings(lots, warehouse)
    return warehouse.read(incremental.HOLDINGS).drop("created_at")
