"""Monitoring queries for feeds and pipeline runs."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import monitoring
from tickloom.analytics.prices import build_price_observations
from tickloom.functions.dates import utc_day
from tickloom.plans import AS_OF
from tickloom.sources.tables import read_table


def watchlist_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report when each watchlist asset last had a price, and which stocks are in the daily news fetch."""
    prices = build_price_observations(
        read_table(spark, folder, "stock_bars"),
        read_table(spark, folder, "crypto_quotes"),
    )
    return monitoring.freshness(read_table(spark, folder, "watchlist"), prices, AS_OF)


def run_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise loads, retries, failures, loaded rows and run time per table and month."""
    return monitoring.summarise_run_health(read_table(spark, folder, "run_metrics"))


def approx_distinct_tracked(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of stocks, coins and titles, per month and overall."""
    feeds = {
        "stocks": read_table(spark, folder, "stock_bars").select("symbol", "date"),
        "coins": read_table(spark, folder, "crypto_quotes").select(
            "crypto_id", utc_day("timestamp")
        ),
        "titles": read_table(spark, folder, "headlines").select(
            "title", utc_day("scraped_at")
        ),
    }
    return monitoring.estimate_distinct_counts(feeds)
