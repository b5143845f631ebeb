"""Monitoring metrics for watchlist freshness, pipeline run health and feed volume."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from tickloom.analytics.portfolio import ASSET_KEY
from tickloom.functions.dates import to_utc_date, utc_day, utc_month
from tickloom.functions.numbers import finite
from tickloom.operators.ordered import exact_median, rank_within
from tickloom.operators.skew import salted_join
from tickloom.session import checkpoint
from tickloom.sources.watchlist import STOCK
from tickloom.warehouse.metrics import SUCCESS

# Number of stocks at the top of the watchlist for which news is fetched daily.
DAILY_NEWS_STOCKS = 3

# Each theta sketch retains 2^14 hashes: exact up to that cardinality, with about 0.8% error above it.
_SKETCH_SIZE_LOG2 = 14


def freshness(
    watchlist: DataFrame, observations: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each watchlist asset's rank, daily news fetch flag and days since its latest price."""
    assets = checkpoint(
        watchlist.groupBy(*ASSET_KEY).agg(F.min("entry_id").alias("entry_id"))
    )
    last_price_dates = observations.groupBy(*ASSET_KEY).agg(
        utc_day(F.max("observed_at")).alias("last_price_date")
    )
    ranked_assets = rank_within(assets, ["asset_type"], ["entry_id"], "list_rank")
    return ranked_assets.join(last_price_dates, list(ASSET_KEY), "left").select(
        "asset_type",
        "symbol",
        col("list_rank").cast("int").alias("list_rank"),
        ((col("asset_type") == STOCK) & (col("list_rank") <= DAILY_NEWS_STOCKS)).alias(
            "in_daily_news"
        ),
        "last_price_date",
        datediff(lit(to_utc_date(as_of)), "last_price_date").alias("days_stale"),
    )


def summarise_run_health(run_metrics: DataFrame) -> DataFrame:
    """Aggregate loads, attempts, retries, failures, rows loaded and median run time by table and month.

    A load groups all attempts for one run and table, and is assigned to the month of its first attempt.
    """
    load_key = ["run_id", "table_name"]
    month_key = ["table_name", "month"]
    succeeded = col("status") == SUCCESS
    attempts = run_metrics.distinct().select(
        *load_key,
        "run_timestamp",
        "status",
        "records_loaded",
        finite("execution_time_seconds").alias("seconds")
    )
    attempts = checkpoint(attempts)
    loads = attempts.groupBy(*load_key).agg(
        utc_month(F.min("run_timestamp")).alias("month"),
        count("*").alias("attempts"),
        count_if(succeeded).alias("successes"),
        F.sum(when(succeeded, col("records_loaded"))).alias("records_loaded"),
    )
    monthly_stats = loads.groupBy(*month_key).agg(
        count("*").alias("loads"),
        F.sum("attempts").alias("attempts"),
        count_if(col("attempts") > 1).alias("retried_loads"),
        count_if(col("successes") == 0).alias("failed_loads"),
        coalesce(F.sum("records_loaded"), lit(0)).alias("records_loaded"),
    )
    timings = salted_join(
        attempts.select(*load_key, "seconds"),
        loads.select(*load_key, "month"),
        load_key,
        "inner",
    )
    return monthly_stats.join(
        exact_median(timings, month_key, "seconds", "median_seconds"), month_key, "left"
    )


def estimate_distinct_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return monthly and overall row counts and approximate distinct counts for named (value, day) feeds.

    Each feed is scanned once, and the overall estimate merges the monthly sketches. Estimates are
    independent of duplicates and row order.
    """
    feed_dfs = (
        df.toDF("value", "day").dropna().withColumn("feed", lit(name))
        for name, df in feeds.items()
    )
    # Hash values first so that empty strings are counted; the sketch would otherwise skip them.
    sketch = theta_sketch_agg(xxhash64("value"), _SKETCH_SIZE_LOG2)
    monthly_sketches = (
        reduce(DataFrame.unionByName, feed_dfs)
        .groupBy("feed", trunc("day", "month").alias("month"))
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
    )
    periods = array(
        substring(col("month").cast("string"), 1, len("yyyy-MM")), lit("all")
    )
    estimate = theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_SIZE_LOG2))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("feed", "period")
        .agg(F.sum("rows").alias("row_count"), estimate.alias("distinct_estimate"))
    )
