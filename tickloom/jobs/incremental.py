"""Idempotent incremental loads: each merges a batch into an existing table, and replaying a batch is a no-op."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    least,
    lit,
    struct,
    trunc,
    when,
)

from tickloom.functions.dates import is_in_dates, utc_day
from tickloom.operators.indicators import (
    LOOKBACK,
    daily_window,
    trailing,
    with_indicators,
)
from tickloom.operators.picking import top_per_key
from tickloom.operators.skew import prefilter_by_keys
from tickloom.session import checkpoint, checkpoint_and_count
from tickloom.sources.crypto_payloads import (
    extract_history_points,
    parse_history_payloads,
)
from tickloom.sources.tables import SCHEMAS
from tickloom.transforms.crypto import QUOTE_ORDER, filter_market_quotes
from tickloom.transforms.news import ARTICLE_KEY, filter_valid_headlines
from tickloom.transforms.stocks import BAR_KEY, filter_valid_bars
from tickloom.warehouse import Table, Warehouse
from tickloom.warehouse.specs import (
    BUCKET,
    BY_DATE,
    BucketSpec,
    TableSpec,
    partition_by_month,
)

CURRENT_BARS = TableSpec(
    "current_bars",
    """symbol string, date date, bar_id bigint, open double, high double, low double, close double,
    volume bigint, extraction_timestamp timestamp""",
    required=("date", "symbol", "close"),
    period=BY_DATE,
)

STOCK_INDICATORS = TableSpec(
    "stock_indicators",
    """symbol string, date date, close double, daily_return double, ma_7 double, ma_30 double,
    volatility_30d double, bar_id bigint, extraction_timestamp timestamp""",
    required=("date", "symbol", "close"),
    period=partition_by_month("date"),
    sort_by=BAR_KEY,
    buckets=BucketSpec(("symbol",)),
)

NEWS_SIGHTINGS = TableSpec(
    "news_sightings",
    "headline_id bigint, symbol string, title string, url string, source string, scraped_at timestamp",
    required=ARTICLE_KEY,
    buckets=BucketSpec(ARTICLE_KEY),
)

NEWS_ARTICLES = TableSpec(
    "news_articles",
    """symbol string, title string, url string, source string, first_seen timestamp, last_seen timestamp,
    times_seen bigint, filed_on date""",
    required=ARTICLE_KEY,
    period=partition_by_month("filed_on"),
    buckets=BucketSpec(ARTICLE_KEY),
)

CRYPTO_DAILY_PRICES = TableSpec(
    "crypto_daily_prices",
    "crypto_id string, day date, price_usd double, priced_at timestamp, origin string, quote_id bigint",
    required=("crypto_id", "day", "price_usd"),
    period=partition_by_month("day"),
)

HOLDINGS = TableSpec("holdings", f"{SCHEMAS['user_holdings']}, inserted boolean")

# Deduplication key: lots that match on all of these columns are the same purchase.
LOT_KEY = (
    "user_id",
    "symbol",
    "quantity",
    "purchase_price",
    "purchase_date",
    "asset_type",
)


def latest_version_order() -> list[Column]:
    """Return the sort order that ranks the most recently extracted version of a bar first."""
    return [desc("extraction_timestamp"), desc("bar_id")]


def first_version_order() -> list[Column]:
    """Return the sort order that ranks the earliest ingested version of a bar first."""
    return [asc("bar_id")]


def upsert_bars(batch: DataFrame, warehouse: Warehouse) -> int:
    """Upsert the latest valid version of each bar into ``current_bars``; return the number inserted or updated."""
    return (
        warehouse.table(CURRENT_BARS)
        .upsert(filter_valid_bars(batch), BAR_KEY, latest_version_order())
        .rows
    )


def refresh_indicators(
    batch: DataFrame, warehouse: Warehouse, version_order: Sequence[Column]
) -> int:
    """Update ``stock_indicators`` with new, late-arriving and restated bars; return the number of rows written.

    ``version_order`` ranks the versions of a bar. Only the batch's symbols are recomputed, and only around
    the incoming bars, so a daily batch processes a few months of rows regardless of the length of the history.
    """
    table = warehouse.table(STOCK_INDICATORS)
    incoming = filter_valid_bars(batch).select(
        *BAR_KEY, "close", "bar_id", "extraction_timestamp"
    )
    history = _read_window_context(table, incoming).select(*incoming.columns)
    versions = incoming.withColumn("arrived", lit(True)).unionByName(
        history.withColumn("arrived", lit(False))
    )
    recomputed = with_indicators(
        top_per_key(versions, BAR_KEY, [*version_order, "arrived"]), daily_window()
    )
    flagged = recomputed.withColumn(
        "affected", bool_or("arrived").over(trailing(daily_window(), LOOKBACK + 1))
    )
    return table.upsert(
        checkpoint(flagged.filter("affected").drop("arrived", "affected")), BAR_KEY
    ).rows


def merge_headlines(batch: DataFrame, warehouse: Warehouse) -> int:
    """Merge headlines into ``news_articles``, one row per symbol and title; return the number of rows changed.

    ``news_sightings`` is deduplicated by headline ID and the batch's articles are re-aggregated from it, so
    batches may overlap, repeat or arrive out of order. An article stays in its original month partition.
    """
    sightings = warehouse.table(NEWS_SIGHTINGS)
    articles = warehouse.table(NEWS_ARTICLES)
    incoming, incoming_count = checkpoint_and_count(
        filter_valid_headlines(batch).select(*sightings.schema.names)
    )
    sightings.insert_new(incoming, ["headline_id"], "headline_id")
    filed_dates = _read_matching_buckets(articles, incoming).select(
        *ARTICLE_KEY, "filed_on"
    )
    existing = _read_matching_buckets(sightings, incoming).unionByName(
        filed_dates, allowMissingColumns=True
    )
    sighting = when(
        col("filed_on").isNull(), struct("scraped_at", "headline_id", "url", "source")
    )
    merged = (
        prefilter_by_keys(existing, incoming, ARTICLE_KEY, incoming_count)
        .groupBy(*ARTICLE_KEY)
        .agg(
            *(F.min(sighting)[name].alias(name) for name in ("url", "source")),
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
            count("headline_id").alias("times_seen"),
            coalesce(F.max("filed_on"), utc_day(F.min("scraped_at"))).alias("filed_on"),
        )
    )
    return articles.upsert(checkpoint(merged), ARTICLE_KEY).rows


def upsert_live_prices(quotes: DataFrame, warehouse: Warehouse) -> int:
    """Upsert each coin's latest live price per day into ``crypto_daily_prices``, overriding backfilled prices."""
    prices = _get_latest_daily_prices(filter_market_quotes(quotes), QUOTE_ORDER, "live")
    version_order = [col("origin") != "live", desc("priced_at"), desc("quote_id")]
    return (
        warehouse.table(CRYPTO_DAILY_PRICES)
        .upsert(prices, ["crypto_id", "day"], version_order)
        .rows
    )


def backfill_from_history(payloads: DataFrame, warehouse: Warehouse) -> int:
    """Backfill days missing from ``crypto_daily_prices`` with their latest price from the history service."""
    points = extract_history_points(parse_history_payloads(payloads)).filter(
        col("price") > 0
    )
    prices = _get_latest_daily_prices(
        points.withColumnRenamed("price", "price_usd"),
        ["timestamp", "payload_id", "point_index"],
        "history",
    ).drop("payload_id", "point_index")
    return (
        warehouse.table(CRYPTO_DAILY_PRICES)
        .insert_new(prices, ["crypto_id", "day"], "priced_at")
        .rows
    )


def initialise_holdings(lots: DataFrame, warehouse: Warehouse) -> int:
    """Initialise the ``holdings`` table with the given lots, including duplicates."""
    return warehouse.table(HOLDINGS).replace(lots.withColumn("inserted", lit(False)))


def insert_new_holdings(lots: DataFrame, warehouse: Warehouse) -> int:
    """Deduplicate the lots and insert those not yet in ``holdings``; return the number inserted."""
    return (
        warehouse.table(HOLDINGS)
        .insert_new(lots.withColumn("inserted", lit(True)), LOT_KEY, "id")
        .rows
    )


def _read_matching_buckets(table: Table, rows: DataFrame) -> DataFrame:
    """Read the buckets that ``rows`` map to, across all date partitions."""
    buckets = rows.agg(collect_set(table.spec.buckets.derive())).first()[0]
    return table.read().filter(col(BUCKET).isin(buckets))


def _read_window_context(table: Table, incoming: DataFrame) -> DataFrame:
    """Read the existing bars that may share a window with an incoming bar, in whole months per symbol.

    Windows are row-based, and a symbol may have been halted for years, so the distance between its months is
    measured in stored bars. This requires a scan of the symbol column in the incoming symbols' buckets.
    """
    existing = _read_matching_buckets(table, incoming)
    keys = ["symbol", "month"]
    if not existing.inputFiles():
        return existing
    incoming_keys = incoming.select(
        "symbol", trunc("date", "month").alias("month"), lit(True).alias("arrived")
    )
    all_keys = incoming_keys.union(existing.select(*keys, lit(False)))
    window = daily_window(*keys)
    has_incoming = col("touched")
    start = col("start")
    end = col("end")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following_window = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    bars_since_incoming = start - F.max(when(has_incoming, end)).over(preceding_window)
    bars_until_incoming = F.min(when(has_incoming, start)).over(following_window) - end
    context_keys, key_count = checkpoint_and_count(
        all_keys.groupBy(*keys)
        .agg(
            bool_or("arrived").alias("touched"), count_if(~col("arrived")).alias("bars")
        )
        .withColumn("end", F.sum("bars").over(preceding_window))
        .withColumn("start", end - col("bars"))
        .withColumn("distance", least(bars_since_incoming, bars_until_incoming))
        .filter(col("distance") < LOOKBACK)
        .select(*keys)
    )
    months = context_keys.agg(collect_set("month")).first()[0]
    return prefilter_by_keys(
        existing.filter(is_in_dates("month", months)), context_keys, keys, key_count
    )


def _get_latest_daily_prices(
    prices: DataFrame, order_by: Sequence[str], origin: str
) -> DataFrame:
    grouped = prices.groupBy("crypto_id", utc_day("timestamp").alias("day"))
    latest = grouped.agg(F.max(struct(*order_by, "price_usd")).alias("last"))
    daily_prices = latest.select(
        "crypto_id", "day", "last.*", lit(origin).alias("origin")
    )
    return checkpoint(daily_prices.withColumnRenamed("timestamp", "priced_at"))
