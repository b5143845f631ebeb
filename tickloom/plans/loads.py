"""Queries that load a new warehouse and return the stored results."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tickloom.functions.dates import to_utc_date, is_in_dates
from tickloom.jobs.catch_up import load_staged_runs
from tickloom.jobs.daily import RUN_REPORTS, list_landed_run_dates, run_daily
from tickloom.jobs.feeds import (
    CRYPTO_FEED,
    NEWS_FEED,
    STOCK_FEED,
    Feed,
    load_feed,
    run_id,
)
from tickloom.jobs.loads import (
    CRYPTO,
    PORTFOLIO,
    QUARANTINE,
    STOCKS,
    backfill_watchlist,
    load_dataset,
    load_extracts,
    read_extracts,
    validate_extracts,
)
from tickloom.plans import AS_OF
from tickloom.session import new_scratch_path
from tickloom.sources.tables import create_literal_df, read_documents, read_table
from tickloom.transforms.crypto import filter_coin_quotes
from tickloom.warehouse import Warehouse
from tickloom.warehouse.metrics import SUCCESS, import_run_log
from tickloom.warehouse.specs import (
    CRYPTO_PRICES,
    DATA_TABLES,
    PIPELINE_METRICS,
    USER_PORTFOLIO,
    TableSpec,
)

LOAD_ID = "initial"

# Aggregate each table to one row per asset before joining, so hot symbols cannot skew the joins.
ASSET_OVERVIEW_SQL = """
WITH prices AS (
    SELECT 'stock' AS asset_type, symbol, max(date) AS price_date,
           max_by(close, struct(date, extraction_timestamp)) AS price
    FROM stock_prices WHERE date >= :since GROUP BY symbol
    UNION ALL
    SELECT 'crypto', crypto_id, max(day), max_by(price_usd, struct(timestamp, quote_id))
    FROM crypto_prices WHERE day >= :since GROUP BY crypto_id
), news AS (
    SELECT 'stock' AS asset_type, symbol, count(*) AS articles
    FROM market_news WHERE day >= :since GROUP BY symbol
), holders AS (
    SELECT asset_type, symbol, count(DISTINCT user_id) AS holders
    FROM user_portfolio GROUP BY asset_type, symbol
)
SELECT asset_type, symbol, price_date, price,
       coalesce(articles, 0) AS articles, coalesce(holders, 0) AS holders,
       (SELECT count(*) FROM pipeline_metrics WHERE day >= :since AND status = :status) AS loads_logged
FROM prices LEFT JOIN news USING (asset_type, symbol) LEFT JOIN holders USING (asset_type, symbol)
"""


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full daily job for every run date that has input, and return a report from the run log."""
    return run_daily(folder, Warehouse.scratch(spark), AS_OF)


def staged_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job with intermediate CSV staging, and return each run's saved summary report."""
    warehouse = Warehouse.scratch(spark)
    run_daily(folder, warehouse, AS_OF, stage_folder=new_scratch_path(spark, "stages"))
    return warehouse.read(RUN_REPORTS)


def staged_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load earlier runs' staged CSV files into the warehouse, and reconcile extracted and loaded record counts."""
    staged_files = read_table(spark, folder, "staged_files")
    return load_staged_runs(
        staged_files,
        new_scratch_path(spark, "transformed"),
        Warehouse.scratch(spark),
        AS_OF,
    )


def warehouse_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price table's row and file counts per day after daily loads, a replayed load and compactions."""
    warehouse = Warehouse.scratch(spark)
    payloads = read_documents(spark, folder, STOCK_FEED.source)
    table = warehouse.table(STOCK_FEED.table)

    def load_day(day: date) -> int:
        return load_feed(
            STOCK_FEED,
            payloads.filter(is_in_dates("run_date", [day])),
            warehouse,
            run_id(day),
            AS_OF,
        ).loaded

    loaded_dates = [
        day
        for day in list_landed_run_dates(spark, folder, [STOCK_FEED])
        if load_day(day)
    ]
    table.compact()
    if loaded_dates:
        load_day(loaded_dates[0])
    table.compact()
    daily_stats = (
        table.read()
        .groupBy("date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("symbol").alias("symbols"),
            count_distinct("load_id").alias("loads"),
            F.sum("volume").alias("total_volume"),
        )
    )
    return daily_stats.join(
        table.file_rows().groupBy("date").agg(count("*").alias("file_count")), "date"
    )


def daily_run_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a load that is interrupted after two tables, resumed and then rerun, and return its row counts.

    The interruption is the worst case: the second table has been written but its load is not yet logged. The
    restart therefore skips the first table and reloads the second, replacing the incomplete attempt.
    """
    warehouse = Warehouse.scratch(spark)
    extracts = read_extracts(spark, folder)
    load_extracts({STOCKS: extracts[STOCKS]}, warehouse, LOAD_ID, AS_OF)
    load_dataset(CRYPTO, extracts[CRYPTO], warehouse, LOAD_ID, AS_OF)
    counts_after_stop = {spec: warehouse.row_count(spec) for spec in DATA_TABLES}
    for _ in range(2):
        load_extracts(
            extracts, Warehouse(spark, warehouse.root), LOAD_ID, AS_OF, in_turn=True
        )

    row_counts = [
        {
            "table_name": spec.name,
            "rows_after_stop": counts_after_stop[spec],
            "rows_final": warehouse.row_count(spec),
        }
        for spec in DATA_TABLES
    ]
    run_log = warehouse.read(PIPELINE_METRICS).filter(col("pipeline_run_id") == LOAD_ID)
    success_counts = run_log.groupBy("table_name").agg(
        count_if(col("status") == SUCCESS).alias("success_records")
    )
    row_counts_df = create_literal_df(
        spark,
        row_counts,
        "table_name string, rows_after_stop bigint, rows_final bigint",
    )
    return row_counts_df.join(success_counts, "table_name")


def stock_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stock price table from the daily-bar responses."""
    return _load_and_read_feed(spark, folder, STOCK_FEED)


def crypto_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the crypto price table from the quote responses."""
    return _load_and_read_feed(spark, folder, CRYPTO_FEED).drop("quote_id")


def news_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the news table from the fetched pages, with fallback across the three sites."""
    return _load_and_read_feed(spark, folder, NEWS_FEED).drop(
        "headline_id", "transformed_at"
    )


def portfolio_replace_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the portfolio table after overwriting it with the snapshot twice and then loading an empty extract."""
    warehouse = Warehouse.scratch(spark)
    holdings = read_table(spark, folder, "user_holdings")
    for index, extract in enumerate([holdings, holdings, holdings.filter(lit(False))]):
        load_dataset(PORTFOLIO, extract, warehouse, f"snapshot-{index}", AS_OF)
    return warehouse.read(USER_PORTFOLIO)


def watchlist_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all bars and headlines for watchlist stocks and report the results per symbol."""
    watchlist = read_table(spark, folder, "watchlist")
    return backfill_watchlist(
        watchlist,
        read_extracts(spark, folder),
        Warehouse.scratch(spark),
        LOAD_ID,
        AS_OF,
    )


def warehouse_load_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Load all four extracts, rerun warehouse setup, and count the stored rows per table and day."""
    warehouse = Warehouse.scratch(spark)
    load_extracts(read_extracts(spark, folder), warehouse, LOAD_ID, AS_OF)
    return warehouse.set_up().daily_row_counts()


def warehouse_sql_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run parameterised SQL over all five tables for a 30-day overview of each asset's price, news and holders."""
    warehouse = Warehouse.scratch(spark)
    load_extracts(read_extracts(spark, folder), warehouse, LOAD_ID, AS_OF)
    import_run_log(warehouse, read_table(spark, folder, "run_metrics"), "earlier-runs")
    return warehouse.sql(
        ASSET_OVERVIEW_SQL,
        {"since": to_utc_date(AS_OF) - timedelta(days=30), "status": SUCCESS},
    )


def required_field_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the rows in the four extracts that are missing a required value."""
    warehouse = Warehouse.scratch(spark)
    validate_extracts(read_extracts(spark, folder), warehouse, LOAD_ID)
    return warehouse.read(QUARANTINE).drop("record")


def crypto_append_new_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Load a five-column quote table, then evolve its schema with three more columns for quotes from April 2024 on."""
    schema = "quote_id bigint, timestamp timestamp, crypto_id string, price_usd double, market_cap double"
    initial_spec = TableSpec(
        CRYPTO_PRICES.name, schema, CRYPTO_PRICES.required, CRYPTO_PRICES.period
    )
    warehouse = Warehouse.scratch(spark)
    quotes = filter_coin_quotes(read_table(spark, folder, "crypto_quotes"))
    is_before_cutoff = col("timestamp") < datetime(2024, 4, 1, tzinfo=UTC)
    warehouse.table(initial_spec).append(
        quotes.filter(is_before_cutoff), new_columns="drop"
    )
    warehouse.table(initial_spec).append(
        quotes.filter(~is_before_cutoff), new_columns="add"
    )
    return warehouse.read(initial_spec)


def _load_and_read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load_feed(
        feed, read_documents(spark, folder, feed.source), warehouse, LOAD_ID, AS_OF
    )
    return warehouse.read(feed.table)
