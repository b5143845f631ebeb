"""Extracts from landed API responses and web pages, and the pipeline stages that process staged CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from tickloom.functions.labels import KEYWORD_FLAGS
from tickloom.jobs.feeds import CRYPTO_FEED, NEWS_FEED, STOCK_FEED, Feed, stage_extract
from tickloom.jobs.staging import (
    save_run_summaries,
    transform_files,
    transform_staged_runs,
)
from tickloom.plans import AS_OF
from tickloom.session import new_scratch_path
from tickloom.sources.crypto_payloads import (
    crypto_rejects,
    extract_history_points,
    parse_history_payloads,
    parse_quote_payloads,
)
from tickloom.sources.csv_files import stage_csv
from tickloom.sources.holdings import extract_holdings
from tickloom.sources.news_pages import chosen_pages, extract_site_headlines
from tickloom.sources.staged_files import get_latest_files
from tickloom.sources.stock_payloads import (
    PRICE_FIELDS,
    parse_stock_payloads,
    stock_rejects,
)
from tickloom.sources.tables import read_documents, read_table


def stock_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw bars from all accepted daily-bar responses as CSV, by run."""
    return _stage_feed_records(spark, folder, STOCK_FEED)


def crypto_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw quotes from all accepted quote responses as CSV, by run."""
    return _stage_feed_records(spark, folder, CRYPTO_FEED)


def news_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the headlines from each run's preferred page per symbol as CSV, by run."""
    return _stage_feed_records(spark, folder, NEWS_FEED)


def portfolio_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the holdings snapshot as CSV with an extraction timestamp."""
    lots = extract_holdings(read_table(spark, folder, "user_holdings"), AS_OF)
    return stage_csv(lots, new_scratch_path(spark, "extract"))


def stock_payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily-bar responses that yield no rows, with the rejection reason and API message."""
    return stock_rejects(
        parse_stock_payloads(read_documents(spark, folder, "stock_payloads"))
    )


def crypto_payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected quote responses with the rejection reason."""
    return crypto_rejects(
        parse_quote_payloads(read_documents(spark, folder, "crypto_payloads"))
    )


def crypto_history_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the price points within the requested 30-day window from the history responses."""
    return extract_history_points(
        parse_history_payloads(read_documents(spark, folder, "history_payloads")),
        days=30,
    )


def news_cascade_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Extract headlines from each page of the primary site, using the first of its three layouts that matches."""
    return _read_site_headlines(spark, folder, "primary")


def news_link_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Extract headlines from each page of the secondary site, which marks headline links with a CSS class."""
    return _read_site_headlines(spark, folder, "secondary")


def news_table_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Extract headlines from each page of the tertiary site, which lists them in an HTML table."""
    return _read_site_headlines(spark, folder, "tertiary")


def news_source_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Count symbols and headlines per run and site; a shift between sites indicates a page layout change."""
    pages = chosen_pages(read_documents(spark, folder, "news_pages"))
    count_exprs = count("*").alias("symbols"), F.sum(size("headlines")).alias(
        "headlines"
    )
    return pages.groupBy("run_date", "source").agg(*count_exprs)


def news_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export all headlines to CSV and read them back in a lossless round trip."""
    return stage_csv(
        read_table(spark, folder, "headlines").drop("label"),
        new_scratch_path(spark, "export"),
    )


def staged_files_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Transform each run's four staged CSV files into four CSV outputs, and count input and output records."""
    staged_files = read_table(spark, folder, "staged_files")
    return transform_staged_runs(
        staged_files, new_scratch_path(spark, "transformed"), AS_OF
    )


def staged_stock_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Transform each run's staged stock file into cleaned bars with indicators."""
    indicator_cols = (
        "daily_return",
        "price_change_pct",
        "ma_7",
        "ma_30",
        "volatility_30d",
    )
    return _transformed(spark, folder, "stock").select(
        "run_id", "symbol", "date", *PRICE_FIELDS, "volume", *indicator_cols
    )


def staged_news_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Transform each run's staged news file into articles with keyword flags."""
    article_cols = "run_id", "symbol", "title", "url", "source", "title_length"
    return _transformed(spark, folder, "news").select(
        *article_cols, *KEYWORD_FLAGS, "scraped_at"
    )


def run_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Save a summary report for each run: records per source, symbols, start time and duration."""
    return save_run_summaries(
        read_table(spark, folder, "staged_files"), new_scratch_path(spark, "reports")
    )


def _stage_feed_records(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return stage_extract(
        feed,
        read_documents(spark, folder, feed.source),
        new_scratch_path(spark, "extract"),
    ).records


def _read_site_headlines(spark: SparkSession, folder: str, source: str) -> DataFrame:
    headlines = extract_site_headlines(
        read_documents(spark, folder, "news_pages"), source
    )
    return headlines.select(
        "page_id", "item_rank", "symbol", "title", "url", "scraped_at"
    )


def _transformed(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    return transform_files(
        get_latest_files(read_table(spark, folder, "staged_files"), dataset),
        dataset,
        AS_OF,
    )
