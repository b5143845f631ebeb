"""Replay archived tables through the streaming jobs in several batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.incremental import STOCK_INDICATORS
from tickloom.streaming import crypto, news, stocks
from tickloom.streaming.runner import StreamJob, replay
from tickloom.warehouse import Warehouse
from tickloom.warehouse.specs import TableSpec


def stream_stock_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the stream of daily-bar responses and return the latest version of each bar."""
    return _replay_and_read(
        spark, folder, "stock_payloads", stocks.ingest_payloads, stocks.INGESTED_BARS
    )


def stream_bar_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream by symbol and date, keeping the first valid bar."""
    return _replay_and_read(
        spark, folder, "stock_bars", stocks.emit_once, stocks.EMITTED_BARS
    )


def stream_stock_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Update returns, moving averages and volatility incrementally, handling out-of-order bars."""
    indicators = _replay_and_read(
        spark, folder, "stock_bars", stocks.maintain_indicators, STOCK_INDICATORS
    )
    return indicators.drop("bar_id", "extraction_timestamp")


def stream_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running totals of traded volume per day."""
    return _replay_and_read(
        spark, folder, "stock_bars", stocks.maintain_daily_volume, stocks.DAILY_VOLUME
    )


def stream_crypto_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append each incoming quote exactly once."""
    return _replay_and_read(
        spark, folder, "crypto_quotes", crypto.append_once, crypto.STREAMED_QUOTES
    )


def stream_latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest price, market cap, volume and change for each coin."""
    return _replay_and_read(
        spark, folder, "crypto_quotes", crypto.maintain_board, crypto.QUOTE_BOARD
    )


def stream_crypto_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly OHLC candles per coin."""
    return _replay_and_read(
        spark, folder, "crypto_quotes", crypto.maintain_candles, crypto.HOURLY_CANDLES
    )


def stream_news_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily bullish, bearish and neutral article counts per stock."""
    return _replay_and_read(
        spark, folder, "headlines", news.maintain_sentiment, news.DAILY_SENTIMENT
    )


def _replay_and_read(
    spark: SparkSession,
    folder: str,
    source_table: str,
    job: StreamJob,
    target: TableSpec,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    replay(job, folder, source_table, warehouse)
    return warehouse.read(target)
