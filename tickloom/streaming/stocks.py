"""Streaming jobs for daily stock bars and their raw API payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from tickloom.jobs.feeds import STOCK_FEED, record_skipped_payloads
from tickloom.jobs.incremental import (
    STOCK_INDICATORS,
    first_version_order,
    refresh_indicators,
)
from tickloom.session import cached, checkpoint
from tickloom.sources.stock_payloads import parse_stock_payloads, payload_bars
from tickloom.sources.tables import repartition_to_cores
from tickloom.streaming.runner import for_each_batch
from tickloom.transforms.stocks import BAR_KEY, filter_valid_bars
from tickloom.warehouse import Warehouse
from tickloom.warehouse.specs import BY_DATE, TableSpec, partition_by_month

INGESTED_BARS = TableSpec(
    "ingested_bars",
    """symbol string, date date, open double, high double, low double, close double, volume bigint,
    payload_id bigint, extraction_timestamp timestamp""",
    required=("date", "symbol", "close"),
    period=BY_DATE,
)
EMITTED_BARS = TableSpec(
    "emitted_bars",
    "symbol string, date date, bar_id bigint, close double, volume bigint",
    period=partition_by_month("date"),
)
BAR_VOLUMES = TableSpec(
    "bar_volumes",
    "symbol string, date date, bar_id bigint, volume bigint",
    period=BY_DATE,
)
DAILY_VOLUME = TableSpec(
    "daily_volume",
    "date date, total_volume bigint, symbols bigint, top_symbol string, top_volume bigint",
    period=partition_by_month("date"),
)


def ingest_payloads(payloads: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the most recently fetched version of each bar and record skipped payloads."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_stock_payloads(repartition_to_cores(batch_df))) as parsed_df:
            record_skipped_payloads(
                STOCK_FEED, parsed_df, warehouse, f"stream-{batch_id}"
            )
            bars = filter_valid_bars(payload_bars(parsed_df)).drop("run_date")
            latest_first = [desc("extraction_timestamp"), desc("payload_id")]
            warehouse.table(INGESTED_BARS).upsert(bars, BAR_KEY, latest_first)

    return for_each_batch(payloads, warehouse, INGESTED_BARS.name, upsert_batch)


def emit_once(bars: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append the first valid bar for each symbol and date, ignoring later duplicates."""

    def append_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.table(EMITTED_BARS).insert_new(batch_df, BAR_KEY, "bar_id")

    valid_df = filter_valid_bars(bars).select(*BAR_KEY, "bar_id", "close", "volume")
    return for_each_batch(valid_df, warehouse, EMITTED_BARS.name, append_batch)


def maintain_indicators(bars: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Update indicators incrementally, recomputing the rows that follow a late-arriving bar."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        refresh_indicators(batch_df, warehouse, first_version_order())

    return for_each_batch(
        bars.drop("open", "high", "low"),
        warehouse,
        STOCK_INDICATORS.name,
        process_batch,
    )


def maintain_daily_volume(bars: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each day's total volume and highest-volume stock, counting duplicate bars once."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        volumes_table = warehouse.table(BAR_VOLUMES)
        affected_df = volumes_table.read(
            volumes_table.upsert(batch_df, BAR_KEY, first_version_order()).periods
        )
        totals = affected_df.groupBy("date").agg(
            F.sum("volume").alias("total_volume"),
            count("*").alias("symbols"),
            min_by("symbol", struct(-col("volume"), "symbol")).alias("top_symbol"),
            F.max("volume").alias("top_volume"),
        )
        warehouse.table(DAILY_VOLUME).upsert(checkpoint(totals), ["date"])

    valid_df = filter_valid_bars(bars).select(*BAR_KEY, "bar_id", "volume")
    return for_each_batch(valid_df, warehouse, DAILY_VOLUME.name, process_batch)
