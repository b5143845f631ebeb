"""Ingestion of the stock, crypto and news feeds from landed documents into CSV extracts or warehouse tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from tickloom.operators.counting import RowCounts
from tickloom.session import cached
from tickloom.sources.crypto_payloads import (
    crypto_rejects,
    parse_quote_payloads,
    payload_quotes,
)
from tickloom.sources.csv_files import stage_csv
from tickloom.sources.news_pages import chosen_pages, page_headlines
from tickloom.sources.stock_payloads import (
    parse_stock_payloads,
    payload_bars,
    stock_rejects,
)
from tickloom.transforms.crypto import transform_crypto
from tickloom.transforms.news import transform_news
from tickloom.transforms.stocks import transform_stock_documents
from tickloom.warehouse import Warehouse
from tickloom.warehouse.metrics import FAILED, SUCCESS
from tickloom.warehouse.specs import (
    CRYPTO_PRICES,
    LOAD_ID,
    MARKET_NEWS,
    STOCK_PRICES,
    TableSpec,
)

SKIPPED_PAYLOADS = TableSpec(
    "skipped_payloads",
    "feed string, payload_id bigint, run_date date, symbol string, http_status int, reason string, message string",
    per_load=True,
)

RUN_PREFIX = "daily-"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """The processing steps from a source table of documents to a warehouse table.

    ``parse`` returns one row per document, from which ``records`` extracts the raw rows and ``rejects``
    the skipped documents. An ``essential`` feed is required: a run fails if it has no records.
    """

    name: str
    source: str
    table: TableSpec
    parse: Callable[[DataFrame], DataFrame]
    records: Callable[[DataFrame], DataFrame]
    transform: Callable[[DataFrame, datetime], DataFrame]
    rejects: Callable[[DataFrame], DataFrame] | None = None
    essential: bool = True


STOCK_FEED = Feed(
    "stock",
    "stock_payloads",
    STOCK_PRICES,
    parse_stock_payloads,
    payload_bars,
    lambda bars, as_of: transform_stock_documents(bars, as_of, document="payload_id"),
    stock_rejects,
)
CRYPTO_FEED = Feed(
    "crypto",
    "crypto_payloads",
    CRYPTO_PRICES,
    parse_quote_payloads,
    payload_quotes,
    transform_crypto,
    crypto_rejects,
)
NEWS_FEED = Feed(
    "news",
    "news_pages",
    MARKET_NEWS,
    chosen_pages,
    page_headlines,
    lambda headlines, as_of: transform_news(
        headlines, as_of, within=["run_date"], arrival="item_rank"
    ),
    essential=False,
)
FEEDS = (STOCK_FEED, CRYPTO_FEED, NEWS_FEED)


class LoadResult(NamedTuple):
    """The number of rows loaded, and the number of payloads skipped or rows quarantined."""

    loaded: int
    set_aside: int


class StagedExtract(NamedTuple):
    """An extract's records and its per-run report, both read back from the staged files."""

    records: DataFrame
    runs: DataFrame


def run_id(run_date: date) -> str:
    """Return the ID of a daily run in the load log, which is also the load ID of its rows."""
    return f"{RUN_PREFIX}{run_date}"


def run_id_column() -> Column:
    """Return a column expression that derives the :func:`run_id` from ``run_date``."""
    return concat(lit(RUN_PREFIX), col("run_date").cast("string"))


def load_feed(
    feed: Feed,
    documents: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    as_of: datetime,
) -> LoadResult:
    """Parse, transform and append one feed. Skipped payloads are recorded in the ``skipped_payloads`` table."""
    with cached(feed.parse(documents)) as parsed:
        skipped_count = record_skipped_payloads(feed, parsed, warehouse, load_id)
        transformed = feed.transform(feed.records(parsed), as_of)
        loaded_count = warehouse.table(feed.table).append(
            transformed, load_id, new_columns="drop", keep_compact=True
        )
        return LoadResult(loaded_count, skipped_count)


def record_skipped_payloads(
    feed: Feed,
    parsed: DataFrame,
    warehouse: Warehouse,
    loads: str | Sequence[date],
    counts: RowCounts | None = None,
) -> int:
    """Record the payloads skipped for a load ID or a list of run dates, with reasons, so they can be refetched."""
    if feed.rejects is None:
        return 0
    load_ids, load_id_col = (
        ([loads], lit(loads))
        if isinstance(loads, str)
        else (map(run_id, loads), run_id_column())
    )
    rejects = feed.rejects(parsed).withColumn("feed", lit(feed.source))
    rejects = rejects.withColumn(LOAD_ID, concat_ws(".", load_id_col, "feed"))
    feed_load_ids = [f"{load_id}.{feed.source}" for load_id in load_ids]
    skipped_count = warehouse.table(SKIPPED_PAYLOADS).append(
        rejects, feed_load_ids, new_columns="drop", counts=counts
    )
    if skipped_count:
        log.warning(
            "Skipped %d of %s; the table %s lists them",
            skipped_count,
            feed.source,
            SKIPPED_PAYLOADS.name,
        )
    return skipped_count


def stage_extract(feed: Feed, documents: DataFrame, folder: str) -> StagedExtract:
    """Write a feed's raw records to ``folder/records`` as CSV, partitioned by run date.

    Each run's record count and status are written to ``folder/runs``. The status is FAILED if a
    required feed has no records.
    """
    with cached(feed.parse(documents)) as parsed:
        records = feed.records(parsed)
        staged = stage_csv(records, f"{folder}/records", "run_date")
        record_flags = documents.select("run_date", lit(0).alias("n")).union(
            records.select("run_date", lit(1))
        )
        run_counts = record_flags.groupBy("run_date").agg(F.sum("n").alias("records"))
        status = when((col("records") == 0) & lit(feed.essential), FAILED).otherwise(
            SUCCESS
        )
        report = stage_csv(
            run_counts.withColumn("status", status), f"{folder}/runs", "run_date"
        )
    for run in report.filter(col("status") == FAILED).collect():
        log.error("The run of %s failed: no records in %s", run.run_date, feed.source)
    return StagedExtract(staged, report)
