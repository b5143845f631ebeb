"""The load stage: loads the four raw extract tables into the warehouse."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    lit,
    size,
    struct,
    to_json,
)

from tickloom.jobs.feeds import LoadResult
from tickloom.operators.quality import split_required
from tickloom.session import checkpoint, run_in_parallel
from tickloom.sources.holdings import extract_holdings
from tickloom.sources.tables import SCHEMAS, read_table
from tickloom.sources.watchlist import (
    STOCK,
    get_watchlist_symbols,
    filter_watchlist_stocks,
)
from tickloom.transforms.crypto import transform_crypto
from tickloom.transforms.news import transform_news
from tickloom.transforms.portfolio import transform_portfolio
from tickloom.transforms.stocks import transform_stocks
from tickloom.warehouse import Warehouse
from tickloom.warehouse.metrics import (
    FAILED,
    LoadLogEntry,
    get_successful_loads,
    log_loads,
)
from tickloom.warehouse.specs import (
    CRYPTO_PRICES,
    MARKET_NEWS,
    STOCK_PRICES,
    USER_PORTFOLIO,
    TableSpec,
)

QUARANTINE = TableSpec(
    "quarantine",
    "table_name string, row_id bigint, missing_columns string, missing_count int, record string",
    per_load=True,
)

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dataset:
    """A source table of extracted rows, its target warehouse table and the transform between them."""

    source: str
    row_id: str
    table: TableSpec
    transform: Callable[[DataFrame, datetime], DataFrame]


STOCKS = Dataset("stock_bars", "bar_id", STOCK_PRICES, transform_stocks)
CRYPTO = Dataset("crypto_quotes", "quote_id", CRYPTO_PRICES, transform_crypto)
NEWS = Dataset("headlines", "headline_id", MARKET_NEWS, transform_news)
PORTFOLIO = Dataset(
    "user_holdings",
    "id",
    USER_PORTFOLIO,
    lambda holdings, as_of: transform_portfolio(
        extract_holdings(holdings, as_of), as_of
    ),
)
DATASETS = (STOCKS, CRYPTO, NEWS, PORTFOLIO)

Extracts = Mapping[Dataset, DataFrame]


def read_extracts(spark: SparkSession, folder: str) -> Extracts:
    """Read the four extracts from an input folder, in load order."""
    return {dataset: read_table(spark, folder, dataset.source) for dataset in DATASETS}


def quarantine_incomplete(
    dataset: Dataset, rows: DataFrame, warehouse: Warehouse, load_id: str
) -> tuple[DataFrame, int]:
    """Quarantine rows that are missing a required value; return the valid rows and the quarantined count.

    A quarantined row keeps its original values as JSON in ``record``. Entries are deduplicated by row ID.
    """
    valid_rows, invalid_rows = split_required(rows, dataset.table.required)
    entries = invalid_rows.dropDuplicates([dataset.row_id]).select(
        lit(dataset.table.name).alias("table_name"),
        col(dataset.row_id).alias("row_id"),
        array_join("missing_columns", ",").alias("missing_columns"),
        size("missing_columns").alias("missing_count"),
        to_json_record(rows.columns),
    )
    quarantined_count = warehouse.table(QUARANTINE).append(
        entries, f"{load_id}.{dataset.table.name}"
    )
    if quarantined_count:
        log.warning(
            "Quarantined %d rows of %s that lack a required value",
            quarantined_count,
            dataset.source,
        )
    return valid_rows, quarantined_count


def to_json_record(columns: Sequence[str]) -> Column:
    """Serialise the columns losslessly to JSON, as the ``record`` column of a rejected row."""
    return to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS).alias("record")


def get_valid_table_spec(dataset: Dataset) -> TableSpec:
    """Return the spec of the ``valid_SOURCE`` table, which holds a dataset's valid rows untransformed."""
    return TableSpec(
        f"valid_{dataset.source}",
        SCHEMAS[dataset.source],
        dataset.table.required,
        per_load=True,
    )


def validate_extracts(extracts: Extracts, warehouse: Warehouse, load_id: str) -> None:
    """Route each row, untransformed, to the quarantine or to the table given by :func:`get_valid_table_spec`."""

    def validate(dataset: Dataset) -> None:
        valid_rows, _ = quarantine_incomplete(
            dataset, extracts[dataset], warehouse, load_id
        )
        warehouse.table(get_valid_table_spec(dataset)).append(valid_rows, load_id)

    run_in_parallel(
        warehouse.spark, [partial(validate, dataset) for dataset in extracts]
    )


def load_dataset(
    dataset: Dataset,
    rows: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    as_of: datetime,
) -> LoadResult:
    """Validate, transform and write one extract. The portfolio is overwritten; other datasets are appended."""
    valid_rows, quarantined_count = quarantine_incomplete(
        dataset, rows, warehouse, load_id
    )
    table = warehouse.table(dataset.table)
    transformed = dataset.transform(valid_rows, as_of)
    loaded_count = (
        table.append(transformed, load_id)
        if dataset.table.per_load
        else table.replace(transformed)
    )
    return LoadResult(loaded_count, quarantined_count)


def rebuild_dataset(
    dataset: Dataset,
    rows: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    as_of: datetime,
) -> LoadResult:
    """Like :func:`load_dataset`, but overwrite the whole table. It is left unchanged if there are no valid rows."""
    valid_rows, quarantined_count = quarantine_incomplete(
        dataset, rows, warehouse, load_id
    )
    table = warehouse.table(dataset.table)
    transformed = dataset.transform(valid_rows, as_of)
    return LoadResult(
        table.replace(transformed, load_id if dataset.table.per_load else None),
        quarantined_count,
    )


def rebuild_stock_prices(
    bars: DataFrame, warehouse: Warehouse, load_id: str, as_of: datetime
) -> DataFrame:
    """Rebuild ``stock_prices`` from the bar archive and return its daily row counts from before the rebuild."""
    counts_before = checkpoint(
        warehouse.table(STOCK_PRICES)
        .read()
        .groupBy("date")
        .agg(count("*").alias("rows_before"))
    )
    rebuild_dataset(STOCKS, bars, warehouse, load_id, as_of)
    return counts_before


def summarise_rebuild(counts_before: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join the daily row counts from before a rebuild to the current counts and mean prices in ``stock_prices``."""
    mean_aggs = avg("close").alias("mean_close"), avg("ma_30").alias("mean_ma_30")
    stats_after = (
        warehouse.read(STOCK_PRICES)
        .groupBy("date")
        .agg(count("*").alias("rows_after"), *mean_aggs)
    )
    return counts_before.join(stats_after, "date", "full").fillna(
        0, ["rows_before", "rows_after"]
    )


def load_extracts(
    extracts: Extracts,
    warehouse: Warehouse,
    run_id: str,
    as_of: datetime,
    in_turn: bool = False,
) -> list[LoadLogEntry]:
    """Set up the warehouse, load the extracts and log each load. Return the new log entries.

    Loads run in parallel, or sequentially if ``in_turn`` is set. Rerunning the same ``run_id``
    skips the loads logged as successful and retries the rest, so a run can be interrupted at
    any point and resumed with the same result.
    """

    def load(dataset: Dataset) -> LoadLogEntry:
        name = dataset.table.name
        rows = extracts[dataset]
        start_time = time.monotonic()
        try:
            loaded, quarantined = load_dataset(dataset, rows, warehouse, run_id, as_of)
        except Exception as error:
            log_loads(
                warehouse,
                [
                    LoadLogEntry(
                        run_id, name, as_of, status=FAILED, error_message=str(error)
                    )
                ],
            )
            raise
        entry = LoadLogEntry(
            run_id,
            name,
            as_of,
            rows.count(),
            loaded,
            loaded,
            quarantined,
            time.monotonic() - start_time,
        )
        log_loads(warehouse, [entry])
        return entry

    completed = get_successful_loads(warehouse.set_up(), [run_id])
    pending_loads = [
        partial(load, dataset)
        for dataset in extracts
        if (run_id, dataset.table.name) not in completed
    ]
    with warehouse.loading([run_id]):
        return (
            [step() for step in pending_loads]
            if in_turn
            else run_in_parallel(warehouse.spark, pending_loads)
        )


def backfill_watchlist(
    watchlist: DataFrame,
    extracts: Extracts,
    warehouse: Warehouse,
    load_id: str,
    as_of: datetime,
) -> DataFrame:
    """Load all bars and headlines for the watchlist's stocks; return a per-symbol summary read from the tables."""

    def load(dataset: Dataset) -> None:
        load_dataset(
            dataset,
            filter_watchlist_stocks(extracts[dataset], watchlist),
            warehouse,
            load_id,
            as_of,
        )

    with warehouse.loading([load_id]):
        run_in_parallel(warehouse.spark, [partial(load, STOCKS), partial(load, NEWS)])
    bars = warehouse.table(STOCK_PRICES).read([load_id]).select("symbol", "date")
    articles = (
        warehouse.table(MARKET_NEWS)
        .read([load_id])
        .select("symbol", lit(True).alias("is_article"))
    )
    return (
        get_watchlist_symbols(watchlist, STOCK)
        .unionByName(bars, allowMissingColumns=True)
        .unionByName(articles, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            count("date").alias("bars_loaded"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("is_article").alias("articles_loaded"),
        )
    )
