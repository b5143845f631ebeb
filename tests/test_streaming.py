"""Tests for streaming jobs with out-of-order input, mid-batch failures and duplicate delivery."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import brute_force
from tests.support.comparing import (
    assert_same_rows,
    run_duckdb_query,
    collect_sorted_values,
)
from tests.support.made_up import TIMESTAMPS, make_bar_series, create_input_df
from tickloom.jobs.incremental import STOCK_INDICATORS
from tickloom.plans import equivalent_sql
from tickloom.sources.tables import stream_table
from tickloom.streaming import crypto, news, stocks
from tickloom.streaming.runner import run_available_now
from tickloom.warehouse import Table

# Maps the named query that defines a job's expected result to (job, source table, target table).
JOBS = {
    "stream_stock_ingest": (
        stocks.ingest_payloads,
        "stock_payloads",
        stocks.INGESTED_BARS,
    ),
    "stream_stock_indicators": (
        stocks.maintain_indicators,
        "stock_bars",
        STOCK_INDICATORS,
    ),
    "stream_daily_volume": (
        stocks.maintain_daily_volume,
        "stock_bars",
        stocks.DAILY_VOLUME,
    ),
    "stream_crypto_append": (
        crypto.append_once,
        "crypto_quotes",
        crypto.STREAMED_QUOTES,
    ),
    "stream_latest_quotes": (
        crypto.maintain_board,
        "crypto_quotes",
        crypto.QUOTE_BOARD,
    ),
    "stream_crypto_candles": (
        crypto.maintain_candles,
        "crypto_quotes",
        crypto.HOURLY_CANDLES,
    ),
    "stream_news_sentiment": (
        news.maintain_sentiment,
        "headlines",
        news.DAILY_SENTIMENT,
    ),
}


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that appends rows to the landing directory and runs a job on all available data."""

    def land_and_run(job, source: str, rows: list[dict]) -> None:
        create_input_df(spark, source, rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/landing"
        )
        run_available_now(
            job(stream_table(spark, f"{tmp_path}/landing", source), warehouse)
        )

    return land_and_run


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_out_of_order_rows_restarts_and_duplicates(
    odd_tables, warehouse, deliver, monkeypatch, name
):
    job, source, target = JOBS[name]
    rows = brute_force.table(odd_tables, source)
    original_write = Table._write

    def write_then_fail(table: Table, *args) -> None:
        original_write(table, *args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "_write", write_then_fail)
        deliver(job, source, rows[len(rows) // 2 :])
    deliver(job, source, rows[: len(rows) * 3 // 4])

    expected = (
        run_duckdb_query(odd_tables, name)
        if equivalent_sql(name)
        else brute_force.stream_stock_ingest(odd_tables)
    )
    assert_same_rows(warehouse.read(target).select(*expected[0]), expected)


def test_emit_once_keeps_first_valid_bar_per_key(warehouse, deliver):
    deliver(stocks.emit_once, "stock_bars", make_bar_series("A", [1, -2], first_id=10))
    deliver(stocks.emit_once, "stock_bars", make_bar_series("A", [3, 4], first_id=0))
    assert collect_sorted_values(
        warehouse.read(stocks.EMITTED_BARS), "bar_id", "close"
    ) == [(1, 4), (10, 1)]


@pytest.mark.parametrize(
    "name", ["stream_daily_volume", "stream_latest_quotes", "stream_crypto_candles"]
)
def test_late_row_has_bounded_write_amplification(deliver, rows_written, name):
    job, source, _ = JOBS[name]
    if source == "stock_bars":
        rows = [
            bar
            for n in range(1, 21)
            for bar in make_bar_series(f"S{n}", [1] * 25, first_id=100 * n)
        ]
        late_row = {**rows[3], "bar_id": 0, "volume": 7}
    else:
        indexed_timestamps = enumerate(TIMESTAMPS[:20:5] * 125)
        rows = [
            {
                "quote_id": n,
                "crypto_id": f"c{n}",
                "price_usd": 1,
                "timestamp": timestamp,
            }
            for n, timestamp in indexed_timestamps
        ]
        late_row = {**rows[3], "quote_id": 999, "price_usd": 7}
    deliver(job, source, rows)
    rows_written.clear()
    deliver(job, source, [late_row])
    assert 0 < rows_written.total() < len(rows) / 8
