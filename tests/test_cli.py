"""Tests for the CLI commands, invoked as a scheduler would run them."""

import shlex

import pytest

from tests.support.comparing import (
    assert_same_rows,
    run_duckdb_query,
    collect_sorted_values,
)
from tests.support.made_up_documents import RUN_WITHOUT_BARS, RUN_DATES
from tickloom.cli import main
from tickloom.sources.tables import read_table
from tickloom.streaming.crypto import STREAMED_QUOTES
from tickloom.warehouse.specs import STOCK_PRICES


@pytest.fixture
def run(spark, odd_tables, warehouse, tmp_path):
    """Return a CLI runner that replaces the INPUT, WAREHOUSE and OUT placeholders with test directories."""
    paths = {"INPUT": odd_tables, "WAREHOUSE": warehouse.root, "OUT": f"{tmp_path}/out"}
    return lambda command: main([paths.get(arg, arg) for arg in shlex.split(command)])


def test_daily_exit_code_reflects_run_status(run, capsys):
    assert (
        run(f"daily --input INPUT --warehouse WAREHOUSE --run-dates {RUN_DATES[0]}")
        == 0
    )
    assert (
        run(f"daily --input INPUT --warehouse WAREHOUSE --run-dates {RUN_WITHOUT_BARS}")
        == 1
    )
    assert "FAILED" in capsys.readouterr().out


def test_load_counts_sql_and_dashboard_commands(spark, run, tmp_path, capsys):
    run("load --input INPUT --warehouse WAREHOUSE --run-id first")
    run("counts --warehouse WAREHOUSE")
    run(
        "sql 'SELECT DISTINCT lower(symbol) FROM market_news WHERE symbol = :s' --bind s HOT --warehouse WAREHOUSE"
    )
    assert "hot|" in capsys.readouterr().out
    run("--as-of 2024-07-01 dashboard --warehouse WAREHOUSE --into OUT --stocks NA")
    assert set(
        collect_sorted_values(
            spark.read.parquet(f"{tmp_path}/out/stocks/table"), "symbol"
        )
    ) == {"NA"}


def test_backfill_loads_only_requested_symbols(run, warehouse):
    run(
        "backfill --input INPUT --warehouse WAREHOUSE --run-id first --stocks ONCE FLAT"
    )
    assert set(collect_sorted_values(warehouse.read(STOCK_PRICES), "symbol")) == {
        "ONCE",
        "FLAT",
    }


def test_rebuild_and_compact(run, odd_tables, warehouse, capsys):
    for run_id in ("first", "second"):
        run(
            f"backfill --input INPUT --warehouse WAREHOUSE --run-id {run_id} --stocks ONCE"
        )
    run("compact stock_prices --warehouse WAREHOUSE")
    assert "Compacted 1 partitions" in capsys.readouterr().out
    run(
        "--as-of 2024-07-01T06:00 rebuild stock_prices --input INPUT --warehouse WAREHOUSE --run-id third"
    )
    assert_same_rows(
        warehouse.read(STOCK_PRICES).drop("payload_id"),
        run_duckdb_query(odd_tables, "stock_transform"),
    )


def test_staged_writes_transformed_datasets_and_summaries(run, tmp_path):
    run("staged --input INPUT --into OUT")
    dataset_dirs = {
        f"{dataset}_transformed" for dataset in ("stock", "crypto", "news", "portfolio")
    }
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        *dataset_dirs,
        "summaries",
    }


def test_stream_processes_available_data_and_stops(
    spark, run, odd_tables, warehouse, tmp_path
):
    read_table(spark, odd_tables, "crypto_quotes").write.parquet(f"{tmp_path}/out")
    run("stream quote-append --landing OUT --warehouse WAREHOUSE")
    assert_same_rows(
        warehouse.read(STREAMED_QUOTES),
        run_duckdb_query(odd_tables, "stream_crypto_append"),
    )


def test_listed_query_writes_to_output_directory(
    spark, run, odd_tables, tmp_path, capsys
):
    run("list")
    assert "portfolio_kpis: " in capsys.readouterr().out
    run("--output OUT query portfolio_kpis --input INPUT")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        run_duckdb_query(odd_tables, "portfolio_kpis"),
    )
