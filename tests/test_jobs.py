"""Tests for batch jobs under retries, failures and out-of-order batches."""

import json
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, udf

from tests.support import brute_force
from tests.support.comparing import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    collect_sorted_values,
)
from tests.support.made_up import TIMESTAMPS, make_bar_series, create_input_df
from tests.support.made_up_documents import RUN_WITHOUT_BARS, RUN_DATES
from tickloom.dashboard.refresh import refresh_panels
from tickloom.jobs import catch_up, daily, feeds, incremental, loads, staging
from tickloom.operators.batches import split_at
from tickloom.operators.indicators import daily_window, with_indicators
from tickloom.plans import AS_OF
from tickloom.sources import csv_files
from tickloom.sources.tables import SCHEMAS, read_table
from tickloom.sources.watchlist import build_watchlist
from tickloom.warehouse import Warehouse
from tickloom.warehouse.specs import (
    CRYPTO_PRICES,
    DATA_TABLES,
    PIPELINE_METRICS,
    STOCK_PRICES,
    USER_PORTFOLIO,
)


def stop(*_):
    raise OSError("stopped")


def count_row_reads(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``accumulator`` each time a row is read."""

    def increment() -> bool:
        accumulator.add(1)
        return True

    return df.filter(udf(increment, "boolean", useArrow=False).asNondeterministic()())


def create_edge_case_lots(spark) -> DataFrame:
    """Create six synthetic lots, three of them complete, including duplicate and null IDs."""
    lot = {
        "id": 1,
        "user_id": 1,
        "symbol": "NA",
        "quantity": Decimal(2),
        "purchase_price": Decimal(3),
    }
    incomplete = {**lot, "id": 2, "symbol": None}
    return create_input_df(
        spark,
        "user_holdings",
        [lot, lot, incomplete, incomplete, {**lot, "id": 3, "symbol": ""}, {}],
    )


def test_daily_run_retry_after_logging_failure_writes_no_duplicates(
    odd_tables, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(daily, "log_loads", stop)
        daily.run_daily(odd_tables, warehouse, AS_OF, RUN_DATES[:2])
    report = collect_rows(daily.run_daily(odd_tables, warehouse, AS_OF))
    assert_same_rows(report, brute_force.daily_run(odd_tables))
    assert_same_rows(
        daily.run_daily(odd_tables, warehouse, AS_OF + timedelta(days=1)), report
    )
    for spec in DATA_TABLES:
        loaded_counts = [
            entry["records_loaded"]
            for entry in report
            if entry["table_name"] == spec.name
        ]
        assert warehouse.row_count(spec) == (max if spec is USER_PORTFOLIO else sum)(
            loaded_counts
        )


def test_failed_daily_run_is_logged_and_excluded_from_dashboard(
    spark, odd_tables, warehouse, monkeypatch
):
    def panels_have_rows() -> list[bool]:
        panels = refresh_panels(
            warehouse, build_watchlist(spark, ["HOT"]), "All Time", AS_OF
        )
        return [not panels[tab, "table"].isEmpty() for tab in ("stocks", "portfolio")]

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(warehouse.table(CRYPTO_PRICES), "_write", stop)
        daily.run_daily(odd_tables, warehouse, AS_OF, RUN_DATES[:1])
    assert (
        collect_sorted_values(
            warehouse.read(PIPELINE_METRICS), "status", "error_message"
        )
        == [("FAILED", "stopped")] * 4
    )
    assert warehouse.row_count(STOCK_PRICES) > 0 and panels_have_rows() == [
        False,
        False,
    ]
    daily.run_daily(odd_tables, warehouse, AS_OF, RUN_DATES[:1])
    assert (
        collect_sorted_values(warehouse.read(PIPELINE_METRICS), "status")
        == ["SUCCESS"] * 4
    )
    assert panels_have_rows() == [True, True]


def test_daily_run_counts_rows_without_recomputation(
    spark, odd_tables, warehouse, monkeypatch
):
    bar_reads, reject_reads, lot_reads = (
        spark.sparkContext.accumulator(0) for _ in range(3)
    )
    stock_feed = replace(
        feeds.STOCK_FEED,
        transform=lambda *args: count_row_reads(
            feeds.STOCK_FEED.transform(*args), bar_reads
        ),
        rejects=lambda parsed_df: count_row_reads(
            feeds.STOCK_FEED.rejects(parsed_df), reject_reads
        ),
    )
    monkeypatch.setattr(daily, "STOCK_FEED", stock_feed)
    monkeypatch.setattr(
        daily, "FEEDS", (stock_feed, feeds.CRYPTO_FEED, feeds.NEWS_FEED)
    )
    daily.run_daily(
        odd_tables,
        warehouse,
        AS_OF,
        holdings=count_row_reads(create_edge_case_lots(spark), lot_reads),
    )

    reject_counts = Counter(
        feeds.run_id(row["run_date"])
        for row in brute_force.stock_payload_rejects(odd_tables)
    )
    metrics_df = warehouse.read(PIPELINE_METRICS)
    assert (
        Counter(
            dict(
                collect_sorted_values(
                    metrics_df.filter("table_name = 'stock_prices'"),
                    "pipeline_run_id",
                    "errors",
                )
            )
        )
        == reject_counts
    )
    portfolio_metrics = collect_sorted_values(
        metrics_df.filter("table_name = 'user_portfolio'"),
        "records_extracted",
        "records_loaded",
        "errors",
    )
    assert set(portfolio_metrics) == {(6, 3, 2), (6, 0, 0)}
    # The lots are read twice: once for the quarantine table and once for the target table.
    assert (bar_reads.value, reject_reads.value, lot_reads.value) == (
        warehouse.row_count(STOCK_PRICES),
        reject_counts.total(),
        2 * 6,
    )


@pytest.mark.parametrize(("day", "size"), [(RUN_DATES[0], 0), (RUN_WITHOUT_BARS, 6)])
def test_holdings_are_counted_when_none_are_loaded(
    spark, odd_tables, warehouse, day, size
):
    report_df = daily.run_daily(
        odd_tables, warehouse, AS_OF, [day], create_edge_case_lots(spark).limit(size)
    )
    portfolio_report_df = report_df.filter("table_name = 'user_portfolio'")
    assert collect_sorted_values(
        portfolio_report_df, "records_extracted", "records_loaded"
    ) == [(size, 0)]


def test_csv_staging_matches_direct_load_and_is_idempotent(
    spark, odd_tables, warehouse, tmp_path
):
    direct_warehouse = Warehouse(spark, f"{tmp_path}/direct")
    daily.run_daily(odd_tables, direct_warehouse, AS_OF)
    assert set(
        collect_sorted_values(
            direct_warehouse.table(STOCK_PRICES).file_rows().groupBy("date").count(),
            "count",
        )
    ) == {1}
    for attempt in range(2):
        daily.run_daily(
            odd_tables, warehouse, AS_OF, stage_folder=f"{tmp_path}/stages-{attempt}"
        )
    for spec in (*DATA_TABLES, daily.RUN_REPORTS):
        assert_same_rows(
            warehouse.scan(spec), collect_rows(direct_warehouse.scan(spec))
        )
    expected_dirs = {
        f"{dataset}_{stage}"
        for dataset in staging.DATASET_TABLES
        for stage in ("data", "transformed")
    }
    assert {path.name for path in (tmp_path / "stages-0").iterdir()} == expected_dirs


@pytest.mark.parametrize(
    ("day", "status"), [(RUN_DATES[0], "SUCCESS"), (RUN_WITHOUT_BARS, "FAILED")]
)
def test_csv_staging_handles_empty_extracts(
    spark, odd_tables, warehouse, tmp_path, day, status
):
    daily.run_daily(
        odd_tables,
        warehouse,
        AS_OF,
        [day],
        create_input_df(spark, "user_holdings", []),
        f"{tmp_path}/stages",
    )
    report_df = warehouse.read(daily.RUN_REPORTS)
    assert collect_sorted_values(
        report_df, "status", "portfolio_count", "portfolio_loaded"
    ) == [(status, 0, 0)]


def test_csv_staging_reads_holdings_and_each_feed_file_once(
    spark, odd_tables, warehouse, tmp_path, monkeypatch
):
    read_counters = defaultdict(lambda: spark.sparkContext.accumulator(0))
    read_csv = csv_files.read_csv
    monkeypatch.setattr(
        csv_files,
        "read_csv",
        lambda *args: count_row_reads(read_csv(*args), read_counters[args[1]]),
    )
    staging_dir = f"{tmp_path}/stages"
    lots_df = create_edge_case_lots(spark)
    daily.run_daily(
        odd_tables,
        warehouse,
        AS_OF,
        holdings=count_row_reads(lots_df, read_counters["holdings"]),
        stage_folder=staging_dir,
    )

    expected = list(brute_force.staged_daily_run(odd_tables))
    for run in expected:
        loaded_count = 3 if run["status"] == "SUCCESS" else 0
        run["total_loaded"] += loaded_count - run["portfolio_loaded"]
        run.update(portfolio_count=6, portfolio_loaded=loaded_count)
    assert_same_rows(warehouse.read(daily.RUN_REPORTS), expected)
    staged_lots_df = read_csv(
        spark,
        f"{staging_dir}/portfolio_data",
        f"{SCHEMAS['user_holdings']}, run_date date",
    )
    assert_same_rows(
        staged_lots_df,
        [
            {**lot, "run_date": run["run_date"]}
            for lot in collect_rows(lots_df)
            for run in expected
        ],
    )
    assert read_counters["holdings"].value == 6
    for feed in feeds.FEEDS:
        for stage, metric in (("data", "count"), ("transformed", "loaded")):
            expected_reads = sum(run[f"{feed.name}_{metric}"] for run in expected)
            assert (
                read_counters[f"{staging_dir}/{feed.name}_{stage}"].value
                == expected_reads
            )


def test_rebuild_reports_daily_row_counts_before_and_after(spark, warehouse):
    warehouse.table(STOCK_PRICES).append(
        create_input_df(spark, "stock_bars", make_bar_series("A", [1, 2]) * 2),
        "bad",
        "drop",
    )
    archive_df = create_input_df(
        spark, "stock_bars", make_bar_series("A", [None, 4, 6])
    )
    before = loads.rebuild_stock_prices(archive_df, warehouse, "good", AS_OF)
    report = collect_sorted_values(
        loads.summarise_rebuild(before, warehouse),
        "date",
        "rows_before",
        "rows_after",
        "mean_ma_30",
    )
    assert [row[1:] for row in report] == [(2, 0, None), (2, 1, 4), (0, 1, 5)]


def test_reloading_staged_run_from_rewritten_files_replaces_its_rows(
    spark, warehouse, tmp_path
):
    def load_run(
        attempt: int,
        run_id: str,
        day: str,
        quotes: str = "coin,150,2024-06-01\n,1,2024-06-01",
    ) -> None:
        contents = {
            "stock": f"symbol,date,close\nNA,{day},{attempt}",
            "crypto": f"crypto_id,price_usd,timestamp\n{quotes}",
            "portfolio": f"user_id,symbol,quantity,purchase_price,purchase_date\n{attempt},A,2,3.5,2024-06-21",
        }
        metadata = {
            "file_id": 1,
            "run_id": run_id,
            "scheduled_at": AS_OF,
            "written_at": AS_OF,
        }
        files = [
            {"file_name": f"{name}_data.csv", "content": text, **metadata}
            for name, text in contents.items()
        ]
        catch_up.load_staged_runs(
            create_input_df(spark, "staged_files", files),
            f"{tmp_path}/{attempt}",
            warehouse,
            AS_OF,
        )

    load_run(1, "manual: a/b", "2024-06-03")
    load_run(2, "other", "2024-06-03")
    load_run(3, "manual: a/b", "2024-06-04", quotes="coin,5,2024-06-02")
    assert collect_sorted_values(
        warehouse.read(STOCK_PRICES), "symbol", "close", "ma_7"
    ) == [("NA", 2, 2), ("NA", 3, 3)]
    quotes = collect_sorted_values(
        warehouse.read(CRYPTO_PRICES), "price_category", "transformed_at"
    )
    assert quotes == [("low", AS_OF), ("medium", AS_OF)]
    assert collect_sorted_values(
        warehouse.read(USER_PORTFOLIO), "user_id", "cost_basis", "holding_days"
    ) == [(3, 7, 10)]
    assert collect_sorted_values(
        warehouse.read(catch_up.STAGED_REJECTS), "run_id", "missing_columns"
    ) == [("other", ["crypto_id"])]
    assert warehouse.row_count(PIPELINE_METRICS) == 8


def test_rows_are_valid_or_quarantined_before_and_after_correction(spark, warehouse):
    for closes, valid_ids, quarantined_ids in (
        ([1, None], [0], [1]),
        ([1, 2], [0, 1], []),
    ):
        loads.validate_extracts(
            {
                loads.STOCKS: create_input_df(
                    spark, "stock_bars", make_bar_series("A", closes)
                )
            },
            warehouse,
            "run",
        )
        assert (
            collect_sorted_values(
                warehouse.read(loads.get_valid_table_spec(loads.STOCKS)), "bar_id"
            )
            == valid_ids
        )
        assert (
            collect_sorted_values(warehouse.read(loads.QUARANTINE), "row_id")
            == quarantined_ids
        )


def test_failure_is_logged_and_restart_retries_only_failed_load(
    spark, odd_tables, warehouse
):
    quotes_df, lots_df = (
        read_table(spark, odd_tables, name)
        for name in ("crypto_quotes", "user_holdings")
    )
    failing_load = replace(loads.CRYPTO, transform=stop)
    with pytest.raises(OSError, match="stopped"):
        loads.load_extracts(
            {failing_load: quotes_df, loads.PORTFOLIO: lots_df}, warehouse, "run", AS_OF
        )
    log_entries = collect_sorted_values(
        warehouse.read(PIPELINE_METRICS), "table_name", "status", "error_message"
    )
    assert log_entries == [
        ("crypto_prices", "FAILED", "stopped"),
        ("user_portfolio", "SUCCESS", None),
    ]

    [entry] = loads.load_extracts(
        {loads.CRYPTO: quotes_df, loads.PORTFOLIO: lots_df}, warehouse, "run", AS_OF
    )
    assert (entry.records_extracted, entry.records_loaded) == (
        quotes_df.count(),
        warehouse.row_count(failing_load.table),
    )


def test_quarantine_preserves_row_values(spark, warehouse):
    bars_df = create_input_df(
        spark, "stock_bars", make_bar_series("A", [1, float("nan")], high=2.5)
    )
    complete_df, quarantined_count = loads.quarantine_incomplete(
        loads.STOCKS, bars_df, warehouse, "run"
    )
    [record] = map(
        json.loads, collect_sorted_values(warehouse.read(loads.QUARANTINE), "record")
    )
    assert (collect_sorted_values(complete_df, "bar_id"), quarantined_count) == ([0], 1)
    assert (record["bar_id"], record["high"], record["close"], record["open"]) == (
        1,
        2.5,
        "NaN",
        None,
    )


def test_feed_load_records_skipped_payloads(spark, odd_tables, warehouse):
    result = feeds.load_feed(
        feeds.STOCK_FEED,
        read_table(spark, odd_tables, "stock_payloads"),
        warehouse,
        "run",
        AS_OF,
    )
    rejects = list(brute_force.stock_payload_rejects(odd_tables))
    assert result == (len(brute_force.stock_daily_load(odd_tables)), len(rejects))
    assert_same_rows(warehouse.read(feeds.SKIPPED_PAYLOADS).drop("feed"), rejects)


def test_replayed_feed_load_does_not_require_recompaction(
    spark, odd_tables, warehouse, rows_written
):
    payloads_df = read_table(spark, odd_tables, "stock_payloads")
    table = warehouse.table(STOCK_PRICES)
    first_result, _ = (
        feeds.load_feed(feeds.STOCK_FEED, payloads_df, warehouse, load_id, AS_OF)
        for load_id in ("first", "second")
    )
    table.compact()
    rows_before = collect_rows(table.read())
    rows_written.clear()
    assert (
        feeds.load_feed(feeds.STOCK_FEED, payloads_df, warehouse, "first", AS_OF)
        == first_result
    )
    assert table.compact() == 0 and rows_written["stock_prices"] == len(rows_before)
    assert_same_rows(table.read(), rows_before)
    assert (
        feeds.load_feed(
            feeds.STOCK_FEED,
            payloads_df.filter("http_status = 500"),
            warehouse,
            "first",
            AS_OF,
        ).loaded
        == 0
    )
    assert_same_rows(
        table.read(), [row for row in rows_before if row["load_id"] == "second"]
    )


def test_extract_reports_run_without_bars_as_failed(spark, odd_tables, tmp_path):
    staged = feeds.stage_extract(
        feeds.STOCK_FEED, read_table(spark, odd_tables, "stock_payloads"), str(tmp_path)
    )
    assert collect_sorted_values(
        staged.runs.filter("status = 'FAILED'"), "run_date", "records"
    ) == [(RUN_WITHOUT_BARS, 0)]


def test_upsert_bars_handles_out_of_order_batches(spark, odd_tables, warehouse):
    earlier_df, later_df = split_at(
        read_table(spark, odd_tables, "stock_bars"),
        "extraction_timestamp",
        [TIMESTAMPS[16]],
    )
    assert [
        incremental.upsert_bars(batch_df, warehouse) > 0
        for batch_df in (later_df, earlier_df, later_df)
    ] == [True, True, False]
    assert_same_rows(
        warehouse.read(incremental.CURRENT_BARS),
        run_duckdb_query(odd_tables, "stock_upsert"),
    )


def test_merge_headlines_handles_out_of_order_batches(spark, odd_tables, warehouse):
    batches = split_at(
        read_table(spark, odd_tables, "headlines"), "scraped_at", [TIMESTAMPS[16]]
    )
    for batch_index in (1, 0, 1):
        written_count = incremental.merge_headlines(batches[batch_index], warehouse)
    expected = run_duckdb_query(odd_tables, "news_incremental_merge")
    assert written_count == 0
    assert_same_rows(
        warehouse.read(incremental.NEWS_ARTICLES).select(*expected[0]), expected
    )


def test_merge_headlines_deduplicates_within_and_across_batches(
    spark, warehouse, rows_written
):
    def create_headlines_df(*ids: int):
        rows = [
            {
                "headline_id": n,
                "symbol": "A",
                "title": f"Story {n % 400}",
                "scraped_at": TIMESTAMPS[0],
            }
            for n in ids
        ]
        return create_input_df(spark, "headlines", rows)

    incremental.merge_headlines(create_headlines_df(*range(400)), warehouse)
    rows_written.clear()
    assert incremental.merge_headlines(create_headlines_df(7, 407, 407), warehouse) == 1
    repeated_df = warehouse.read(incremental.NEWS_ARTICLES).filter("times_seen > 1")
    assert collect_sorted_values(repeated_df, "title", "times_seen") == [("Story 7", 2)]
    assert rows_written["news_sightings"] == 1 and rows_written["news_articles"] < 40


def test_indicator_refresh_appends_new_day_and_limits_restatement_rewrites(
    spark, warehouse, rows_written
):
    series = [
        make_bar_series(f"S{n}", range(1, 122), first_id=1000 * n) for n in range(48)
    ]
    batches = [
        [bar for bars in series for bar in bars[:-1]],
        [bars[-1] for bars in series],
    ]
    written_counts = []
    for batch in [*batches, [{**series[0][40], "bar_id": 999, "close": 500}]]:
        incremental.refresh_indicators(
            create_input_df(spark, "stock_bars", batch),
            warehouse,
            incremental.latest_version_order(),
        )
        written_counts.append(rows_written.pop("stock_indicators"))
    assert written_counts[:2] == [48 * 120, 48] and written_counts[2] < 0.06 * 48 * 120


def test_restated_bar_updates_only_affected_windows(spark, warehouse):
    history = make_bar_series("A", range(1, 101)) + make_bar_series(
        "B", range(1, 101), first_id=100
    )
    restated_df = create_input_df(
        spark, "stock_bars", [{**history[40], "bar_id": 999, "close": 500}]
    )
    batches = create_input_df(spark, "stock_bars", history), restated_df, restated_df
    written_counts = [
        incremental.refresh_indicators(
            batch_df, warehouse, incremental.latest_version_order()
        )
        for batch_df in batches
    ]
    next_bar_df = warehouse.read(incremental.STOCK_INDICATORS).filter(
        col("bar_id") == 41
    )
    assert written_counts == [200, 31, 0]
    assert collect_sorted_values(next_bar_df, "daily_return") == [42 / 500 - 1]


@pytest.mark.parametrize("late", [[0], [59], [60], [149], [20, 125]])
def test_indicator_refresh_handles_trading_halts_and_sparse_months(
    spark, warehouse, late
):
    days = [*range(60), *range(400, 700, 10), *range(700, 760)]
    full_series = make_bar_series("A", [1 + day % 17 for day in range(760)])
    bars = [full_series[day] for day in days]
    for batch in (
        [bar for n, bar in enumerate(bars) if n not in late],
        [bars[n] for n in late],
    ):
        incremental.refresh_indicators(
            create_input_df(spark, "stock_bars", batch),
            warehouse,
            incremental.latest_version_order(),
        )
    stored_df = warehouse.read(incremental.STOCK_INDICATORS)
    expected_df = with_indicators(
        create_input_df(spark, "stock_bars", bars), daily_window()
    )
    assert_same_rows(stored_df, collect_rows(expected_df.select(*stored_df.columns)))


def test_live_prices_take_precedence_over_backfill_regardless_of_load_order(
    spark, odd_tables, warehouse
):
    payloads_df = read_table(spark, odd_tables, "history_payloads")
    incremental.backfill_from_history(payloads_df, warehouse)
    incremental.upsert_live_prices(
        read_table(spark, odd_tables, "crypto_quotes"), warehouse
    )
    assert incremental.backfill_from_history(payloads_df, warehouse) == 0
    stored_df = warehouse.read(incremental.CRYPTO_DAILY_PRICES).drop("quote_id")
    assert_same_rows(stored_df, brute_force.crypto_history_backfill(odd_tables))
