"""Tests for warehouse table writes, including recovery from partial failures."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from tests.support.comparing import collect_sorted_values
from tickloom.operators.counting import RowCounts
from tickloom.sources.tables import create_literal_df
from tickloom.warehouse import Table
from tickloom.warehouse import table as table_module
from tickloom.warehouse.specs import (
    BY_DATE,
    CORE_TABLES,
    STOCK_PRICES,
    BucketSpec,
    TableSpec,
)
from tickloom.warehouse.table import RewriteInProgressError

BASE_SPEC = TableSpec(
    "prices", "symbol string, date date, close double", required=("close",)
)
DAILY_SPEC = replace(BASE_SPEC, period=BY_DATE)
PER_LOAD_SPEC = replace(DAILY_SPEC, per_load=True)
KEY_COLUMNS = ["symbol", "date"]
MONDAY = date(2024, 6, 24)
TUESDAY = date(2024, 6, 25)


def prices(spark, *rows: tuple) -> DataFrame:
    return create_literal_df(
        spark,
        [dict(zip([*KEY_COLUMNS, "close"], row)) for row in rows],
        BASE_SPEC.columns,
    )


def closes(table: Table) -> list[float]:
    return collect_sorted_values(table.read(), "close")


def list_partition_files(table: Table, day: date) -> set[Path]:
    return set(Path(table.path, f"date={day}").glob("*.parquet"))


def inject_partial_write_failure(monkeypatch, table: Table) -> None:
    """Patch the table's next write to store only the row with the lowest close, then fail."""
    original_write = table._write

    def failing_write(df: DataFrame, *args) -> None:
        monkeypatch.setattr(table, "_write", original_write)
        original_write(df.orderBy("close").limit(1), *args)
        raise OSError("stopped")

    monkeypatch.setattr(table, "_write", failing_write)


def test_repeated_setup_preserves_existing_rows(spark, warehouse):
    assert [warehouse.row_count(spec) for spec in CORE_TABLES] == [0] * 5
    warehouse.set_up().table(STOCK_PRICES).append(
        prices(spark, ("A", MONDAY, 1)), "first"
    )
    assert [warehouse.set_up().row_count(spec) for spec in CORE_TABLES] == [
        1,
        0,
        0,
        0,
        0,
    ]


def test_retry_overwrites_previous_attempt(spark, warehouse):
    table = warehouse.table(PER_LOAD_SPEC)
    table.append(prices(spark, ("A", MONDAY, 1)), "first")
    table.append(prices(spark, ("A", MONDAY, 2)), "second")
    assert (
        table.append(prices(spark, ("A", MONDAY, 2), ("A", TUESDAY, 3)), "second") == 2
    )
    assert table.append(prices(spark), "third") == 0
    assert closes(table) == [1, 2, 3]
    assert collect_sorted_values(table.read(["second"]), "close") == [2, 3]


@pytest.mark.parametrize(
    "spec", [PER_LOAD_SPEC, replace(BASE_SPEC, per_load=True)], ids=["daily", "plain"]
)
def test_retry_with_different_dates_or_empty_input_removes_stale_rows(
    spark, warehouse, either_size, spec
):
    table = warehouse.table(spec)
    table.append(prices(spark, ("A", MONDAY, 1)), "other")
    table.append(
        prices(spark, ("A", MONDAY, 2), ("A", None, 3), ("A", date.min, 4)), "retried"
    )
    assert (
        table.append(prices(spark, ("A", TUESDAY, 5)), "retried"),
        closes(table),
    ) == (1, [1, 5])
    assert (table.append(prices(spark), "retried"), closes(table)) == (0, [1])


def test_partial_append_evolves_schema_and_retries_without_duplicates(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(PER_LOAD_SPEC)
    batch_df = prices(spark, ("A", MONDAY, 1), ("A", TUESDAY, 2)).withColumn(
        "venue", lit("X")
    )
    inject_partial_write_failure(monkeypatch, table)
    with pytest.raises(OSError, match="stopped"):
        table.append(batch_df, "first")
    assert collect_sorted_values(warehouse.read(PER_LOAD_SPEC), "close", "venue") == [
        (1, "X")
    ]
    assert (table.append(batch_df, "first"), closes(table)) == (2, [1, 2])


def test_replace_removes_old_rows_from_all_partitions(spark, warehouse):
    table = warehouse.table(PER_LOAD_SPEC)
    table.append(prices(spark, ("A", MONDAY, 1), ("A", TUESDAY, 2)), "bad")
    for _ in range(2):
        assert (
            table.replace(prices(spark, ("A", TUESDAY, 3)), "good"),
            closes(table),
        ) == (1, [3])
    assert (table.replace(prices(spark), "empty"), closes(table)) == (0, [3])
    assert list_partition_files(table, TUESDAY) and not list_partition_files(
        table, MONDAY
    )


@pytest.mark.parametrize("spec", [BASE_SPEC, DAILY_SPEC], ids=["plain", "daily"])
def test_interrupted_replace_blocks_reads_until_recovery(
    spark, warehouse, monkeypatch, spec
):
    table = warehouse.table(spec)
    table.replace(prices(spark, ("A", MONDAY, 1)))
    inject_partial_write_failure(monkeypatch, table)
    with pytest.raises(OSError, match="stopped"):
        table.replace(prices(spark, ("A", TUESDAY, 2), ("B", TUESDAY, 3)))
    with pytest.raises(RewriteInProgressError):
        warehouse.row_count(spec)
    assert closes(warehouse.table(spec)) == [2, 3]
    assert warehouse.row_count(spec) == 2


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_failure(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(PER_LOAD_SPEC)
    table.append(prices(spark, ("A", TUESDAY, 9)), "alone")
    for close in range(3):
        table.append(
            prices(spark, ("A", MONDAY, close), ("A", None, close)), f"load-{close}"
        )
    rows_before = collect_sorted_values(table.read(), "load_id", "date", "close")
    files_before = list_partition_files(table, TUESDAY)
    inject_partial_write_failure(monkeypatch, table)
    with pytest.raises(OSError, match="stopped"):
        table.compact()
    assert table.compact() == 0
    table.append(prices(spark, ("A", MONDAY, 0), ("A", None, 0)), "load-0")
    assert table.compact() == 2
    assert (
        collect_sorted_values(table.read(), "load_id", "date", "close") == rows_before
    )
    assert collect_sorted_values(table.file_rows(), "date", "rows") == [
        (None, 3),
        (MONDAY, 3),
        (TUESDAY, 1),
    ]
    assert list_partition_files(table, TUESDAY) == files_before


@pytest.mark.parametrize("spec", [BASE_SPEC, DAILY_SPEC], ids=["plain", "daily"])
def test_compaction_limits_file_count_for_large_partition(
    spark, warehouse, monkeypatch, spec
):
    monkeypatch.setattr(table_module, "ROWS_PER_FILE", 100)
    table = warehouse.table(spec)
    for _ in range(4):
        table.append(prices(spark, *(("A", MONDAY, close) for close in range(50))))
    assert [table.compact(), table.compact()] == [1, 0]
    assert table.file_rows().count() <= 2 and closes(table) == sorted([*range(50)] * 4)


@pytest.mark.parametrize(
    "spec",
    [DAILY_SPEC, replace(DAILY_SPEC, buckets=BucketSpec(("symbol",)))],
    ids=["daily", "buckets"],
)
def test_compaction_does_not_read_single_file_partitions(spark, warehouse, spec):
    table = warehouse.table(spec)
    table.append(prices(spark, ("A", MONDAY, 1), ("A", None, 2), ("A", TUESDAY, 3)))
    table.append(prices(spark, ("A", MONDAY, 4), ("A", None, 5)))
    [parquet_file] = Path(table.path, f"date={TUESDAY}").rglob("*.parquet")
    # Corrupt the file so that any attempt to read it fails.
    parquet_file.write_text("not Parquet")
    assert [table.compact(), table.compact()] == [2, 0]
    assert collect_sorted_values(table.read([MONDAY]), "close") == [1, 4]


def test_keep_compact_retry_preserves_compaction(spark, warehouse, either_size):
    table = warehouse.table(PER_LOAD_SPEC)
    batch_df = prices(
        spark, ("A", MONDAY, 1), ("A", MONDAY, 1), (None, None, 2), ("", date.min, 3)
    )
    table.append(batch_df, "repeated")
    table.append(prices(spark, ("A", MONDAY, 1), (None, None, 4)), "other")
    assert table.compact() == 2
    rows_before = collect_sorted_values(table.read(), "load_id", *KEY_COLUMNS, "close")
    assert table.append(batch_df, "repeated", keep_compact=True) == 4
    assert (
        collect_sorted_values(table.read(), "load_id", *KEY_COLUMNS, "close")
        == rows_before
    )
    assert collect_sorted_values(table.file_rows(), "date", "rows") == [
        (None, 2),
        (date.min, 1),
        (MONDAY, 3),
    ]
    assert table.compact() == 0
    assert (
        table.append(prices(spark), "repeated", keep_compact=True),
        closes(table),
    ) == (0, [1, 4])


def test_keep_compact_retry_scales_file_count_with_partition_size(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(table_module, "ROWS_PER_FILE", 2000)
    table = warehouse.table(PER_LOAD_SPEC)
    for load_id in ("other", "repeated"):
        table.append(prices(spark, ("A", MONDAY, 0)), load_id)
    table.append(
        prices(spark, *(("A", MONDAY, close) for close in range(1, 8000))),
        "repeated",
        keep_compact=True,
    )
    assert 1 < table.file_rows().count() <= 4
    assert (table.compact(), closes(table)) == (0, [*range(8000)])


def test_keep_compact_retry_appends_to_partitions_not_in_previous_attempt(
    spark, warehouse
):
    table = warehouse.table(PER_LOAD_SPEC)
    table.append(prices(spark, ("A", MONDAY, 1), ("A", TUESDAY, 2)), "other")
    table.append(prices(spark, ("A", MONDAY, 3)), "repeated")
    files_before = list_partition_files(table, TUESDAY)
    evolved_df = prices(spark, ("A", MONDAY, 4), ("A", TUESDAY, 5)).withColumn(
        "venue", lit("X")
    )
    assert table.append(evolved_df, "repeated", keep_compact=True) == 2
    assert collect_sorted_values(table.read(), "close", "venue") == [
        (1, None),
        (2, None),
        (4, "X"),
        (5, "X"),
    ]
    assert files_before < list_partition_files(table, TUESDAY)


def test_interrupted_retry_does_not_lose_or_duplicate_rows(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(PER_LOAD_SPEC)
    batch_df = prices(spark, ("A", MONDAY, 1), ("A", TUESDAY, 2))
    table.append(prices(spark, ("A", MONDAY, 9)), "other")
    table.append(prices(spark, ("A", MONDAY, 5)), "repeated")
    inject_partial_write_failure(monkeypatch, table)
    with pytest.raises(OSError, match="stopped"):
        table.append(batch_df, "repeated", keep_compact=True)
    assert collect_sorted_values(table.open().read(["other"]), "close") == [9]
    assert (table.append(batch_df, "repeated", keep_compact=True), closes(table)) == (
        2,
        [1, 2, 9],
    )


def test_append_counts_only_incoming_rows(spark, warehouse):
    table = warehouse.table(PER_LOAD_SPEC)
    table.append(prices(spark, ("A", MONDAY, 9)), "other")
    for keep_compact, day in ((True, MONDAY), (True, TUESDAY), (False, None)):
        counts = RowCounts({symbol: col("symbol") == symbol for symbol in "AB"})
        batch_df = prices(spark, ("A", MONDAY, 1), ("A", day, 1), (None, MONDAY, 2))
        assert (
            table.append(batch_df, "counted", keep_compact=keep_compact, counts=counts)
            == 3
        )
        assert counts.get() == {"A": 2, "B": 0}


def test_append_evolves_schema_without_rewriting_files(spark, warehouse):
    table = warehouse.table(DAILY_SPEC)
    table.append(prices(spark, ("A", MONDAY, 1)))
    files_before = list_partition_files(table, MONDAY)
    table.append(prices(spark, ("A", MONDAY, 2)).withColumn("venue", lit("X")))
    assert collect_sorted_values(warehouse.read(DAILY_SPEC), "close", "venue") == [
        (1, None),
        (2, "X"),
    ]
    assert files_before < list_partition_files(table, MONDAY)


def test_null_in_required_column_fails_entire_load(spark, warehouse):
    table = warehouse.table(BASE_SPEC)
    table.replace(prices(spark, ("A", MONDAY, 1)))
    for load in (table.append, table.replace):
        with pytest.raises(Exception, match="prices.close is required"):
            load(prices(spark, ("A", MONDAY, 2), ("A", TUESDAY, None)).repartition(2))
    assert closes(table) == [1]


def test_replace_skips_empty_input_unless_allowed(spark, warehouse):
    table = warehouse.table(BASE_SPEC)
    table.replace(prices(spark, ("A", MONDAY, 1)))
    assert table.replace(prices(spark, ("B", MONDAY, 2))) == 1
    assert (table.replace(prices(spark)), closes(table)) == (0, [2])
    assert (table.replace(prices(spark), allow_empty=True), closes(table)) == (0, [])


def test_insert_skips_existing_keys_using_null_safe_equality(
    spark, warehouse, either_size
):
    table = warehouse.table(DAILY_SPEC)
    table.append(prices(spark, (None, MONDAY, 5), (None, MONDAY, 6)))
    batch_df = prices(spark, (None, MONDAY, 1), (None, TUESDAY, 3), (None, TUESDAY, 2))
    assert table.insert_new(batch_df, KEY_COLUMNS, "close") == (1, [MONDAY, TUESDAY])
    assert table.insert_new(batch_df, KEY_COLUMNS, "close").rows == 0
    assert closes(table) == [2, 5, 6]


def test_uncommitted_files_are_excluded_from_table(spark, warehouse):
    table = warehouse.table(BASE_SPEC)
    batch_df = prices(spark, ("A", MONDAY, 1))
    # Simulate the output of a completed task whose application was killed before the job committed.
    batch_df.write.parquet(f"{table.path}/_temporary/0/task_0001_m_000000")
    table.insert_new(batch_df, KEY_COLUMNS, "close")
    assert closes(table) == [1]


def test_upsert_rewrites_only_changed_partitions(spark, warehouse):
    table = warehouse.table(DAILY_SPEC)
    order_by = [desc("close")]
    table.upsert(
        prices(spark, ("A", MONDAY, 5), ("A", TUESDAY, 6), ("B", TUESDAY, 7)),
        KEY_COLUMNS,
        order_by,
    )
    files_before = list_partition_files(table, MONDAY)
    batch_df = prices(spark, ("A", MONDAY, 1), ("A", TUESDAY, 9))
    assert [table.upsert(batch_df, KEY_COLUMNS, order_by).rows for _ in range(2)] == [
        1,
        0,
    ]
    assert closes(table) == [5, 7, 9]
    assert list_partition_files(table, MONDAY) == files_before


def test_upsert_appends_new_keys_and_skips_unchanged_rows(
    spark, warehouse, either_size
):
    table = warehouse.table(DAILY_SPEC)
    table.upsert(prices(spark, ("A", MONDAY, 1), (None, TUESDAY, 2)), KEY_COLUMNS)
    files_before = list_partition_files(table, MONDAY)
    assert (
        table.upsert(
            prices(spark, ("A", MONDAY, 1), ("B", MONDAY, 3), (None, TUESDAY, 4)),
            KEY_COLUMNS,
        ).rows
        == 2
    )
    assert closes(table) == [1, 3, 4]
    assert files_before < list_partition_files(table, MONDAY)


def test_upsert_handles_boundary_dates(spark, warehouse):
    table = warehouse.table(DAILY_SPEC)
    days = [date.min, date(1582, 10, 10), date.max]
    for close in (1, 2):
        table.upsert(prices(spark, *(("A", day, close) for day in days)), KEY_COLUMNS)
    assert collect_sorted_values(table.read(), "date", "close") == [
        (day, 2) for day in days
    ]


@pytest.mark.parametrize("spec", [BASE_SPEC, DAILY_SPEC], ids=["plain", "daily"])
def test_upsert_interrupted_during_overwrite_does_not_lose_rows(
    spark, warehouse, monkeypatch, spec
):
    table = warehouse.table(spec)
    table.append(prices(spark, ("A", MONDAY, 1), ("B", MONDAY, 2), ("A", TUESDAY, 3)))
    original_write = table._write

    def failing_write(df: DataFrame, *args) -> None:
        original_write(df.filter(col("close") == 4), *args)
        raise OSError("stopped")

    monkeypatch.setattr(table, "_write", failing_write)
    with pytest.raises(OSError, match="stopped"):
        table.upsert(prices(spark, ("A", MONDAY, 4)), KEY_COLUMNS)
    monkeypatch.undo()
    assert closes(warehouse.table(spec)) == [2, 3, 4]
    warehouse.table(spec).upsert(prices(spark, ("A", MONDAY, 5)), KEY_COLUMNS)
    assert closes(warehouse.table(spec)) == [2, 3, 5]


def test_directory_with_unrelated_files_is_rejected_and_preserved(warehouse):
    unrelated_file = Path(warehouse.root, BASE_SPEC.name, "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("kept")
    with pytest.raises(FileExistsError):
        warehouse.table(BASE_SPEC)
    assert unrelated_file.read_text() == "kept"


@pytest.mark.parametrize(
    ("spec", "load", "message"),
    [
        (PER_LOAD_SPEC, lambda table, df: table.append(df), "needs a load id"),
        (
            PER_LOAD_SPEC,
            lambda table, df: table.append(df, "../elsewhere"),
            "letters, digits",
        ),
        (
            replace(BASE_SPEC, per_load=True),
            lambda table, df: table.append(df, df.select("symbol")),
            "one by one",
        ),
        (
            PER_LOAD_SPEC,
            lambda table, df: table.upsert(df, KEY_COLUMNS),
            "kept per load",
        ),
        (PER_LOAD_SPEC, lambda table, df: table.replace(df), "needs a load id"),
        (
            DAILY_SPEC,
            lambda table, df: table.upsert(df.drop("date"), KEY_COLUMNS),
            "needs a date",
        ),
        (
            BASE_SPEC,
            lambda table, df: table.replace(df.withColumn("venue", lit("X"))),
            "no columns",
        ),
    ],
)
def test_rejects_loads_incompatible_with_table_spec(
    spark, warehouse, spec, load, message
):
    with pytest.raises(ValueError, match=message):
        load(warehouse.table(spec), prices(spark, ("A", MONDAY, 1)))


def test_sql_parameters_are_bound_as_values(spark, warehouse):
    warehouse.table(STOCK_PRICES).append(
        prices(spark, ("A", MONDAY, 1), ("B", MONDAY, 2)), "first"
    )
    statement = "SELECT close FROM stock_prices WHERE symbol = :symbol"
    assert collect_sorted_values(
        warehouse.sql(statement, {"symbol": "B"}), "close"
    ) == [2]
    # Simulate a SQL injection attempt.
    assert (
        collect_sorted_values(
            warehouse.sql(statement, {"symbol": "B' OR '1' = '1"}), "close"
        )
        == []
    )
