"""Tests for physical plan properties that matter at scale but are not visible in results on small datasets."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.support.made_up import make_bar_series, create_input_df
from tickloom.plans import named_queries
from tickloom.warehouse.specs import STOCK_PRICES

QUERIES = named_queries()


@pytest.fixture
def plan_of(spark, odd_tables, capsys):
    """Return a function that captures the formatted physical plan of a DataFrame or named query."""

    def get_plan(query: DataFrame | str) -> str:
        (
            QUERIES[query](spark, odd_tables) if isinstance(query, str) else query
        ).explain("formatted")
        return capsys.readouterr().out

    return get_plan


def nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_all_indicators_share_one_shuffle_and_one_sort(plan_of):
    plan = plan_of("stock_transform")
    assert (nodes(plan, "Exchange"), nodes(plan, "Sort")) == (1, 1)


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("stock_transform", 2, 4),
        ("stock_view", 0, 5),
        ("stock_restatements", 0, 12),
        ("transaction_market_price", 1, 3),
    ],
)
def test_scan_and_shuffle_counts_are_bounded_with_skewed_key(
    spark, as_if_huge, plan_of, name, scans, shuffles
):
    """Count the scans and shuffles that remain after any checkpoints, using 200 shuffle partitions."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        plan = plan_of(name)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert nodes(plan, "Scan parquet") <= scans and nodes(plan, "Exchange") <= shuffles


@pytest.mark.parametrize(
    "name",
    [
        "stock_moving_averages",
        "stock_ema",
        "stock_rolling_median",
        "stock_max_drawdown",
    ],
)
def test_time_series_queries_use_two_shuffles_column_pruning_and_no_python_udfs(
    plan_of, name
):
    plan = plan_of(name)
    assert nodes(plan, "Exchange") == 2
    assert (
        "ReadSchema: struct<bar_id:bigint,symbol:string,date:date,close:double,volume:bigint>"
        in plan
    )
    assert "GreaterThan(close,0.0)" in plan
    assert "Python" not in plan


def test_crypto_transform_does_not_shuffle(plan_of):
    assert nodes(plan_of("crypto_transform"), "Exchange") == 0


def test_duplicate_articles_are_dropped_before_shuffle(plan_of):
    assert "row_number(), 1, Partial" in plan_of("news_transform")


def test_latest_quotes_query_avoids_full_sort(plan_of):
    plan = plan_of("crypto_view")
    assert (nodes(plan, "TakeOrderedAndProject"), nodes(plan, "Sort")) == (1, 0)


def test_documents_are_parsed_once(plan_of):
    assert nodes(plan_of("news_source_fallback"), "ArrowEvalPython") == 1
    assert plan_of("crypto_history_extract").count("from_json(") == 1


def test_date_filter_prunes_partitions(spark, warehouse, plan_of):
    warehouse.table(STOCK_PRICES).append(
        create_input_df(spark, "stock_bars", make_bar_series("A", [1, 2])), "first"
    )
    plan = plan_of(
        warehouse.sql(
            "SELECT close FROM stock_prices WHERE date >= :since",
            {"since": "2020-01-02"},
        )
    )
    assert re.search(r"PartitionFilters: .*date#\d+ >= 2020-01-02", plan)
    assert "ReadSchema: struct<close:double>" in plan
