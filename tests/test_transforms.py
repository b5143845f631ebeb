"""Tests for transforms and their options, using inputs small enough to verify by hand."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tests.support.comparing import (
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
)
from tests.support.made_up import make_bar_series, create_input_df
from tickloom.operators import skew
from tickloom.plans import AS_OF
from tickloom.sources.tables import read_table
from tickloom.transforms.portfolio import to_decimal_lots, transform_portfolio
from tickloom.transforms.stocks import (
    clean_bars,
    get_recent_bars,
    transform_stock_documents,
    transform_stocks,
)


def collect_values_by_date(prices_df: DataFrame, column: str) -> list:
    return [value for _, value in collect_sorted_values(prices_df, "date", column)]


def test_invalid_close_is_dropped_after_window_calculations(spark):
    prices_df = transform_stocks(
        create_input_df(
            spark, "stock_bars", make_bar_series("A", [1, 0, math.nan, 2, 4])
        ),
        AS_OF,
    )
    assert collect_values_by_date(prices_df, "close") == [1, 2, 4]
    assert collect_values_by_date(prices_df, "daily_return") == [None, None, 1]
    assert collect_values_by_date(prices_df, "ma_7") == [1, 1, 1.75]
    assert collect_values_by_date(prices_df, "volatility_30d") == [
        None,
        None,
        pytest.approx(math.sqrt(2)),
    ]


def test_cleaning_before_transform_excludes_duplicates_from_windows(spark):
    bars_df = create_input_df(
        spark,
        "stock_bars",
        make_bar_series("A", [1, 2]) + make_bar_series("A", [6], first_id=10),
    )
    assert collect_values_by_date(transform_stocks(bars_df, AS_OF), "ma_7") == [1, 3]
    assert collect_values_by_date(
        transform_stocks(clean_bars(bars_df), AS_OF), "ma_7"
    ) == [1, 1.5]


@pytest.mark.parametrize(
    ("as_listed", "returns"), [(False, [None, 1, 1]), (True, [-0.5, -0.5, None])]
)
def test_windows_use_date_order_unless_document_order_is_requested(
    spark, as_listed, returns
):
    bars_df = create_input_df(spark, "stock_bars", make_bar_series("A", [1, 2, 4]))
    newest_first_df = bars_df.withColumns({"file": lit("one"), "line": -col("bar_id")})
    prices_df = transform_stock_documents(
        newest_first_df, AS_OF, "file", ["line"], as_listed
    )
    assert collect_values_by_date(prices_df, "daily_return") == returns


def test_zero_open_yields_null_percent_change(spark):
    prices_df = transform_stocks(
        create_input_df(
            spark, "stock_bars", make_bar_series("A", [2], open=0.0, volume=None)
        ),
        AS_OF,
    )
    assert collect_sorted_values(
        prices_df, "price_change", "price_change_pct", "volume"
    ) == [(2, None, 0)]


def test_broadcast_pruning_of_skewed_symbol_preserves_results(
    spark, odd_tables, monkeypatch
):
    bars_df = read_table(spark, odd_tables, "stock_bars")
    expected = collect_rows(transform_stocks(bars_df, AS_OF))
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", 1)
    assert_same_rows(transform_stocks(bars_df, AS_OF), expected)


def test_transform_with_start_date_matches_filtered_full_result(
    spark, odd_tables, either_size
):
    bars_df = read_table(spark, odd_tables, "stock_bars")
    start_date = date(2024, 6, 12)
    expected_df = transform_stocks(bars_df, AS_OF).filter(col("date") >= start_date)
    assert_same_rows(
        transform_stocks(bars_df, AS_OF, since=start_date), collect_rows(expected_df)
    )


def test_get_recent_bars_returns_latest_100_bars(spark):
    recent_df = get_recent_bars(
        create_input_df(spark, "stock_bars", make_bar_series("A", range(1, 131)))
    )
    assert collect_sorted_values(recent_df, "recency", "close") == [
        (rank, 131 - rank) for rank in range(1, 101)
    ]


def test_stored_amounts_round_trip_to_exact_decimals(spark):
    amounts = [
        (Decimal("-9999999999.99999999"), Decimal("9999999999999999.99")),
        (Decimal("0.1"), Decimal("0.07")),
    ]
    lots = [
        {"user_id": 1, "symbol": "A", "quantity": quantity, "purchase_price": price}
        for quantity, price in amounts
    ]
    stored_df = transform_portfolio(
        create_input_df(spark, "user_holdings", lots), AS_OF
    )
    assert (
        collect_sorted_values(to_decimal_lots(stored_df), "quantity", "purchase_price")
        == amounts
    )
