"""Tests for refreshing all dashboard panels from a loaded warehouse."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from tests.support.brute_force import groups, without
from tests.support.comparing import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    collect_sorted_values,
)
from tests.support.made_up import TIMESTAMPS, make_bar_series, create_input_df
from tickloom.dashboard.portfolio import build_user_tab
from tickloom.dashboard.refresh import build_portfolio_panels, refresh_panels
from tickloom.jobs.loads import STOCKS, load_dataset, load_extracts
from tickloom.plans import AS_OF
from tickloom.plans.dashboard import dashboard_refresh, stock_view
from tickloom.sources.tables import create_literal_df, read_table
from tickloom.sources.watchlist import build_watchlist
from tickloom.transforms.portfolio import to_decimal_lots
from tickloom.warehouse.specs import USER_PORTFOLIO

# Maps panels to the named queries that compute them directly from the input tables.
PANEL_TO_QUERY = {
    ("stocks", "table"): "stock_view",
    ("crypto", "table"): "crypto_view",
    ("crypto", "price_cards"): "crypto_price_cards",
    ("crypto", "price_trend"): "crypto_price_trend",
    ("news", "articles"): "news_view",
    ("portfolio", "by_symbol"): "portfolio_allocation_by_symbol",
    ("portfolio", "by_asset_type"): "portfolio_allocation_by_asset_type",
    ("portfolio", "table"): "portfolio_holdings_table",
}


def test_refresh_uses_latest_extraction_and_ignores_subsequent_loads(spark, warehouse):
    def load_version(version: int) -> None:
        bars_df = create_input_df(
            spark,
            "stock_bars",
            make_bar_series("A", [version], extraction_timestamp=TIMESTAMPS[version]),
        )
        load_dataset(STOCKS, bars_df, warehouse, f"load-{version}", AS_OF)

    load_version(2)
    load_version(1)
    panels = refresh_panels(warehouse, build_watchlist(spark, ["A"]), "All Time", AS_OF)
    load_version(3)
    assert collect_sorted_values(panels["stocks", "table"], "close") == [2]


def test_empty_warehouse_shows_zero_metrics(spark, empty_tables):
    records = collect_rows(dashboard_refresh(spark, empty_tables))
    assert Counter(row["panel"] for row in records) == {
        "key_figures": 1,
        "sentiment": 3,
    }
    [kpi_row] = groups(records, "panel")["key_figures"]
    assert json.loads(kpi_row["record"])["volume_text"] == "0.00B"


def test_stock_view_is_sorted_by_date_desc_then_symbol(spark, odd_tables):
    sort_keys = [
        (-row["date"].toordinal(), row["symbol"])
        for row in collect_rows(stock_view(spark, odd_tables))
    ]
    assert sort_keys == sorted(sort_keys)


def test_portfolio_tab_filters_by_user(spark, odd_tables):
    holdings_df = read_table(spark, odd_tables, "user_holdings")
    user_id, expected = max(
        groups(
            run_duckdb_query(odd_tables, "portfolio_holdings_table"), "user_id"
        ).items()
    )
    panels = build_portfolio_panels(holdings_df, AS_OF, user_id)
    assert_same_rows(panels["table"], expected)
    assert {
        owner_id
        for df in panels.values()
        for owner_id in collect_sorted_values(df, "user_id")
    } == {user_id}
    assert_same_rows(
        build_user_tab(to_decimal_lots(holdings_df), user_id, AS_OF).select(
            *expected[0]
        ),
        expected,
    )
    assert (
        collect_rows(build_user_tab(to_decimal_lots(holdings_df), 987_654_321, AS_OF))
        == []
    )


def test_to_decimal_lots_raises_on_decimal_overflow(spark):
    def convert_quantity(quantity: float) -> list:
        lot = {"user_id": 1, "symbol": "A", "quantity": quantity, "purchase_price": 1}
        return collect_sorted_values(
            to_decimal_lots(create_literal_df(spark, [lot], USER_PORTFOLIO.columns)),
            "quantity",
        )

    assert convert_quantity(9_999_999_999.99999999) == [Decimal("9999999999.99999999")]
    with pytest.raises(Exception, match="quantity is too large"):
        convert_quantity(5e10)
