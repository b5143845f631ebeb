"""Refresh all dashboard panels from a single snapshot of the warehouse."""

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct, to_json

from tickloom.dashboard import crypto, news, portfolio, stocks
from tickloom.functions.dates import to_utc_date
from tickloom.operators.picking import top_per_key
from tickloom.session import checkpoint, checkpoint_and_count, run_in_parallel
from tickloom.sources.watchlist import filter_watchlist_coins, filter_watchlist_stocks
from tickloom.transforms.portfolio import to_decimal_lots
from tickloom.transforms.stocks import BAR_KEY
from tickloom.warehouse import Warehouse
from tickloom.warehouse.specs import DATA_TABLES

Panels = Mapping[tuple[str, str], DataFrame]

# Lookback windows tried in order when fetching the latest rows, before falling back to a full table scan.
_LOOKBACK_DAYS = (1, 30)


def refresh_panels(
    warehouse: Warehouse,
    watchlist: DataFrame,
    date_range: str,
    as_of: datetime,
    user_id: int | None = None,
) -> Panels:
    """Build each panel's DataFrame for the watchlist's stocks and coins, keyed by tab and panel name.

    The portfolio tab shows the last complete snapshot for ``user_id``, or for all users if it is None.
    The other tabs exclude unfinished runs. Files for all four tables are listed up front, so later appends
    are not visible. If a table is rewritten concurrently, the refresh fails and can be retried.
    """
    prices, quotes, articles, holdings = warehouse.scan_finished(DATA_TABLES)
    tab_builders = {
        "stocks": lambda: _build_stock_panels(
            filter_watchlist_stocks(prices, watchlist), date_range, as_of
        ),
        "crypto": lambda: _build_crypto_panels(
            filter_watchlist_coins(quotes, watchlist), as_of
        ),
        "news": lambda: _build_news_panels(
            filter_watchlist_stocks(articles, watchlist), as_of
        ),
        "portfolio": lambda: build_portfolio_panels(holdings, as_of, user_id),
    }
    results = run_in_parallel(warehouse.spark, tab_builders.values())
    return {
        (tab, panel): df
        for tab, panels in zip(tab_builders, results)
        for panel, df in panels.items()
    }


def build_portfolio_panels(
    holdings: DataFrame, as_of: datetime, user_id: int | None = None
) -> dict[str, DataFrame]:
    """Build the portfolio tab's panels for one or all users."""
    lots = checkpoint(
        to_decimal_lots(
            holdings if user_id is None else holdings.filter(col("user_id") == user_id)
        )
    )
    return {
        "key_figures": portfolio.build_kpi_cards(portfolio.key_figures(lots, as_of)),
        "by_symbol": portfolio.compute_allocation(lots, "symbol"),
        "by_asset_type": portfolio.compute_allocation(lots, "asset_type"),
        "table": portfolio.build_holdings_table(lots, as_of),
    }


def serialise_panels(panels: Panels) -> DataFrame:
    """Union all panels into one table for a front end, with ``tab``, ``panel`` and each row as a JSON ``record``."""
    panel_dfs = [
        df.select(
            lit(tab).alias("tab"),
            lit(panel).alias("panel"),
            to_json(struct("*"), {"timeZone": "UTC"}).alias("record"),
        )
        for (tab, panel), df in panels.items()
    ]
    return reduce(DataFrame.unionByName, panel_dfs)


def save_panels(panels: Panels, output_dir: str) -> None:
    """Write each panel as a Parquet table ``TAB/PANEL`` in a new directory."""
    for (tab, panel), df in panels.items():
        df.write.parquet(f"{output_dir}/{tab}/{panel}")


def _build_stock_panels(
    prices: DataFrame, date_range: str, as_of: datetime
) -> dict[str, DataFrame]:
    # Daily loads overlap, so deduplicate the bars and keep the latest extraction.
    latest_first = [desc("extraction_timestamp"), desc("payload_id")]
    latest_df = top_per_key(
        prices.filter(stocks.in_date_range(date_range, as_of)), BAR_KEY, latest_first
    )
    bars = checkpoint(latest_df.select(*stocks.VIEW_COLUMNS))
    return {
        "key_figures": stocks.figure_cards(
            stocks.key_figures(bars, as_of, [date_range])
        ),
        "price_series": stocks.build_moving_average_series(bars),
        "return_box": stocks.return_box(bars),
        "daily_volume": stocks.daily_volume(bars),
        "table": stocks.build_price_table(bars),
    }


def _build_crypto_panels(quotes: DataFrame, as_of: datetime) -> dict[str, DataFrame]:
    latest_df = _get_latest_rows(
        quotes, crypto.newest_quotes, crypto.QUOTE_DISPLAY_LIMIT, as_of
    )
    return {
        "price_cards": crypto.price_cards(latest_df),
        "price_trend": crypto.price_trend(latest_df),
        "cap_and_volume": crypto.get_latest_cap_and_volume(latest_df),
        "table": latest_df,
    }


def _build_news_panels(articles: DataFrame, as_of: datetime) -> dict[str, DataFrame]:
    latest_df = _get_latest_rows(
        articles, news.newest_articles, news.ARTICLE_DISPLAY_LIMIT, as_of
    )
    return {"sentiment": news.count_sentiments(latest_df), "articles": latest_df}


def _get_latest_rows(
    df: DataFrame,
    selector: Callable[[DataFrame, int], DataFrame],
    limit: int,
    as_of: datetime,
) -> DataFrame:
    """Return the latest ``limit`` rows, scanning older day partitions only if recent ones have too few rows."""
    for days in _LOOKBACK_DAYS:
        recent_df = df.filter(col("day") >= to_utc_date(as_of) - timedelta(days))
        latest_df, row_count = checkpoint_and_count(selector(recent_df, limit))
        if row_count == limit:
            return latest_df
    return checkpoint(selector(df, limit))
