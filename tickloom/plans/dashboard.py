"""Queries for the dashboard panels. The watchlist determines which stocks and coins are selected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.dashboard import crypto, news, portfolio, stocks
from tickloom.dashboard.refresh import serialise_panels, refresh_panels
from tickloom.jobs.loads import load_extracts, read_extracts
from tickloom.plans import AS_OF
from tickloom.sources.tables import read_table
from tickloom.sources.watchlist import (
    get_first_stock,
    filter_watchlist_coins,
    filter_watchlist_stocks,
)
from tickloom.transforms.crypto import filter_coin_quotes
from tickloom.transforms.news import clean_articles
from tickloom.transforms.portfolio import to_decimal_lots
from tickloom.transforms.stocks import (
    clean_bars,
    transform_stocks,
    with_intraday_change,
)
from tickloom.warehouse import Warehouse


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse, refresh all four tabs for the last 90 days, and return one JSON record per panel row."""
    warehouse = Warehouse.scratch(spark)
    load_extracts(read_extracts(spark, folder), warehouse, "initial", AS_OF)
    return serialise_panels(
        refresh_panels(
            warehouse, read_table(spark, folder, "watchlist"), "Last 90 Days", AS_OF
        )
    )


def stock_view(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stock table: price, volume and indicators for watchlist stocks over the last 90 days."""
    bars = _read_for_watchlist_stocks(spark, folder, "stock_bars")
    return stocks.build_price_table(
        transform_stocks(
            bars, AS_OF, since=stocks.get_range_start("Last 90 Days", AS_OF)
        )
    )


def stock_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stock tab's four KPIs for watchlist stocks in each date range."""
    bars = clean_bars(_read_for_watchlist_stocks(spark, folder, "stock_bars"))
    return stocks.key_figures(
        with_intraday_change(bars).filter(stocks.in_date_range("All Time", AS_OF)),
        AS_OF,
    )


def stock_ma_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build the all-time moving-average series for the first stock on the watchlist."""
    symbol = get_first_stock(read_table(spark, folder, "watchlist"))
    prices = transform_stocks(
        read_table(spark, folder, "stock_bars").filter(col("symbol") == symbol), AS_OF
    )
    return stocks.build_moving_average_series(
        prices.filter(stocks.in_date_range("All Time", AS_OF))
    )


def stock_return_box(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all-time box plot statistics for each stock's daily returns."""
    prices = transform_stocks(read_table(spark, folder, "stock_bars"), AS_OF)
    return stocks.return_box(prices.filter(stocks.in_date_range("All Time", AS_OF)))


def stock_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Build the all-time volume chart for all stocks, with each stock's share of the daily total."""
    bars = clean_bars(read_table(spark, folder, "stock_bars"))
    return stocks.daily_volume(bars.filter(stocks.in_date_range("All Time", AS_OF)))


def crypto_view(spark: SparkSession, folder: str) -> DataFrame:
    """Build the crypto table: the 100 latest quotes across watchlist coins."""
    quotes = filter_coin_quotes(read_table(spark, folder, "crypto_quotes"))
    return crypto.newest_quotes(
        filter_watchlist_coins(quotes, read_table(spark, folder, "watchlist"))
    )


def crypto_price_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Build the price cards: formatted latest price and 24-hour change for each coin in the crypto table."""
    return crypto.price_cards(crypto_view(spark, folder))


def crypto_cap_and_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest known market cap and volume for each coin in the crypto table."""
    return crypto.get_latest_cap_and_volume(crypto_view(spark, folder)).select(
        "crypto_id", "market_cap", "volume_24h"
    )


def crypto_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Build the price comparison chart: one series per coin from its quotes in the crypto table."""
    return crypto.price_trend(crypto_view(spark, folder))


def news_view(spark: SparkSession, folder: str) -> DataFrame:
    """Build the article list: the 20 latest articles on watchlist stocks, with their sentiment."""
    return news.newest_articles(
        clean_articles(_read_for_watchlist_stocks(spark, folder, "headlines"))
    )


def news_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sentiment pie chart for watchlist stocks, over all their articles and over the 20 latest."""
    return news.count_sentiments_by_scope(
        clean_articles(_read_for_watchlist_stocks(spark, folder, "headlines"))
    )


def portfolio_holdings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build each user's holdings table: lots by descending cost basis, with formatted currency amounts."""
    return portfolio.build_holdings_table(_read_lots(spark, folder), AS_OF)


def portfolio_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's number of holdings, total cost basis and mean holding period."""
    return portfolio.key_figures(_read_lots(spark, folder), AS_OF)


def portfolio_allocation_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's cost basis and portfolio weight per symbol."""
    return portfolio.compute_allocation(_read_lots(spark, folder), "symbol")


def portfolio_allocation_by_asset_type(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's cost basis and portfolio weight per asset type."""
    return portfolio.compute_allocation(_read_lots(spark, folder), "asset_type")


def portfolio_user_tab(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full portfolio tab for the user with the lowest id: holdings, both allocations and KPIs."""
    lots = _read_lots(spark, folder)
    return portfolio.build_user_tab(lots, lots.agg(F.min("user_id")).first()[0], AS_OF)


def _read_for_watchlist_stocks(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame:
    return filter_watchlist_stocks(
        read_table(spark, folder, table_name), read_table(spark, folder, "watchlist")
    )


def _read_lots(spark: SparkSession, folder: str) -> DataFrame:
    return to_decimal_lots(read_table(spark, folder, "user_holdings"))
