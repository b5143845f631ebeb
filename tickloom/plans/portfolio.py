"""Queries over the users' holdings and trades."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import portfolio, trades
from tickloom.analytics.prices import build_price_observations
from tickloom.functions.dates import to_utc_date
from tickloom.plans import AS_OF
from tickloom.sources.tables import read_table
from tickloom.transforms.news import clean_articles
from tickloom.transforms.portfolio import (
    to_decimal_lots,
    transform_portfolio,
    filter_valid_trades,
)


def portfolio_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Transform the full holdings snapshot, adding each lot's cost basis and holding period."""
    return transform_portfolio(read_table(spark, folder, "user_holdings"), AS_OF)


def portfolio_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Value each holding at the latest known price and compute its unrealized gain."""
    return portfolio.compute_valuation(
        to_decimal_lots(read_table(spark, folder, "user_holdings")),
        _read_prices(spark, folder),
    )


def portfolio_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's daily portfolio value for the ``AS_OF`` date and the preceding 30 days."""
    holdings = read_table(spark, folder, "user_holdings")
    as_of_date = to_utc_date(AS_OF)
    return portfolio.compute_value_history(
        holdings,
        _read_prices(spark, folder),
        as_of_date - timedelta(days=30),
        as_of_date,
    )


def portfolio_news_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Report the last week's news on the stocks each user holds, with the user's financial exposure."""
    lots = to_decimal_lots(read_table(spark, folder, "user_holdings"))
    articles = clean_articles(read_table(spark, folder, "headlines"))
    return portfolio.compute_news_exposure(
        lots, articles, to_utc_date(AS_OF) - timedelta(days=7)
    )


def holdings_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each user's quantity held per symbol against purchases minus sales."""
    return trades.reconcile_positions(
        read_table(spark, folder, "user_holdings"), _read_trades(spark, folder)
    )


def transaction_fifo_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the FIFO cost basis and realized gain of each sale."""
    return trades.compute_fifo_gains(_read_trades(spark, folder))


def transaction_market_price(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each transaction with the latest market price known as of the transaction time."""
    return trades.with_market_price(
        read_table(spark, folder, "user_transactions"), _read_prices(spark, folder)
    )


def _read_trades(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_trades(read_table(spark, folder, "user_transactions"))


def _read_prices(spark: SparkSession, folder: str) -> DataFrame:
    return build_price_observations(
        read_table(spark, folder, "stock_bars"),
        read_table(spark, folder, "crypto_quotes"),
    )
