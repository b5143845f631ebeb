"""Queries over the archive of daily stock bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import row_number

from tickloom.analytics import bar_quality, stocks
from tickloom.functions.statistics import median, median_absolute_deviation
from tickloom.models.risk_classes import assign_risk_classes
from tickloom.models.volatility import forecast_volatility, with_actual_volatility
from tickloom.operators import indicators
from tickloom.plans import AS_OF
from tickloom.sources.stock_payloads import PRICE_FIELDS
from tickloom.sources.tables import read_table
from tickloom.transforms.stocks import (
    BAR_KEY,
    clean_bars,
    get_recent_bars,
    transform_stocks,
)


def stock_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stock transform on the full archive: compute indicators, then validate and deduplicate."""
    change_cols = "daily_return", "price_range", "price_change", "price_change_pct"
    trend_cols = "ma_7", "ma_30", "volatility_30d"
    timestamp_cols = "extraction_timestamp", "transformed_at"
    prices = transform_stocks(read_table(spark, folder, "stock_bars"), AS_OF)
    return prices.select(
        "date",
        "symbol",
        *PRICE_FIELDS,
        "volume",
        *change_cols,
        *trend_cols,
        *timestamp_cols
    )


def stock_recent_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bars for each symbol's last 100 trading days."""
    return get_recent_bars(_read_clean_bars(spark, folder)).select(
        *BAR_KEY, "recency", "close", "volume"
    )


def stock_moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moving averages over 7, 30, 90 and 200 clean bars."""
    window = indicators.daily_window()
    numbered = _read_clean_bars(spark, folder).select(
        *BAR_KEY, row_number().over(window).alias("bar_number"), "close"
    )
    return indicators.with_moving_averages(numbered, window, [7, 30, 90, 200])


def stock_rolling_median(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling median and median absolute deviation of the last 30 closes."""
    statistics = {"median_30": median, "mad_30": median_absolute_deviation}
    closes = _read_clean_bars(spark, folder).select(*BAR_KEY, "close")
    return indicators.with_rolling_statistics(
        closes, indicators.daily_window(), statistics, length=30
    )


def stock_ema(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 7-day and 30-day exponential moving averages."""
    return indicators.with_exponential_averages(
        _read_clean_bars(spark, folder).select(*BAR_KEY, "close")
    )


def stock_ma_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which a stock's 7-day moving average crosses its 30-day moving average."""
    return stocks.find_crossovers(_read_clean_bars(spark, folder))


def stock_max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stock's maximum drawdown, with its peak, trough and recovery dates."""
    return stocks.compute_max_drawdowns(_read_clean_bars(spark, folder))


def stock_market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stock's beta and correlation against the average of all stocks."""
    return stocks.compute_market_betas(_read_clean_bars(spark, folder))


def stock_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten gainers and losers for each trading day."""
    return stocks.find_top_movers(_read_clean_bars(spark, folder))


def stock_return_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Detect suspicious price jumps by iteratively removing each stock's outlier returns."""
    return stocks.find_return_outliers(_read_clean_bars(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of market-wide daily returns per month."""
    return stocks.estimate_monthly_return_quantiles(_read_clean_bars(spark, folder))


def stock_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per symbol, the extracted bars that were kept and those dropped by each cleaning rule."""
    return bar_quality.audit_cleaning(read_table(spark, folder, "stock_bars"))


def stock_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ranges of trading days missing from each stock's history."""
    return bar_quality.missing_days(read_table(spark, folder, "stock_bars"))


def stock_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find bars whose close changed between extractions, with the size of the change."""
    return bar_quality.find_restatements(read_table(spark, folder, "stock_bars"))


def stock_volatility_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each stock's June 2024 volatility from earlier bars and add the realized volatility."""
    bars = _read_clean_bars(spark, folder)
    month = date(2024, 6, 1)
    return with_actual_volatility(forecast_volatility(bars, month), bars, month)


def stock_risk_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stocks into three risk classes by volatility and volume."""
    return assign_risk_classes(_read_clean_bars(spark, folder))


def _read_clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    return clean_bars(read_table(spark, folder, "stock_bars"))
