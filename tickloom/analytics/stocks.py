"""Stock signals and risk metrics. Inputs are cleaned bars, so each series has at most one row per day."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    covar_samp,
    inline,
    last,
    max_by,
    pandas_udf,
    percentile_approx,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    when,
)

from tickloom.functions.numbers import percent_change
from tickloom.operators.indicators import daily_window, with_moving_averages
from tickloom.operators.picking import top_per_key
from tickloom.transforms.stocks import get_daily_returns

# Minimum number of returns required to estimate a stock's risk.
MIN_RETURNS = 30
# Deviations below this are treated as floating-point noise.
NOISE_TOLERANCE = 1e-12
# Relative tolerance within which two moving averages are considered equal.
_CROSSOVER_TOLERANCE = 1e-9

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def find_crossovers(bars: DataFrame, fast: int = 7, slow: int = 30) -> DataFrame:
    """Find dates on which the fast moving average crosses the slow one, once the slow window is full."""
    window = daily_window()
    spread = col(f"ma_{fast}") - col(f"ma_{slow}")
    tolerance = _CROSSOVER_TOLERANCE * col(f"ma_{slow}")
    direction = when(
        row_number().over(window) >= slow,
        when(spread > tolerance, "up").when(-spread > tolerance, "down"),
    )
    prev_direction = last("direction", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_moving_averages(bars, window, [fast, slow])
        .withColumn("direction", direction)
        .withColumn("crossed", col("direction") != prev_direction)
        .where("crossed")
        .select("symbol", "date", "direction", "close", f"ma_{fast}", f"ma_{slow}")
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each stock's maximum drawdown, its peak, trough and recovery dates, and the current drawdown."""
    running_window = daily_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = daily_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day = col("date")
    close = col("close")
    trough = col("worst")
    trough_candidate = when(col("drawdown") > 0, struct(-col("drawdown"), day, "peak"))
    drawdowns = (
        bars.select(
            "symbol", day, close, F.max(close).over(running_window).alias("peak")
        )
        .withColumn("drawdown", 1 - close / col("peak"))
        .withColumn("worst", F.min(trough_candidate).over(full_window))
    )
    return drawdowns.groupBy("symbol").agg(
        F.max("drawdown").alias("max_drawdown"),
        F.min(when(close == trough["peak"], day)).alias("peak_date"),
        F.min(trough["date"]).alias("trough_date"),
        F.min(when((day > trough["date"]) & (close >= trough["peak"]), day)).alias(
            "recovery_date"
        ),
        max_by("drawdown", day).alias("current_drawdown"),
    )


def compute_market_betas(bars: DataFrame) -> DataFrame:
    """Compute each stock's beta and correlation against the equal-weighted mean return of all stocks."""
    returns = get_daily_returns(bars).select("symbol", "date", "daily_return")
    # Safe to broadcast: one row per day regardless of the number of stocks.
    market_returns = broadcast(
        returns.groupBy("date").agg(avg("daily_return").alias("market_return"))
    )
    moments = (
        returns.join(market_returns, "date")
        .groupBy("symbol")
        .agg(
            count("*").alias("return_count"),
            covar_samp("daily_return", "market_return").alias("covariance"),
            stddev_samp("daily_return").alias("own_deviation"),
            stddev_samp("market_return").alias("market_deviation"),
        )
    )
    covariance = col("covariance")
    stock_std = col("own_deviation")
    market_std = col("market_deviation")
    beta = when(
        market_std >= NOISE_TOLERANCE,
        when(
            stock_std >= NOISE_TOLERANCE, covariance / (market_std * market_std)
        ).otherwise(0.0),
    )
    correlation = when(
        (market_std >= NOISE_TOLERANCE) & (stock_std >= NOISE_TOLERANCE),
        covariance / (stock_std * market_std),
    )
    eligible_stocks = moments.where(col("return_count") >= MIN_RETURNS)
    return eligible_stocks.select(
        "symbol", "return_count", beta.alias("beta"), correlation.alias("correlation")
    )


def find_top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers by percent change from open to close."""
    change_pct = col("price_change_pct")
    movers = (
        bars.where(col("open") > 0)
        .withColumn("price_change_pct", percent_change("open", "close"))
        .where(change_pct != 0)
        .withColumn("side", when(change_pct > 0, "gainer").otherwise("loser"))
    )
    top_movers = top_per_key(
        movers,
        ["date", "side"],
        [F.abs(change_pct).desc(), "symbol"],
        top_n,
        place="place",
    )
    return top_movers.select(
        "date", "side", "place", "symbol", "close", "price_change_pct"
    )


def find_return_outliers(bars: DataFrame, sigma_threshold: float = 3.0) -> DataFrame:
    """Find each stock's outlier returns by iterative sigma clipping, with the iteration that removed each one.

    Large outliers inflate the standard deviation and mask smaller ones, so clipping repeats until
    convergence. Each stock is processed as one array, so extra iterations add no shuffles.
    """

    def sigma_clip(values: np.ndarray) -> np.ndarray:
        removal_iterations = np.zeros(len(values), dtype=np.int32)
        inlier_indices = np.arange(len(values))
        while len(inlier_indices) > 1:
            sample = values[inlier_indices]
            is_outlier = (
                np.abs(sample - sample.mean())
                > sigma_threshold * sample.std(ddof=1) + NOISE_TOLERANCE
            )
            if not is_outlier.any():
                break
            removal_iterations[inlier_indices[is_outlier]] = (
                removal_iterations.max() + 1
            )
            inlier_indices = inlier_indices[~is_outlier]
        return removal_iterations

    @pandas_udf("array<int>")
    def sigma_clip_udf(series: pd.Series) -> pd.Series:
        return series.map(sigma_clip)

    history = sort_array(collect_list(struct("date", "daily_return")))
    return (
        get_daily_returns(bars)
        .groupBy("symbol")
        .agg(history.alias("history"))
        .select("symbol", "history.date", "history.daily_return")
        .withColumn("removed_in_round", sigma_clip_udf("daily_return"))
        .select(
            "symbol", inline(arrays_zip("date", "daily_return", "removed_in_round"))
        )
        .where(col("removed_in_round") > 0)
    )


def estimate_monthly_return_quantiles(
    bars: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate quantiles of daily returns across all stocks per month, using fixed-size mergeable sketches."""
    estimates = percentile_approx(
        "daily_return", list(QUANTILES.values()), int(1 / rank_error)
    )
    returns_by_month = get_daily_returns(bars).groupBy(
        trunc("date", "month").alias("month")
    )
    quantile_columns = [
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return returns_by_month.agg(count("*").alias("return_count"), *quantile_columns)
