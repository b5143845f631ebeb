"""Forecast next month's volatility with a pooled regression across all stocks.

Every tenth bar of each stock is a training example. The baseline is the stock's long-run volatility.
The regression predicts the next month's relative difference from that baseline, using those of the
trailing month and quarter as features. This follows the heterogeneous autoregressive model (Corsi,
"A simple approximate long-memory model of realized volatility", 2009).

Volatility levels are estimated from quantiles of absolute returns. This is robust to stock splits and
bad prices, so no returns need to be clipped or dropped, regardless of how volatile a stock is.
"""

from datetime import date
from statistics import NormalDist

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    nullifzero,
    percentile_approx,
    sequence,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.analytics.stocks import MIN_RETURNS
from tickloom.functions.numbers import finite
from tickloom.session import checkpoint_and_count
from tickloom.transforms.stocks import get_daily_returns

# Minimum number of returns needed to measure a month's volatility.
MIN_MONTH_RETURNS = 10

# Trading days in a month, a quarter and a year.
_MONTH, _QUARTER, _YEAR = 21, 63, 252
_QUANTILES = (0.5, 0.7, 0.9)
# Keeps the forecast positive for a stock with a constant price.
_EPSILON = 1e-12
_FEATURES = ("month_gap", "quarter_gap")


def forecast_volatility(bars: DataFrame, month: date) -> DataFrame:
    """Return each stock's ``forecast`` standard deviation of daily returns for the month starting on ``month``.

    Both training and prediction use only earlier bars. Any stock with enough returns for a forecast also
    contributes training examples, so a model can be fitted whenever there is something to forecast.
    """
    origins, count = checkpoint_and_count(
        _build_forecast_origins(get_daily_returns(bars.filter(col("date") < month)))
    )
    if not count:
        return origins.select("symbol", col("level").alias("forecast"))
    origins = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(origins)
    model = LinearRegression(labelCol="next_gap", solver="normal", regParam=0.001).fit(
        origins.filter("NOT is_latest")
    )
    predictions = model.transform(origins).withColumn(
        "level", col("level") * exp(col("prediction"))
    )
    # Returns have heavier tails than a normal distribution, so quantiles underestimate their standard deviation.
    ratio = nullifzero(col("next_deviation") / col("level"))
    tail_correction = predictions.agg(percentile_approx(ratio, 0.5)).first()[0] or 1.0
    return predictions.filter("is_latest").select(
        "symbol", (col("level") * tail_correction).alias("forecast")
    )


def with_actual_volatility(
    forecasts: DataFrame, bars: DataFrame, month: date
) -> DataFrame:
    """Add the month's ``actual_volatility``, which is null for stocks with too few returns."""
    returns = get_daily_returns(bars).filter(trunc("date", "month") == month)
    actual = when(F.count("*") >= MIN_MONTH_RETURNS, stddev_samp("daily_return"))
    return forecasts.join(
        returns.groupBy("symbol").agg(actual.alias("actual_volatility")),
        "symbol",
        "left",
    )


def _build_forecast_origins(returns: DataFrame) -> DataFrame:
    """Build point-in-time features and next-month targets at each stock's latest return and every tenth before it."""
    # A stock has at most one return per day, which bounds the size of the collected array.
    returns_by_date = sort_array(collect_list(struct("date", "daily_return")))[
        "daily_return"
    ]
    series = (
        returns.groupBy("symbol")
        .agg(returns_by_date.alias("returns"))
        .filter(size("returns") >= MIN_RETURNS)
    )
    num_observed = col("known")
    origin_positions = sequence(
        size("returns"), lit(MIN_MONTH_RETURNS), lit(-MIN_MONTH_RETURNS)
    )
    lookbacks = {"level": _YEAR, "month": _MONTH, "quarter": _QUARTER}
    windows = {
        name: F.slice(
            "returns",
            greatest(num_observed - days, lit(0)) + 1,
            least(num_observed, lit(days)),
        )
        for name, days in lookbacks.items()
    }
    windows["next"] = F.slice("returns", num_observed + 1, _MONTH)
    origins = series.withColumn("known", explode(origin_positions)).select(
        "symbol",
        (num_observed == size("returns")).alias("is_latest"),
        _realized_volatility(windows["next"]).alias("next_deviation"),
        *(
            sort_array(transform(window, lambda x: F.abs(x))).alias(name)
            for name, window in windows.items()
        ),
    )
    levels = origins.withColumns(
        {name: _quantile_volatility(col(name)) for name in windows}
    )
    gaps = {
        f"{name}_gap": _gap(col(name), col("level"))
        for name in ("month", "quarter", "next")
    }
    return levels.withColumns(gaps).drop("month", "quarter", "next")


def _quantile_volatility(sorted_abs_returns: Column) -> Column:
    """Estimate the standard deviation from quantiles of absolute returns, assuming a normal distribution."""
    estimates = (
        get(sorted_abs_returns, ((size(sorted_abs_returns) - 1) * q).cast("int"))
        / NormalDist().inv_cdf((1 + q) / 2)
        for q in _QUANTILES
    )
    return zeroifnull(finite(sum(estimates) / len(_QUANTILES))) + _EPSILON


def _gap(value: Column, baseline: Column) -> Column:
    """Return the symmetric relative difference, which approximates the log ratio but is finite at zero volatility."""
    return (value - baseline) / (value / 2 + baseline / 2)


def _realized_volatility(returns: Column) -> Column:
    sum_of_squares = aggregate(returns, lit(0.0), lambda acc, x: acc + x * x)
    return finite(sqrt(try_divide(sum_of_squares, size(returns))))
