"""Rolling indicators for price series with a ``close`` column.

Window frames are measured in rows, not days, end at the current row and are shorter at the start of a series.
Indicators over the same ``window`` share a single shuffle and sort. Each series is sorted in one task,
which is safe for daily data: its length is bounded by the date range, regardless of table size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    floor,
    lag,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from tickloom.functions.statistics import Statistic

MOVING_AVERAGE_LENGTHS = (7, 30)
VOLATILITY_LENGTH = 30
# Number of preceding rows the standard indicators depend on: 30 returns require 31 closes.
LOOKBACK = 30
INDICATORS = ("daily_return", "ma_7", "ma_30", "volatility_30d")


def daily_window(key_col: str = "symbol", date_col: str = "date") -> WindowSpec:
    """Return a window partitioned by ``key_col`` and ordered by ascending ``date_col``."""
    return Window.partitionBy(key_col).orderBy(date_col)


def trailing(window: WindowSpec, length: int) -> WindowSpec:
    """Limit the window frame to the last ``length`` rows, including the current row."""
    if length < 1:
        raise ValueError(f"A window needs at least one row, not {length}.")
    return window.rowsBetween(1 - length, Window.currentRow)


def with_returns(prices: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``daily_return``, which is null on the first row and after a close of zero."""
    return prices.withColumn(
        "daily_return", try_divide("close", lag("close").over(window)) - 1
    )


def with_moving_averages(
    prices: DataFrame,
    window: WindowSpec,
    lengths: Sequence[int] = MOVING_AVERAGE_LENGTHS,
) -> DataFrame:
    """Add ``ma_N``, the mean close of the last N rows, for each length."""
    return prices.withColumns(
        {f"ma_{n}": avg("close").over(trailing(window, n)) for n in lengths}
    )


def with_indicators(prices: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the daily return, both moving averages and the sample standard deviation of the last 30 returns."""
    volatility = stddev_samp("daily_return").over(trailing(window, VOLATILITY_LENGTH))
    return with_moving_averages(with_returns(prices, window), window).withColumn(
        "volatility_30d", volatility
    )


def with_rolling_statistics(
    prices: DataFrame,
    window: WindowSpec,
    statistics: Mapping[str, Statistic],
    length: int,
) -> DataFrame:
    """Add custom rolling statistics, each computed from an array of the last ``length`` closes."""
    closes_df = prices.withColumn(
        "_closes", collect_list("close").over(trailing(window, length))
    )
    columns = {
        name: statistic(col("_closes")) for name, statistic in statistics.items()
    }
    return closes_df.withColumns(columns).drop("_closes")


def with_exponential_averages(
    prices: DataFrame,
    spans: Sequence[int] = MOVING_AVERAGE_LENGTHS,
    key_col: str = "symbol",
    date_col: str = "date",
) -> DataFrame:
    """Add ``ema_N``: the first close, then ``a*close + (1 - a)*previous`` with ``a = 2/(N + 1)``.

    The recurrence is expressed as a running sum of the closes divided by powers of ``1 - a``, which a
    window function computes entirely in the JVM. To keep those powers within the range of a double, the
    sum restarts for each block of rows, and the decayed final values of earlier blocks are added afterwards.
    """
    if min(spans) < 2:
        raise ValueError("An exponential average needs a span of at least 2.")
    decays = {f"ema_{span}": 1 - 2 / (span + 1) for span in spans}
    block_size = int(math.log(1e-100) / math.log(min(decays.values())))
    window = daily_window(key_col, date_col)
    block_window = (
        Window.partitionBy(key_col, "_block")
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    index = col("_index")
    offset = col("_index") % block_size

    def compute_block_ema(decay: float):
        weighted = col("close") * when(index == 0, 1.0).otherwise(1 - decay)
        return F.sum(weighted / F.pow(decay, offset)).over(block_window) * F.pow(
            decay, offset
        )

    def compute_carryover(name: str, decay: float):
        previous_ends = F.slice(f"_{name}_ends", 1, col("_block"))
        carryover = aggregate(
            previous_ends, lit(0.0), lambda acc, x: acc * decay**block_size + x
        )
        return carryover * F.pow(decay, offset + 1)

    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_ends = {
        f"_{name}_ends": collect_list(when(offset == block_size - 1, col(name))).over(
            unbounded_window
        )
        for name in decays
    }
    return (
        prices.withColumn("_index", row_number().over(window) - 1)
        .withColumn("_block", floor(index / block_size).cast("int"))
        .withColumns({name: compute_block_ema(decay) for name, decay in decays.items()})
        .withColumns(block_ends)
        .withColumns(
            {
                name: col(name) + compute_carryover(name, decay)
                for name, decay in decays.items()
            }
        )
        .select(*prices.columns, *decays)
    )
