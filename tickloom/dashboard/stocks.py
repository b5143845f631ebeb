"""Queries for the stock tab. Inputs must have one row per symbol and date."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    inline,
    lit,
    percentile,
    row_number,
    struct,
    try_divide,
    when,
)

from tickloom.functions.dates import to_utc_date
from tickloom.functions.display import billions_text, count_text, percent_text
from tickloom.operators.indicators import daily_window

# Selectable date ranges with their lookback in days, and the start date for "All Time".
DATE_RANGES = {
    "Last 7 Days": 7,
    "Last 30 Days": 30,
    "Last 90 Days": 90,
    "All Time": None,
}
ALL_TIME_START = date(2020, 1, 1)

VIEW_COLUMNS = (
    "date",
    "symbol",
    "close",
    "volume",
    "daily_return",
    "ma_7",
    "ma_30",
    "price_change_pct",
)

# Prevents floating-point error from turning a return exactly on an IQR fence into an outlier.
_FENCE_TOLERANCE = 1e-12


def get_range_start(date_range: str, as_of: datetime) -> date:
    """Return the first day of a named date range."""
    days = DATE_RANGES[date_range]
    return ALL_TIME_START if days is None else to_utc_date(as_of) - timedelta(days)


def in_date_range(date_range: str, as_of: datetime) -> Column:
    """Return a predicate for rows whose ``date`` is on or after the start of a named range."""
    return col("date") >= get_range_start(date_range, as_of)


def build_price_table(prices: DataFrame) -> DataFrame:
    """Build the raw data table, sorted by descending date, then by symbol."""
    return prices.select(*VIEW_COLUMNS).orderBy(desc("date"), "symbol")


def key_figures(
    prices: DataFrame, as_of: datetime, date_ranges: Sequence[str] = tuple(DATE_RANGES)
) -> DataFrame:
    """Compute mean price change, total volume, stock count and row count per date range in a single pass.

    The price change is averaged per stock first, so that all stocks are weighted equally.
    """

    def aggregate_per_symbol(range_name: str) -> Column:
        in_range = in_date_range(range_name, as_of)
        return struct(
            avg(when(in_range, col("price_change_pct"))).alias("change"),
            F.sum(when(in_range, col("volume"))).alias("volume"),
            count_if(in_range).alias("bars"),
        ).alias(range_name)

    def aggregate_overall(range_name: str) -> Column:
        symbol_stats = col(range_name)
        return struct(
            lit(range_name).alias("date_range"),
            avg(symbol_stats["change"]).alias("avg_price_change_pct"),
            coalesce(F.sum(symbol_stats["volume"]), lit(0)).alias("total_volume"),
            count_if(symbol_stats["bars"] > 0).alias("stocks_tracked"),
            coalesce(F.sum(symbol_stats["bars"]), lit(0)).alias("data_points"),
        )

    per_symbol_df = prices.groupBy("symbol").agg(
        *map(aggregate_per_symbol, date_ranges)
    )
    kpis = per_symbol_df.agg(
        array(*map(aggregate_overall, date_ranges)).alias("ranges")
    ).select(inline("ranges"))
    return kpis.withColumn("volume_text", billions_text("total_volume"))


def figure_cards(kpis: DataFrame) -> DataFrame:
    """Add the remaining formatted card text to the output of :func:`key_figures`."""
    text_cols = {
        "change_text": percent_text("avg_price_change_pct"),
        "data_points_text": count_text("data_points"),
    }
    return kpis.withColumns(text_cols)


def build_moving_average_series(prices: DataFrame) -> DataFrame:
    """Build the price and moving-average chart series, numbered by date within each stock."""
    point_number = row_number().over(daily_window()).alias("point_number")
    return prices.select("symbol", "date", point_number, "close", "ma_7", "ma_30")


def return_box(prices: DataFrame) -> DataFrame:
    """Compute each stock's daily return box plot: exact quartiles, whiskers within 1.5 IQR and outlier count."""
    daily_return = col("daily_return")
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[2]
    quartiles = percentile(daily_return, [0.25, 0.5, 0.75]).over(
        Window.partitionBy("symbol")
    )
    fence_offset = 1.5 * (q3 - q1) + _FENCE_TOLERANCE
    within_fences = daily_return.between(q1 - fence_offset, q3 + fence_offset)
    return (
        prices.filter(daily_return.isNotNull())
        .select("symbol", daily_return, quartiles.alias("quartiles"))
        .groupBy("symbol")
        .agg(
            count("*").alias("return_count"),
            first(q1).alias("q1"),
            first(col("quartiles")[1]).alias("median"),
            first(q3).alias("q3"),
            F.min(when(within_fences, daily_return)).alias("whisker_low"),
            F.max(when(within_fences, daily_return)).alias("whisker_high"),
            count_if(~within_fences).alias("outlier_count"),
        )
    )


def daily_volume(prices: DataFrame) -> DataFrame:
    """Return the volume per date and stock, with the stock's share of that day's total."""
    volumes = prices.select("date", "symbol", "volume")
    # Small enough to broadcast: one row per date, regardless of the number of stocks.
    daily_totals = broadcast(
        volumes.groupBy("date").agg(F.sum("volume").alias("day_volume"))
    )
    return volumes.join(daily_totals, "date").withColumn(
        "day_share", try_divide("volume", "day_volume")
    )
