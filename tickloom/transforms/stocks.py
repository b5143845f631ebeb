"""Daily stock bars: validation, deduplication and indicators."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, lit, when

from tickloom.functions.numbers import finite, is_finite, is_positive, percent_change
from tickloom.operators.indicators import (
    LOOKBACK,
    daily_window,
    with_indicators,
    with_returns,
)
from tickloom.operators.picking import first_per_key, top_per_key
from tickloom.operators.skew import (
    estimate_broadcast_size,
    broadcast_or_salted_join,
    tasks_per_key,
)
from tickloom.session import checkpoint

BAR_KEY = ("symbol", "date")
# Number of bars per symbol in the compact format used by the daily job.
COMPACT_BARS = 100


def has_bar_key() -> Column:
    """Return a predicate for rows with a non-null symbol and date."""
    return col("symbol").isNotNull() & col("date").isNotNull()


def has_valid_values() -> Column:
    """Return a predicate for rows with a positive close and a null or non-negative volume."""
    return is_positive("close") & (col("volume").isNull() | (col("volume") >= 0))


def filter_valid_bars(rows: DataFrame) -> DataFrame:
    """Return all valid versions of each bar, setting non-finite prices to null and missing volume to 0."""
    return _fill_missing_values(rows.filter(has_bar_key() & has_valid_values()))


def clean_bars(rows: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and date, keeping the first valid one to arrive.

    Each symbol has at most one row per calendar day, regardless of how often it was fetched.
    """
    return first_per_key(filter_valid_bars(rows), BAR_KEY, "bar_id")


def get_daily_returns(bars: DataFrame) -> DataFrame:
    """Add ``daily_return`` to clean bars and drop each symbol's first bar, which has no return."""
    return with_returns(bars, daily_window()).filter(col("daily_return").isNotNull())


def get_recent_bars(bars: DataFrame, count: int = COMPACT_BARS) -> DataFrame:
    """Return the latest ``count`` clean bars per symbol, ranked by ``recency`` (1 is the latest)."""
    return top_per_key(bars, ["symbol"], [desc("date")], count, place="recency")


def with_intraday_change(bars: DataFrame) -> DataFrame:
    """Add the day's price range and its change from open to close, in dollars and in percent."""
    return bars.withColumns(
        {
            "price_range": col("high") - col("low"),
            "price_change": col("close") - col("open"),
            "price_change_pct": percent_change("open", "close"),
        }
    )


def transform_stocks(
    rows: DataFrame, as_of: datetime, since: date | None = None
) -> DataFrame:
    """Build the rows of the stock price table from an archive of bars in ``bar_id`` order.

    Indicators are computed before validation, so duplicate dates and invalid closes are included in
    the windows and dropped afterwards. For indicators of clean bars only, pass ``clean_bars(rows)``.

    ``since`` limits the output to that date onward without changing any values, and scans the archive
    once. Earlier rows are shuffled only if the lookback windows need them.
    """
    if since is None:
        return _build_price_rows(
            _prune_unused_duplicates(rows), as_of, ["symbol"], ["bar_id"]
        )
    in_range = col("date") >= since
    # A symbol's earlier rows are ranked as one group. Each in-range row has its own group, so it is always kept.
    group_keys = ["symbol", when(in_range, col("date")), when(in_range, col("bar_id"))]
    bars = checkpoint(
        top_per_key(
            _filter_and_fill_bars(rows),
            group_keys,
            [desc("date"), desc("bar_id")],
            LOOKBACK,
        )
    )
    return _build_price_rows(
        _prune_unused_duplicates(bars), as_of, ["symbol"], ["bar_id"]
    ).filter(in_range)


def transform_stock_documents(
    rows: DataFrame,
    as_of: datetime,
    document: str,
    arrival: Sequence[str] = (),
    use_arrival_order: bool = False,
) -> DataFrame:
    """Transform bars like :func:`transform_stocks`, but per response or file identified by ``document``.

    ``arrival`` breaks ties within a date. With ``use_arrival_order``, indicator windows are ordered by
    ``arrival`` alone, ignoring dates. Each window partition is bounded by the size of its source document.
    """
    return _build_price_rows(
        _filter_and_fill_bars(rows),
        as_of,
        [document, "symbol"],
        arrival,
        use_arrival_order,
    )


def _fill_missing_values(rows: DataFrame) -> DataFrame:
    prices = {
        name: finite(name) for name in ("open", "high", "low") if name in rows.columns
    }
    return rows.withColumns({**prices, "volume": coalesce("volume", lit(0))})


def _filter_and_fill_bars(rows: DataFrame) -> DataFrame:
    return _fill_missing_values(rows.filter(has_bar_key() & is_finite("close")))


def _build_price_rows(
    rows: DataFrame,
    as_of: datetime,
    keys: Sequence[str],
    arrival: Sequence[str],
    use_arrival_order: bool = False,
) -> DataFrame:
    window = Window.partitionBy(*keys)
    by_date = window.orderBy("date", *arrival)
    bars = with_indicators(
        rows, window.orderBy(*arrival) if use_arrival_order else by_date
    ).filter(has_valid_values())
    # Detecting duplicates with lag reuses the existing row order and avoids a second sort.
    flagged_df = bars.withColumn(
        "_repeat", lag("date").over(by_date).eqNullSafe(col("date"))
    )
    output_cols = {
        "volume": col("volume").try_cast("long"),
        "transformed_at": lit(as_of),
    }
    return with_intraday_change(
        flagged_df.filter(~col("_repeat")).drop("_repeat", *arrival)
    ).withColumns(output_cols)


def _prune_unused_duplicates(rows: DataFrame) -> DataFrame:
    """Return priced rows, dropping duplicates of skewed symbols that cannot affect the result.

    Each date outputs only its first valid row, whose windows look back ``LOOKBACK`` rows. A date therefore
    needs only the rows up to that one, plus its last rows, which fall in the windows of later dates. This
    bounds a symbol's row count by its number of dates, however often it was fetched, and changes no values.
    """
    # Detect skewed symbols before filtering, so that only the symbol column is scanned.
    num_tasks = tasks_per_key(rows, ["symbol"])
    rows = _filter_and_fill_bars(rows)
    if num_tasks is None:
        return rows
    skewed_df = rows.filter(num_tasks > 1)
    first_ids = checkpoint(
        skewed_df.filter(has_valid_values())
        .groupBy(*BAR_KEY)
        .agg(F.min("bar_id").alias("_yielded_id"))
    )
    joined_df = broadcast_or_salted_join(
        skewed_df, first_ids, BAR_KEY, "left", estimate_broadcast_size(first_ids)
    )
    flagged_df = joined_df.withColumn("_leads_up", col("bar_id") <= col("_yielded_id"))
    pruned_df = top_per_key(
        flagged_df, [*BAR_KEY, "_leads_up"], [desc("bar_id")], LOOKBACK + 1
    )
    return rows.filter(num_tasks == 1).unionByName(pruned_df.select(*rows.columns))
