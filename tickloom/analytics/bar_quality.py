"""Data quality checks for the bar archive: rejected rows, missing trading days and restated closes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    get,
    inline,
    lag,
    max_by,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)

from tickloom.functions.numbers import finite, percent_change
from tickloom.operators.indicators import daily_window
from tickloom.operators.picking import top_per_key
from tickloom.operators.skew import prefilter_by_keys, salted_join
from tickloom.session import checkpoint, checkpoint_and_count
from tickloom.transforms.stocks import (
    BAR_KEY,
    clean_bars,
    has_bar_key,
    filter_valid_bars,
)

REJECT_REASONS = ("missing_key", "missing_close", "bad_close", "bad_volume")


def audit_cleaning(raw_bars: DataFrame) -> DataFrame:
    """Count retained and rejected rows per symbol, attributing each rejection to the first failed rule."""
    reject_reason = (
        when(~has_bar_key(), "missing_key")
        .when(finite("close").isNull(), "missing_close")
        .when(col("close") <= 0, "bad_close")
        .when(col("volume") < 0, "bad_volume")
    )
    is_valid = col("defect").isNull()
    daily_counts = (
        raw_bars.withColumn("defect", reject_reason)
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("rows_in"),
            *(count_if(col("defect") == name).alias(name) for name in REJECT_REASONS),
            count_if(is_valid).alias("sound"),
            min_by(col("volume").isNull(), when(is_valid, col("bar_id"))).alias(
                "volume_filled"
            ),
        )
    )
    retained_count = count_if(col("sound") > 0)
    return daily_counts.groupBy("symbol").agg(
        *(F.sum(name).alias(name) for name in ("rows_in", *REJECT_REASONS)),
        (F.sum("sound") - retained_count).alias("duplicate"),
        retained_count.alias("kept"),
        count_if("volume_filled").alias("volume_filled"),
        (retained_count / F.sum("rows_in")).alias("kept_share"),
    )


def missing_days(raw_bars: DataFrame) -> DataFrame:
    """Find trading-day gaps in each stock's cleaned bars. A trading day is a date on which any stock has a valid bar."""
    days = col("days")

    def build_calendar_entry(day, index):
        adjacent_days = get(days, index - 1).alias("day_before"), get(
            days, index + 1
        ).alias("day_after")
        return struct(day.alias("date"), index.alias("day_number"), *adjacent_days)

    # Partial aggregation deduplicates dates per task, so each set and the result hold at most one entry per day.
    calendar = filter_valid_bars(raw_bars).agg(
        sort_array(collect_set("date")).alias("days")
    )
    calendar = calendar.select(inline(transform(days, build_calendar_entry)))
    gap_length = col("day_number") - lag("day_number").over(daily_window()) - 1
    gaps = (
        clean_bars(raw_bars)
        .join(broadcast(calendar), "date")
        .select(
            "symbol",
            lag("day_after").over(daily_window()).alias("gap_start"),
            col("day_before").alias("gap_end"),
            gap_length.cast("long").alias("missing_days"),
        )
    )
    return gaps.filter(col("missing_days") > 0)


def find_restatements(raw_bars: DataFrame) -> DataFrame:
    """Return bars whose valid versions have different closes, with the size and time of the change.

    The number of versions per bar is unbounded, so this avoids sorting them all. The last change is
    the version immediately after the most recent one whose close differs from the latest close.
    """
    versions = filter_valid_bars(raw_bars).select(
        *BAR_KEY, "close", struct("extraction_timestamp", "bar_id").alias("version")
    )
    # Restatements are rare, so find their keys first with an aggregation that needs no sort.
    restatement_flags = versions.groupBy(*BAR_KEY).agg(
        (F.min("close") < F.max("close")).alias("disagree")
    )
    restated_keys, key_count = checkpoint_and_count(
        restatement_flags.filter("disagree")
    )
    versions = checkpoint(
        prefilter_by_keys(versions, restated_keys, BAR_KEY, key_count)
    )
    closes = versions.groupBy(*BAR_KEY, "close").agg(
        count("*").alias("versions"),
        F.min("version").alias("first"),
        F.max("version").alias("last"),
    )
    restatements = closes.groupBy(*BAR_KEY).agg(
        F.sum("versions").alias("versions"),
        count("*").alias("distinct_closes"),
        min_by("close", "first").alias("first_close"),
        max_by("close", "last").alias("latest_close"),
    )
    previous_closes = top_per_key(
        closes, BAR_KEY, [desc("last")], 2, place="place"
    ).filter(col("place") == 2)
    last_changes = (
        salted_join(
            versions.drop("close"),
            previous_closes.select(*BAR_KEY, "last"),
            BAR_KEY,
            "inner",
        )
        .filter(col("version") > col("last"))
        .groupBy(*BAR_KEY)
        .agg(F.min("version.extraction_timestamp").alias("last_changed_at"))
    )
    return (
        restatements.filter(col("distinct_closes") > 1)
        .withColumn("change_pct", percent_change("first_close", "latest_close"))
        .join(last_changes, list(BAR_KEY))
    )
