"""Running totals, ranks, as-of joins and exact medians over groups of any size.

A standard window sorts each key in a single task. Here that applies only to non-skewed keys. Rows
with skewed keys are range-partitioned into consecutive slices. Each slice is aggregated, then given
an extra prefix row holding the aggregate of all preceding slices. The same window then runs over
every slice in parallel.

Rows are sorted in ascending order, with nulls first and ties in arbitrary order. Inputs are read more
than once, so checkpoint them if they are expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from tickloom.operators.skew import (
    salted_join,
    deterministic_salt,
    get_shuffle_partitions,
    tasks_per_key,
)
from tickloom.session import checkpoint

Aggregate = Callable[[str], Column]


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``totals`` with its cumulative sum per key, including the current row."""
    return _compute_running_aggregate(
        df.withColumns(dict(totals)), keys, order_by, list(totals), F.sum, F.sum
    )


def rank_within(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each key."""
    return running_totals(df, keys, order_by, {output_col: lit(1)})


def carry_forward(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in ``columns`` with the last non-null value for the same key."""

    def get_last_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), struct(*order_by)))

    return _compute_running_aggregate(
        df,
        keys,
        order_by,
        columns,
        lambda name: last(name, ignorenulls=True),
        get_last_non_null,
    )


def asof_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    on: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Enrich each event with the latest non-null value of each value column in ``states``.

    A state applies to events with the same key and an equal or later ``on``. Ties on ``on`` are resolved
    by the highest ``tie_breakers``. Null keys and null ``on`` values never match. Both sides are unioned
    into one timeline and forward-filled, so no event-state pairs are materialised.
    """
    value_cols = [
        name for name in states.columns if name not in (*keys, on, *tie_breakers)
    ]
    timeline = (
        states.dropna(subset=[*keys, on])
        .withColumn("_is_event", lit(False))
        .unionByName(
            events.withColumn("_is_event", lit(True)), allowMissingColumns=True
        )
    )
    filled = carry_forward(timeline, keys, [on, "_is_event", *tie_breakers], value_cols)
    return filled.filter("_is_event").select(*events.columns, *value_cols)


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``column`` per non-null key, without collecting a key's values in one task."""
    value_counts = checkpoint(
        df.dropna(subset=[column]).groupBy(*keys, column).agg(count("*").alias("_n"))
    )
    with_totals = salted_join(
        value_counts,
        value_counts.groupBy(*keys).agg(F.sum("_n").alias("_size")),
        keys,
        "inner",
    )
    cumulative_counts = running_totals(
        with_totals, keys, [column], {"_through": col("_n")}
    )
    is_middle_value = col("_size").between(
        2 * (col("_through") - col("_n")), 2 * col("_through")
    )
    return (
        cumulative_counts.filter(is_middle_value)
        .groupBy(*keys)
        .agg(avg(column).alias(output_col))
    )


def _compute_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    running_agg: Aggregate,
    slice_agg: Aggregate,
) -> DataFrame:
    """Replace ``columns`` with their cumulative ``running_agg``. ``slice_agg`` is its equivalent for unsorted rows."""

    def apply_window(
        input_df: DataFrame,
        partition_by: Sequence[str],
        sort_by: Sequence[str],
        frame_end: int,
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_by)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return input_df.withColumns(
            {name: running_agg(name).over(window) for name in columns}
        )

    num_tasks = tasks_per_key(df, keys)
    if num_tasks is None:
        return apply_window(df, keys, order_by, frame_end=0)

    skewed_df = (
        df.filter(num_tasks > 1)
        .withColumn("_tie", deterministic_salt(df))
        .repartitionByRange(*keys, *order_by, "_tie")
    )
    # Range boundaries are sampled, so checkpoint the slice assignments before anything depends on them.
    skewed_df = checkpoint(
        skewed_df.drop("_tie").withColumn("_slice", spark_partition_id())
    )
    slice_aggregates = skewed_df.groupBy(*keys, "_slice").agg(
        *(slice_agg(name).alias(name) for name in columns)
    )
    prefix_rows = apply_window(
        slice_aggregates, keys, ["_slice"], frame_end=-1
    ).withColumn("_is_row", lit(False))
    sliced_df = (
        df.filter(num_tasks == 1)
        .unionByName(skewed_df, allowMissingColumns=True)
        .withColumn("_is_row", lit(True))
        .unionByName(prefix_rows, allowMissingColumns=True)
    )
    # Assign slices to partitions round-robin; hashing would give some partitions several slices and others none.
    sliced_df = sliced_df.withColumn("_slice", coalesce("_slice", F.hash(*keys)))
    repartitioned_df = sliced_df.repartitionById(get_shuffle_partitions(df), "_slice")
    result_df = apply_window(
        repartitioned_df, ["_slice", *keys], ["_is_row", *order_by], frame_end=0
    )
    return result_df.filter("_is_row").select(*df.columns)
