"""Top-N operators, per key or across a whole table.

Each operator filters rows map-side, so a key with billions of rows shuffles only a few rows
per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from tickloom.functions import ColumnOrName


def first_per_key(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return the row with the lowest ``row_id`` per key; rows that share an id must be exact duplicates.

    With numeric columns this is a hash aggregate that needs no sort, and unused columns are
    still pruned from the scan.
    """
    agg_exprs = [
        min_by(name, row_id).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def top_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, with row numbers in column ``place`` if given.

    Spark applies the per-key limit before the shuffle for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    rank_col = place or "_place"
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_df = ranked_df.filter(col(rank_col) <= limit)
    return top_df if place else top_df.drop(rank_col)


def top_overall(df: DataFrame, sort_cols: Sequence[str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``sort_cols`` descending, numbered from 1 in column ``place``."""
    other_cols = [name for name in df.columns if name not in sort_cols]
    top_df = df.orderBy(*map(desc, sort_cols)).limit(limit)
    sorted_rows = sort_array(collect_list(struct(*sort_cols, *other_cols)), asc=False)
    ranked_df = top_df.agg(sorted_rows.alias("rows")).select(
        posexplode("rows").alias("index", "row")
    )
    return ranked_df.select((col("index") + 1).alias("place"), "row.*").select(
        "place", *df.columns
    )
