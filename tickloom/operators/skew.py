"""Detect skewed join keys and handle them with salted or broadcast joins."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# A join side is broadcast only if its measured size is within this threshold.
BROADCAST_BYTES = 64 << 20
# Estimated per-row overhead of the broadcast hash table.
ROW_OVERHEAD_BYTES = 64
# A key with fewer rows than this is never worth salting.
MIN_TASK_ROWS = 10_000

_BUCKETS_PER_TASK = 8
# Salted keys hash to arbitrary partitions, so it takes many small salt groups to balance the load.
_SALTS_PER_TASK = 8
_UNHASHABLE = re.compile(r"\b(map<|variant\b)")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def tasks_per_key(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of shuffle tasks each row's key needs to avoid skew.

    Returns None if one task is enough for every key. Costs one pass over the key columns: keys
    are counted by hash bucket, so only a few counts per shuffle task are shuffled, regardless of
    key cardinality, and only the skewed buckets are collected. The few small keys that share a
    bucket with a hot key are also treated as skewed, which does not affect results.
    """
    num_partitions = get_shuffle_partitions(rows)
    bucket = pmod(xxhash64(*keys), lit(num_partitions * _BUCKETS_PER_TASK))
    bucket_sizes = rows.groupBy(bucket.alias("bucket")).count()
    bucket_sizes = bucket_sizes.agg(
        collect_list(struct("bucket", "count")).alias("sizes"),
        F.sum("count").alias("total"),
    )
    required_tasks = ceil(
        col("count") / greatest(col("total") / num_partitions, lit(MIN_TASK_ROWS))
    )
    skewed_buckets = (
        bucket_sizes.select("total", inline("sizes"))
        .filter(required_tasks > 1)
        .select("bucket", required_tasks)
        .collect()
    )
    if not skewed_buckets:
        return None
    return coalesce(
        create_map(
            *(lit(value).cast("long") for pair in skewed_buckets for value in pair)
        )[bucket],
        lit(1),
    )


def deterministic_salt(rows: DataFrame) -> Column:
    """Return a salt that distributes rows evenly and, unlike a random salt, is stable across retries.

    The hash includes the input partition id, so even duplicate rows are distributed. Spark cannot hash
    maps or variants, so columns that contain them are cast to string first.
    """
    columns = {
        "`" + name.replace("`", "``") + "`": bool(_UNHASHABLE.search(dtype))
        for name, dtype in rows.dtypes
    }
    hash_inputs = (
        col(name).cast("string") if needs_cast else col(name)
        for name, needs_cast in columns.items()
    )
    return xxhash64(spark_partition_id(), *hash_inputs)


def salted_join(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` of any size with one row per key (inner, left, semi or anti).

    Hot keys are salted across as many tasks as they need, and only their lookup rows are
    replicated for each salt. ``facts`` is read twice, so checkpoint it if it is expensive to compute.
    """
    # Join key types must match for both sides to produce the same hash.
    lookup = lookup.withColumns(
        {key: col(key).cast(facts.schema[key].dataType) for key in join_keys}
    )
    required_tasks = tasks_per_key(facts, join_keys)
    if required_tasks is None:
        return facts.join(lookup, list(join_keys), how)
    num_salts = when(required_tasks > 1, required_tasks * _SALTS_PER_TASK).otherwise(1)
    salt = pmod(deterministic_salt(facts), num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        facts.withColumn("_salt", salt)
        .join(replicated_lookup, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def estimate_broadcast_size(lookup: DataFrame) -> int:
    """Scan a lookup with a few string and numeric columns to estimate its broadcast size in bytes."""
    string_sizes = (
        coalesce(octet_length(name), lit(0))
        for name, dtype in lookup.dtypes
        if dtype == "string"
    )
    return lookup.agg(F.sum(sum(string_sizes, lit(ROW_OVERHEAD_BYTES)))).first()[0] or 0


def broadcast_or_salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
    lookup_bytes: int,
) -> DataFrame:
    """Use a broadcast join if ``lookup_bytes`` is within the threshold, and :func:`salted_join` otherwise."""
    if lookup_bytes <= BROADCAST_BYTES:
        return facts.join(broadcast(lookup), list(join_keys), how)
    return salted_join(facts, lookup, join_keys, how)


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], wanted_row_count: int
) -> DataFrame:
    """Prefilter ``rows`` before a shuffle, keeping at least those whose keys occur in ``wanted``.

    Key hashes are broadcast if ``wanted_row_count`` is small enough; otherwise no rows are filtered out.
    Key types must match on both sides, and the comparison is null-safe.
    """
    if wanted_row_count * ROW_OVERHEAD_BYTES > BROADCAST_BYTES:
        return rows
    key_hashes = wanted.select(xxhash64(*keys).alias("_hash"))
    return rows.join(
        broadcast(key_hashes), xxhash64(*keys) == col("_hash"), "left_semi"
    )


def null_safe_anti_join(rows: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against ``exclusions`` on all of the latter's columns, treating nulls as equal."""
    join_key = struct(*exclusions.columns)
    lookup = exclusions.select(join_key.alias("_key"))
    unmatched_df = broadcast_or_salted_join(
        rows.withColumn("_key", join_key),
        lookup,
        ["_key"],
        "left_anti",
        estimate_broadcast_size(exclusions),
    )
    return unmatched_df.drop("_key")


def filter_by_allowlist(
    rows: DataFrame, column: str, allowlist: DataFrame
) -> DataFrame:
    """Return the rows whose string ``column`` matches a value in the single-column ``allowlist``."""
    allowlist = allowlist.toDF(column)
    if estimate_broadcast_size(allowlist) <= BROADCAST_BYTES:
        return rows.join(broadcast(allowlist), column, "left_semi").select(
            *rows.columns
        )
    return salted_join(rows, allowlist.distinct(), [column], "left_semi").select(
        *rows.columns
    )
