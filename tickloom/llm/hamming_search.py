"""Exact nearest neighbour search over binary codes using multi-index hashing.

Each code is split into ``m`` 16-bit segments, each with its own hash table. A search probes the tables
in turn at radius 0, then at radius 1, and so on. A code that is not found in the first ``s + 1`` probes
differs from the query in more than ``s`` bits, so a query terminates once its k-th best verified distance is
``s`` or less (Norouzi, Punjani and Fleet, "Fast exact search in Hamming space with multi-index hashing", 2014).

Codes are hash-partitioned into shards and queries into blocks, both of bounded size. Each task indexes one
shard and searches it for one block, and the per-shard results are merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    explode,
    get,
    length,
    lit,
    lpad,
    nanvl,
    pmod,
    row_number,
    sequence,
    shiftright,
    transform,
    unhex,
    when,
)

from tickloom.llm.arrays import lengths_to_offsets, ranges, runs, slice_by_weight
from tickloom.llm.lineage import settle

SHARD_CODES = 1 << 18
BLOCK_QUERIES = 1 << 15
# Smaller query blocks do not justify the cost of building an index.
_MIN_BLOCK_QUERIES = 256
# Number of hash table lookups or candidates that a task holds in memory at once.
_LOOKUP_BATCH_SIZE = 1 << 18
_SEGMENT_BITS = 16


def binary_quantise(vector: Column | str) -> Column:
    """Quantise a vector to one bit per element: 1 if positive, otherwise 0 (including null and NaN)."""
    vector = col(vector) if isinstance(vector, str) else vector

    def encode_byte(index: Column) -> Column:
        values = (nanvl(get(vector, 8 * index + bit), lit(0.0)) for bit in range(8))
        bits = (
            when(value > 0, 128 >> bit).otherwise(0) for bit, value in enumerate(values)
        )
        return lpad(F.hex(sum(bits)), 2, "0")

    byte_indices = sequence(lit(0), shiftright(array_size(vector) - 1, 3))
    return when(
        array_size(vector) > 0,
        unhex(array_join(transform(byte_indices, encode_byte), "")),
    )


def find_nearest_neighbors(
    queries: DataFrame, items: DataFrame, k: int = 10
) -> DataFrame:
    """Return each query's ``k`` nearest items as ``query_id``, ``rank``, ``neighbor_id`` and Hamming ``distance``.

    Both inputs need an ``id`` and a binary ``code``; other columns are ignored. Ranks start at 1, with ties broken
    by smallest id. A query that is also an item matches itself. Only codes of equal length are compared, so a query
    may return fewer than ``k`` rows. Rows with a null id or a null or empty code are dropped. Each input is
    deduplicated by id, keeping the smallest code.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    # Among items with identical codes, only the k smallest ids can appear in any result.
    rank_within_code = row_number().over(Window.partitionBy("code").orderBy("id"))
    items = settle(
        _clean_codes(items)
        .withColumn("n", rank_within_code)
        .filter(col("n") <= k)
        .drop("n")
    )
    queries = settle(_clean_codes(queries))
    n_queries = queries.count()
    n_shards = items.count() // SHARD_CODES + 1
    cores_per_shard = queries.sparkSession.sparkContext.defaultParallelism // n_shards
    n_blocks = max(
        n_queries // BLOCK_QUERIES + 1,
        min(cores_per_shard, n_queries // _MIN_BLOCK_QUERIES),
    )

    def tile(
        rows: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        bucketed = rows.withColumns(
            {
                partition_col: pmod(F.hash("id"), lit(n_partitions)),
                "width": length("code"),
            }
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return replicated.groupBy("width", "shard", "block")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("id"), k)

    tiles = tile(queries, "block", n_blocks, "shard", n_shards).cogroup(
        tile(items, "shard", n_shards, "block", n_blocks)
    )
    candidates = tiles.applyInArrow(
        search, "query_id bigint, neighbor_id bigint, distance bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "neighbor_id", "distance"
    ).filter(col("rank") <= k)


class MultiIndex:
    """An index over a byte matrix of binary codes, with one hash table per 16-bit segment."""

    def __init__(self, codes: np.ndarray) -> None:
        self._words = _pad_and_view(codes, np.uint64)
        self._tables = [
            (
                lengths_to_offsets(np.bincount(segment, minlength=1 << _SEGMENT_BITS)),
                np.argsort(segment, kind="stable"),
            )
            for segment in _pad_and_view(codes, np.uint16).T
        ]
        masks = np.arange(1 << _SEGMENT_BITS)
        self._rings = [
            masks[np.bitwise_count(masks) == radius]
            for radius in range(_SEGMENT_BITS + 1)
        ]

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of each query's ``k`` nearest codes, or of all if there are fewer."""
        words = _pad_and_view(queries, np.uint64)
        segments = _pad_and_view(queries, np.uint16)
        n_codes = len(self._words)
        n_tables = len(self._tables)
        # Encode each hit as distance * n_codes + row, so that hits sort by distance and then by row.
        top_k = np.full((len(queries), min(k, n_codes)), np.iinfo(np.int64).max)
        active, probe = np.arange(len(queries)), 0
        while len(active):
            radius, table = divmod(probe, n_tables)
            for query_idx, row in self._candidates(
                table, active, segments[active, table], self._rings[radius]
            ):
                hits = (
                    np.bitwise_count(words[query_idx] ^ self._words[row]).sum(
                        axis=1, dtype=np.int64
                    )
                    * n_codes
                    + row
                )
                is_better = hits < top_k[:, -1][query_idx]
                _merge_top_k(top_k, query_idx[is_better], hits[is_better])
            active = active[top_k[active, -1] // n_codes > probe]
            probe += 1
        return np.divmod(top_k, n_codes)

    def _candidates(
        self, table: int, query_idx: np.ndarray, segments: np.ndarray, masks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of query and row indices whose segments differ by one of the XOR ``masks``."""
        offsets, rows = self._tables[table]
        for batch in slice_by_weight(
            np.full(len(query_idx), len(masks)), _LOOKUP_BATCH_SIZE
        ):
            buckets = (segments[batch, None] ^ masks).ravel()
            starts = offsets[buckets]
            bucket_queries = np.repeat(query_idx[batch], len(masks))
            lengths = offsets[1:][buckets] - starts
            for chunk in slice_by_weight(lengths, _LOOKUP_BATCH_SIZE):
                yield np.repeat(bucket_queries[chunk], lengths[chunk]), rows[
                    ranges(starts[chunk], lengths[chunk])
                ]


def _clean_codes(rows: DataFrame) -> DataFrame:
    valid_rows = rows.select(col("id").cast("bigint"), "code").filter(
        "id IS NOT NULL AND length(code) > 0"
    )
    return valid_rows.groupBy("id").agg(F.min("code").alias("code"))


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    distances = rows = np.zeros((len(block), 0), np.int64)
    if len(block) and len(shard):
        distances, rows = MultiIndex(_to_byte_matrix(shard["code"])).nearest(
            _to_byte_matrix(block["code"]), k
        )
    query_ids = np.repeat(block["id"].to_numpy(), rows.shape[1])
    neighbor_ids = shard["id"].to_numpy()[rows.ravel()]
    return pa.table(
        {
            "query_id": query_ids,
            "neighbor_id": neighbor_ids,
            "distance": distances.ravel(),
        }
    )


def _to_byte_matrix(codes: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)


def _pad_and_view(codes: np.ndarray, kind: type) -> np.ndarray:
    """Zero-pad each row of bytes and view it as the wider integer dtype ``kind``."""
    width = np.dtype(kind).itemsize
    return np.pad(
        codes, [(0, 0), (0, math.ceil(codes.shape[1] / width) * width - codes.shape[1])]
    ).view(kind)


def _merge_top_k(top_k: np.ndarray, query_idx: np.ndarray, hits: np.ndarray) -> None:
    """Merge hits into each query's sorted row of ``top_k`` in place, deduplicating across hash tables."""
    updated_queries = np.unique(query_idx)
    query_idx = np.concatenate([query_idx, np.repeat(updated_queries, top_k.shape[1])])
    hits = np.concatenate([hits, top_k[updated_queries].ravel()])
    order = np.lexsort((hits, query_idx))
    order = order[
        (np.diff(query_idx[order], prepend=-1) != 0)
        | (np.diff(hits[order], prepend=0) != 0)
    ]
    ranks = ranges(0, runs(query_idx[order])[1])
    in_top_k = ranks < top_k.shape[1]
    top_k[query_idx[order[in_top_k]], ranks[in_top_k]] = hits[order[in_top_k]]
