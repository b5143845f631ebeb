"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Pieces are hash-partitioned into shards of bounded size, and each shard is packed by best-fit decreasing
(Ding et al., "Fewer truncations improve language modeling", 2024) under two conflict constraints: a sequence
holds at most one piece per duplicate cluster, and a limited number of pieces per source.
Highly constrained pieces are packed first, so that the others can fill the remaining space.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tickloom.llm.lineage import settle, materialize_with_metrics
from tickloom.operators.picking import top_per_key
from tickloom.operators.skew import salted_join

# Best-fit wastes about one bin per shard, which is less than 0.1% at this shard size.
SHARD_PIECES = 8192
# A source with more than this share of a shard's pieces often hits the per-source limit.
_DOMINANT_SHARE = 0.2

_METADATA_TYPES = {"doc_id": "bigint", "source": "string", "cluster": "bigint"}
_DOCUMENT_COLUMNS = [*_METADATA_TYPES, "tokens"]
_PACKED_SCHEMA = """bin_id bigint, bin_offset bigint, doc_id bigint, copy bigint, piece bigint, doc_offset bigint,
    n_tokens bigint, source string, cluster bigint"""


def pack_documents(
    documents: DataFrame, capacity: int = 2048, max_per_source: int | None = 4
) -> DataFrame:
    """Assign documents, given as ``doc_id``, ``n_tokens``, ``source`` and a numeric duplicate ``cluster``, to bins.

    A document longer than ``capacity`` is split into full pieces and a remainder. Returns one row per piece with
    ``bin_id``, ``bin_offset``, ``doc_id``, ``piece`` index, ``doc_offset``, ``n_tokens``, ``source`` and
    ``cluster``. The result is independent of input partitioning; ties are broken by the smaller id.

    Duplicate rows are all packed and distinguished by ``copy``. A null source or cluster never conflicts,
    and null ids sort last in ties. A document with no tokens (null, 0 or negative) gets one row with
    a null bin. Other columns are ignored.
    """
    if capacity < 1 or (max_per_source is not None and max_per_source < 1):
        raise ValueError(
            "A bin must have room for a token and for a piece of any source."
        )
    token_count = greatest(col("n_tokens").cast("bigint"), lit(0)).alias("tokens")
    typed = documents.select(*_cast_metadata_columns(), token_count)
    n_pieces = greatest(ceil(col("tokens") / capacity), lit(1))
    doc_counts, metrics = materialize_with_metrics(
        typed.groupBy(*_DOCUMENT_COLUMNS).count(), pieces=F.sum(col("count") * n_pieces)
    )

    # Explode heavily duplicated rows in batches spread across tasks, to avoid skew.
    last_copy = col("count") - 1
    batches = doc_counts.withColumn(
        "first", explode(sequence(lit(0), last_copy, lit(SHARD_PIECES)))
    )
    batches = batches.filter("first = 0").union(
        batches.filter("first > 0").repartition(*_DOCUMENT_COLUMNS, "first")
    )
    copy_indices = sequence("first", least(col("first") + SHARD_PIECES - 1, last_copy))
    copies = batches.withColumn("copy", explode(copy_indices))
    pieces = copies.withColumn("piece", explode(sequence(lit(0), n_pieces - 1)))
    offset = col("piece") * capacity
    pieces = pieces.select(
        pmod(
            xxhash64(*_DOCUMENT_COLUMNS, "copy", "piece"),
            lit(metrics["pieces"] // SHARD_PIECES + 1),
        ).alias("shard"),
        "doc_id",
        "copy",
        "piece",
        offset.alias("doc_offset"),
        least(col("tokens") - offset, lit(capacity)).alias("n_tokens"),
        "source",
        "cluster",
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = _sort_for_packing(shard)
        sizes = shard["n_tokens"].to_numpy()
        non_empty = shard[: np.count_nonzero(sizes)].to_pydict()
        assignments = pack_best_fit(
            non_empty["n_tokens"],
            non_empty["source"],
            non_empty["cluster"],
            capacity,
            max_per_source,
        )
        bins, offsets = np.array(
            [*assignments, *[(0, 0)] * np.count_nonzero(sizes == 0)]
        ).T
        bin_columns = {
            "bin_id": (shard["shard"][0].as_py() << 32) + bins,
            "bin_offset": offsets,
        }
        columns = {
            name: pa.array(values, mask=sizes == 0)
            for name, values in bin_columns.items()
        }
        return pa.table(
            columns
            | {name: shard[name] for name in shard.column_names if name != "shard"}
        )

    return pieces.groupBy("shard").applyInArrow(pack_shard, _PACKED_SCHEMA)


def pack_tokens(
    documents: DataFrame, capacity: int = 2048, max_per_source: int | None = 4
) -> DataFrame:
    """Build packed training sequences from documents that have a ``tokens`` array instead of ``n_tokens``.

    Returns one row per bin of :func:`pack_documents`: ``bin_id``, its unpadded ``tokens``, and the ``doc_ids``
    and ``starts`` of its pieces, which mark the attention boundaries. Bins are assigned from lengths alone, and
    tokens are shuffled piece by piece. ``documents`` is read twice, so pass a table or a checkpoint.

    Null or empty arrays are skipped. Rows with the same id, source and cluster (null-safe equality) count as
    copies: each is packed, and their pieces get the same tokens wherever piece index and length match.
    """
    documents = documents.select(
        *_cast_metadata_columns(), "tokens", array_size("tokens").alias("n_tokens")
    ).filter("n_tokens > 0")
    join_key = struct(
        *_METADATA_TYPES, col("piece").cast("bigint"), col("n_tokens").cast("bigint")
    ).alias("key")
    assignments = settle(
        pack_documents(documents, capacity, max_per_source).select(
            join_key, "bin_id", "bin_offset"
        )
    )

    starts = sequence(lit(1), "n_tokens", lit(capacity))
    slices = posexplode(
        transform(starts, lambda start: F.slice("tokens", start, capacity))
    ).alias("piece", "tokens")
    pieces = (
        documents.select(*_METADATA_TYPES, slices)
        .withColumn("n_tokens", array_size("tokens"))
        .select(join_key, "tokens")
    )
    assigned_pieces = salted_join(
        assignments, top_per_key(pieces, ["key"], ["tokens"]), ["key"], "inner"
    )

    sorted_pieces = sort_array(
        collect_list(struct("bin_offset", "key.doc_id", "tokens"))
    ).alias("held")
    bins = assigned_pieces.groupBy("bin_id").agg(sorted_pieces)
    output_exprs = (
        "flatten(held.tokens) AS tokens",
        "held.doc_id AS doc_ids",
        "held.bin_offset AS starts",
    )
    return bins.selectExpr("bin_id", *output_exprs)


def _cast_metadata_columns() -> list[Column]:
    return [col(name).cast(data_type) for name, data_type in _METADATA_TYPES.items()]


def _sort_for_packing(shard: pa.Table) -> pa.Table:
    """Sort duplicates and dominant sources first, then other pieces, each by descending size. Empty rows go last."""

    def occurs_more_than(threshold: float, column: str) -> pa.ChunkedArray:
        values, counts = pc.value_counts(shard[column].drop_null()).flatten()
        return pc.is_in(shard[column], values.filter(pc.greater(counts, threshold)))

    is_constrained = pc.or_(
        occurs_more_than(1, "cluster"),
        occurs_more_than(_DOMINANT_SHARE * len(shard), "source"),
    )
    has_priority = pc.and_(is_constrained, pc.greater(shard["n_tokens"], 0))
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "copy", "piece", "source", "cluster")
    ]
    sort_keys = [("urgent", "descending"), ("n_tokens", "descending"), *tie_breakers]
    return shard.take(
        pc.sort_indices(shard.append_column("urgent", has_priority), sort_keys)
    )


@dataclass(slots=True)
class _Bin:
    number: int
    room: int
    # Bitmasks of the sources that have reached their limit in this bin, and of the clusters it contains.
    full_sources: int = 0
    clusters: int = 0
    pieces_by_source: Counter = field(default_factory=Counter)


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
    max_per_source: int | None,
) -> Iterator[tuple[int, int]]:
    """Assign each piece, in order, to the tightest-fitting compatible bin, and yield its bin number and offset.

    Open bins are kept sorted by remaining capacity. A binary search finds the first bin with enough space, then
    a linear scan continues until it reaches a bin whose bitmasks show no conflict.
    """
    open_bins: list[_Bin] = []
    n_bins = 0
    source_bits = _assign_bitmasks(sources, max_per_source or len(sources))
    for size, source_bit, cluster_bit in zip(
        sizes, source_bits, _assign_bitmasks(clusters, 1), strict=True
    ):
        for index in range(
            bisect_left(open_bins, size, key=attrgetter("room")), len(open_bins)
        ):
            target_bin = open_bins[index]
            if not (
                target_bin.full_sources & source_bit
                or target_bin.clusters & cluster_bit
            ):
                del open_bins[index]
                break
        else:
            target_bin = _Bin(n_bins, capacity)
            n_bins += 1
        yield target_bin.number, capacity - target_bin.room
        target_bin.room -= size
        target_bin.clusters |= cluster_bit
        target_bin.pieces_by_source[source_bit] += 1
        if target_bin.pieces_by_source[source_bit] == max_per_source:
            target_bin.full_sources |= source_bit
        if target_bin.room:
            insort(open_bins, target_bin, key=attrgetter("room", "number"))


def _assign_bitmasks(values: Sequence[Hashable], limit: int) -> Iterable[int]:
    """Return a single-bit mask for each value, or 0 for nulls and values too rare to ever exceed ``limit``."""
    frequent_values = [
        value
        for value, count in Counter(values).items()
        if count > limit and value is not None
    ]
    bits = {value: 1 << position for position, value in enumerate(frequent_values)}
    return (bits.get(value, 0) for value in values)
