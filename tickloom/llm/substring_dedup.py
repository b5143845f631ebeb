"""Detect exact and near-duplicate passages across documents and remove all but the first occurrence.

Hash the shingles of a text and build the Cartesian tree of the hashes: its root is the minimum hash, and the
subtrees are the trees of the text to its left and right. All passages that lie in a node's subtree and include
the node have the node as their min-hash, so one *compact window* represents them all, and a text of n words has
only about 2n / t windows for passages of t words (Peng, Wang and Deng, "Near-duplicate sequence search at scale
for large language model memorization evaluation", SIGMOD 2023).

1. Group the windows of several hash functions by min-hash. Match each window only with the first in its group,
   so a passage shared by a million documents produces a million matches rather than all pairs.
2. Use an interval join to find passages whose windows match the same source location under enough hash functions.
3. Verify these candidates by the Jaccard similarity of their shingle sets.
4. The first window of a group may share only one shingle with the rest, so also group the passages in colliding
   windows by content, unless they are already known to be exact duplicates. No exact duplicate is missed.
5. The first window may also belong to an excerpt or a loose variant, which masks the true source. Count the shingles
   in colliding windows to find *segments* (``stretches``) whose remaining words may still be duplicates. Each segment
   probes an index with enough of its rarest shingles that any source must contain some, and is compared with all
   earlier segments that match enough probes, in tiles of bounded size. A large group of near misses takes quadratic
   time, so the tiles are shuffled in waves, with only one wave on disk at a time.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tickloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    runs,
    slice_by_weight,
)
from tickloom.llm.collisions import ENTRIES_AT_ONCE, find_collisions
from tickloom.llm.lineage import ScratchStorage, settle_sized
from tickloom.llm.texts import (
    Columns,
    TextBuffer,
    WordSpans,
    arrow_schema,
    map_batches,
    rolling_hashes,
)
from tickloom.operators.skew import (
    ROW_OVERHEAD_BYTES,
    salted_join,
    get_shuffle_partitions,
    broadcast_or_salted_join,
)

# Size of the word hashes stored for verification.
_WORD_HASH_BYTES = 4
# Low estimate of the size of a word plus its separator in typical text, used to estimate the window count.
_TEXT_BYTES_PER_WORD = 4
# The multiplier permutes positions, and its modular inverse restores them.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
# Fractional shingle scores are summed as fixed-point integers at this scale.
_FIXED_POINT_SCALE = 1 << 20
_INFINITY = 1 << 60
# Approximate words per tile on each side (sources and copies), and the minimum weight of a segment in words.
BLOCK_WORDS = 1 << 17
_MIN_WEIGHT = 256
# The tiles on disk at any time hold the larger of WAVE_FACTOR times the total segment words and WAVE_WORDS.
WAVE_FACTOR = 2
WAVE_WORDS = 1 << 24
# Shingles compared per batch, sized so that the arrays fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 1 << 16
# Limit on the frequent shingles sent to every task, which probes them last. This saves work without affecting recall.
_MAX_FREQUENT_SHINGLES = 1 << 18
_RARE_DOC_FREQUENCY = 8
_RANGE_KINDS = "candidate", "suspect", "region"


@dataclass(frozen=True)
class PassageSearchConfig:
    """Duplicate passage criteria. A near duplicate must match under ``min_matches`` of ``hashes`` hash functions."""

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 6
    min_matches: int = 3

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_matches <= self.hashes
        ):
            raise ValueError(
                "A passage must hold a shingle, and min_matches must be from 1 to the number of hashes."
            )

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1


def remove_repeated_passages(
    documents: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove from each ``text`` the passages that also occur in a document with a smaller ``doc_id``.

    A passage has at least ``min_words`` words and is compared with ASCII letters lowercased. Two passages are
    duplicates if both begin and end with shared shingles and their Jaccard similarity meets the threshold. Exact
    duplicates are always found, and near duplicates with high probability. Duplicates within a document are kept.

    Each output row has ``doc_id``, ``n_words``, ``n_repeated_words`` (words in duplicate passages, including first
    occurrences), ``n_removed_words``, the remaining ``text``, and ``removed``: the ``start`` and exclusive ``end``
    word offsets, ``source_id`` and ``similarity`` of each removed passage. Removed passages may overlap.

    Null texts stay null. Rows with a null id keep their text. Rows with the same id are not compared with each
    other, so duplicate rows get identical results. Other columns are ignored.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), "text", xxhash64("text").alias("version")
    )
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    with ScratchStorage(documents.sparkSession) as scratch:
        search_ranges = scratch.settle(
            _find_search_ranges(
                scratch.settle(_find_colliding_windows(texts_with_id, config)), config
            )
        )
        scratch.keep_only(search_ranges)
        candidates, suspects, regions = (
            search_ranges.filter(col("kind") == kind).drop("kind")
            for kind in _RANGE_KINDS
        )
        words = scratch.settle(
            _hash_document_words(texts_with_id, candidates, regions, scratch)
        )
        near_matches = scratch.settle(_verify_candidates(candidates, words, config))
        exact_matches = _find_exact_duplicates(
            suspects, near_matches, words, config, scratch
        )
        passages = scratch.settle(
            near_matches.unionByName(exact_matches, allowMissingColumns=True)
        )
        scratch.keep_only(search_ranges, words, passages)
        annotated_docs = scratch.settle(_annotate_documents(words, regions, passages))
        scratch.keep_only(passages, annotated_docs)
        stretches = scratch.settle(
            _find_candidate_segments(
                *_compute_shingle_occurrences(annotated_docs, config, scratch), config
            )
        )
        scratch.keep_only(passages, stretches)
        tile_assignments = scratch.settle(_assign_tiles(stretches, config, scratch))
        scratch.keep_only(passages, stretches, tile_assignments)
        passages = passages.drop("verbatim").unionByName(
            scratch.settle(
                _find_remaining_passages(stretches, tile_assignments, config, scratch)
            )
        )
        spans, size_bytes = settle_sized(
            _collect_spans(passages), 48 * (size("removed") + size("kept"))
        )

    schema = """doc_id bigint, n_words bigint, n_repeated_words bigint, n_removed_words bigint, text string,
        removed array<struct<start: int, end: int, source_id: bigint, similarity: double>>"""
    return map_batches(
        broadcast_or_salted_join(
            texts, spans, ["doc_id", "version"], "left", size_bytes
        ),
        _remove_spans,
        schema,
    )


def cartesian_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return the nodes spanning at least ``width`` positions in the Cartesian trees of ranges of 32-bit hashes.

    The result has four rows: each node's range index, its position, and the start and exclusive end of its subtree.
    All trees are built together, level by level. Ties between equal hashes are broken by permuted offset within
    the range, which keeps a tree shallow even if the text is a single repeated word.
    """
    tiebreaker = np.arange(len(hashes), dtype=np.uint32)
    tiebreaker -= np.repeat(
        starts.astype(np.uint32), np.diff(starts, append=len(hashes))
    )
    tiebreaker *= np.uint32(_HASH_MULTIPLIER)
    ranks = hashes.astype(np.uint64, copy=False) << 32
    ranks |= tiebreaker
    tree_ids = np.arange(len(starts))
    bounds = np.column_stack([starts, ends])
    levels = [np.zeros((4, 0), np.int64)]
    while (is_wide_enough := bounds[:, 1] - bounds[:, 0] >= width).any():
        tree_ids = tree_ids[is_wide_enough]
        bounds = bounds[is_wide_enough]
        min_ranks = np.minimum.reduceat(ranks[: bounds[-1, 1]], bounds.ravel()[:-1])[
            ::2
        ]
        node = starts[tree_ids] + min_ranks.astype(np.uint32) * np.uint32(
            _HASH_MULTIPLIER_INVERSE
        )
        levels.append(np.stack([tree_ids, node, *bounds.T]))
        tree_ids = np.repeat(tree_ids, 2)
        bounds = np.column_stack([bounds[:, 0], node, node + 1, bounds[:, 1]]).reshape(
            -1, 2
        )
    return np.concatenate(levels, axis=1)


def _find_colliding_windows(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return compact windows with colliding min-hashes. Their shortest passages begin in [``start``, ``end``)."""
    width = config.min_shingles

    def compute_windows(batch: pa.RecordBatch) -> Columns:
        words = WordSpans(TextBuffer(batch["text"], fold_case=True))
        shingles = mix64(
            rolling_hashes(
                np.pad(words.hashes(), (0, config.shingle_words - 1)),
                config.shingle_words,
            )
        )
        starts = words.offsets[:-1]
        ends = words.offsets[1:] - config.shingle_words + 1
        multipliers = mix64(np.arange(config.hashes)) | np.uint64(1)
        trees = [
            cartesian_windows(shingles * multiplier >> 32, starts, ends, width)
            for multiplier in multipliers
        ]
        hash_idx = lengths_to_segment_ids([nodes.shape[1] for nodes in trees])
        row_idx, node, left, right = np.concatenate(trees, axis=1)
        return {
            "key": mix64(shingles[node] * multipliers[hash_idx]),
            "function": hash_idx,
            "doc_id": batch["doc_id"].to_numpy()[row_idx],
            "position": node - starts[row_idx],
            "start": np.maximum(left, node - width + 1) - starts[row_idx],
            "end": np.minimum(node, right - width) + 1 - starts[row_idx],
        }

    estimated_words = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) / _TEXT_BYTES_PER_WORD
    schema = (
        "key bigint, function smallint, doc_id bigint, position int, start int, end int"
    )
    return find_collisions(
        texts.select("doc_id", "text"),
        compute_windows,
        schema,
        2 * config.hashes * estimated_words / width,
    )


def _find_search_ranges(windows: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Compute three kinds of search range with a single shuffle of the windows by document.

    A ``candidate`` is a word range whose windows match the first windows of their groups at one source location.
    An exact duplicate can start in a ``suspect`` range, and any duplicate can start in a ``region``.
    """
    schema = "kind string, doc_id bigint, start int, end int, source_id bigint, source_start int, source_end int"
    output_schema = arrow_schema(schema)

    def compute_ranges(bucket: pa.Table) -> pa.Table:
        columns = {
            name: bucket[name].to_numpy().astype(np.int64)
            for name in bucket.column_names
        }
        # An exact duplicate collides under every hash function, so checking the overlap of the first few is enough.
        suspects, regions = (
            _find_overlap_regions(columns, num_hashes, config)
            for num_hashes in (config.min_matches, config.hashes)
        )
        tables = []
        for kind, range_columns in zip(
            _RANGE_KINDS, (_candidates(columns, config), suspects, regions), strict=True
        ):
            num_rows = len(range_columns["doc_id"])
            null_columns = dict.fromkeys(output_schema.names, pa.nulls(num_rows))
            tables.append(
                pa.table(
                    {
                        **null_columns,
                        **range_columns,
                        "kind": pa.repeat(kind, num_rows),
                    },
                    output_schema,
                )
            )
        return pa.concat_tables(tables)

    first_windows = windows.groupBy("key").agg(
        F.min(struct("doc_id", "position")).alias("first")
    )
    source_exprs = "first.doc_id AS source_id", "first.position - position AS shift"
    matches = salted_join(windows, first_windows, ["key"], "inner")
    matches = matches.selectExpr("doc_id", "function", "start", "end", *source_exprs)
    num_buckets = 4 * max(
        get_shuffle_partitions(windows), math.ceil(windows.count() / ENTRIES_AT_ONCE)
    )
    matches = matches.withColumn("bucket", pmod(xxhash64("doc_id"), lit(num_buckets)))
    return matches.groupBy("bucket").applyInArrow(compute_ranges, schema)


def _candidates(windows: Columns, config: PassageSearchConfig) -> Columns:
    """Return word ranges that match an earlier document under enough hash functions, with their source ranges."""
    has_earlier_source = windows["source_id"] < windows["doc_id"]
    matches = np.stack(
        [
            windows[name][has_earlier_source]
            for name in ("shift", "source_id", "doc_id", "start", "end")
        ]
    )
    shift, source_id, doc_id, starts, ends = matches[:, np.lexsort(matches[:3])]
    # Windows also overlap in the source only if their shifts are close.
    is_new_group = (
        (np.diff(doc_id) != 0)
        | (np.diff(source_id) != 0)
        | (np.diff(shift) > config.min_words)
    )
    group_ids = lengths_to_offsets(is_new_group)[: len(shift)]
    matched_groups, start, end = _find_interval_overlaps(
        group_ids, starts, ends, config.min_matches
    )
    first = np.searchsorted(group_ids, matched_groups)
    last = np.searchsorted(group_ids, matched_groups, "right") - 1
    end += config.min_words - 1
    source_range = {
        "source_start": np.maximum(start + shift[first], 0),
        "source_end": end + shift[last],
    }
    return {
        "doc_id": doc_id[first],
        "start": start,
        "end": end,
        "source_id": source_id[first],
        **source_range,
    }


def _find_overlap_regions(
    windows: Columns, num_hashes: int, config: PassageSearchConfig
) -> Columns:
    """Return per-document ranges where enough distinct windows of the first ``num_hashes`` functions overlap."""
    doc_ids, doc_idx = np.unique(windows["doc_id"], return_inverse=True)
    keys = np.stack(
        [
            windows["start"] << 32 | windows["end"],
            doc_idx * config.hashes + windows["function"],
        ]
    )
    selected = np.flatnonzero(windows["function"] < num_hashes)
    selected = selected[np.lexsort(keys[:, selected])]
    selected = selected[np.diff(keys[:, selected], prepend=-1).any(axis=0)]
    starts = windows["start"][selected]
    ends = windows["end"][selected]
    region_doc_idx, start, end = _find_interval_overlaps(
        doc_idx[selected], starts, ends, config.min_matches
    )
    return {"doc_id": doc_ids[region_doc_idx], "start": start, "end": end}


def _find_interval_overlaps(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_depth: int
) -> tuple[np.ndarray, ...]:
    """Return the group, start and end of each maximal range covered by at least ``min_depth`` intervals of a group."""
    events = np.sort(
        np.concatenate([group_ids << 32 | starts << 1, group_ids << 32 | ends << 1 | 1])
    )
    is_end = events & 1
    crossings = events[np.cumsum(1 - 2 * is_end) == min_depth - is_end]
    positions = (crossings & 0xFFFFFFFF) >> 1
    return crossings[::2] >> 32, positions[::2], positions[1::2]


def _find_covered_ranges(
    intervals: DataFrame, keys: Sequence[str], min_depth: int
) -> DataFrame:
    """Return the maximal [``start``, ``end``) ranges per key that are covered by at least ``min_depth`` intervals."""
    deltas = {"start": 1, "end": -1}
    endpoints = [
        struct(col(endpoint).alias("at"), lit(delta).alias("change"))
        for endpoint, delta in deltas.items()
    ]
    sweep_window = Window.partitionBy(*keys).orderBy("at", desc("change"))
    running_depth = F.sum("change").over(
        sweep_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    events = intervals.select(*keys, inline(array(*endpoints))).withColumn(
        "depth", running_depth
    )
    crossings = events.filter(
        col("depth") == when(col("change") > 0, min_depth).otherwise(min_depth - 1)
    )
    covered_ranges = crossings.withColumn("end", lead("at").over(sweep_window)).filter(
        "change > 0"
    )
    return covered_ranges.select(*keys, col("at").alias("start"), "end")


def _hash_document_words(
    texts: DataFrame, candidates: DataFrame, regions: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Hash the ``words`` of documents with a passage to check, and flag the candidate copies and sources.

    ``variant`` numbers the versions of each id. It takes far less space in an index than the version hash.
    """

    def hash_words(batch: pa.RecordBatch) -> Columns:
        words = WordSpans(TextBuffer(batch["text"], fold_case=True))
        hashes_by_doc = np.split(words.hashes().astype(np.uint32), words.offsets[1:-1])
        return {
            **{name: batch[name] for name in batch.column_names},
            "words": [hashes.tobytes() for hashes in hashes_by_doc],
        }

    copies = candidates.selectExpr("doc_id", "true AS is_copy", "false AS is_source")
    roles = copies.union(candidates.selectExpr("source_id", "false", "true"))
    roles = roles.union(regions.selectExpr("doc_id", "false", "false")).groupBy(
        "doc_id"
    )
    roles = roles.agg(*(bool_or(role).alias(role) for role in ("is_copy", "is_source")))
    docs_to_check, size_bytes = scratch.settle_sized(roles)
    schema = "doc_id bigint, version bigint, words binary, is_copy boolean, is_source boolean"
    words = map_batches(
        broadcast_or_salted_join(texts, docs_to_check, ["doc_id"], "inner", size_bytes),
        hash_words,
        schema,
    )
    version_window = Window.partitionBy("doc_id").orderBy("version")
    ranked = words.withColumns(
        {
            "variant": dense_rank().over(version_window),
            "before": lag("version").over(version_window),
        }
    )
    return ranked.filter("before IS DISTINCT FROM version").drop("before")


def _slice_words(start: str, end: str) -> Column:
    return substring(
        "words",
        col(start) * _WORD_HASH_BYTES + 1,
        (col(end) - col(start)) * _WORD_HASH_BYTES,
    )


def _hash_shingles(words: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the shingle hashes for each sequence of hashed words."""
    hashes = rolling_hashes(mix64(np.frombuffer(b"".join(words), np.uint32)), width)
    offsets = lengths_to_offsets(
        [len(word_hashes) // _WORD_HASH_BYTES for word_hashes in words]
    ).tolist()
    return [
        hashes[start : max(end - width + 1, start)] for start, end in pairwise(offsets)
    ]


def _iter_rows_with_shingles(
    rows: list[dict], config: PassageSearchConfig, *columns: str
) -> Iterator[tuple]:
    """Yield each row followed by the shingle hashes of the given word columns."""
    shingles = (
        _hash_shingles([row[name] for row in rows], config.shingle_words)
        for name in columns
    )
    return zip(rows, *shingles, strict=True)


def _verify_candidates(
    candidates: DataFrame, words: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return passages within the candidates that meet the similarity threshold, with their ``verbatim`` ranges."""
    id_columns = "doc_id", "version", "source_id", "source_version"
    offset_columns = "start", "end", "source_start", "source_end"
    fields = dict.fromkeys(id_columns, "bigint") | dict.fromkeys(offset_columns, "int")
    fields |= {"similarity": "double", "verbatim": "array<array<int>>"}

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        passages = []
        end_padding = np.array([0, config.shingle_words - 1])
        for row, copy_shingles, source in _iter_rows_with_shingles(
            batch.to_pylist(), config, "own", "source"
        ):
            copy_offsets = end_padding + row["start"]
            source_offsets = end_padding + row["source_start"]
            for copy_range, source_range, similarity, verbatim in _find_passage_matches(
                copy_shingles, source, config
            ):
                bounds = np.concatenate(
                    [copy_range + copy_offsets, source_range + source_offsets]
                ).tolist()
                passages.append(
                    (
                        *(row[name] for name in id_columns),
                        *bounds,
                        similarity,
                        (verbatim + copy_offsets).tolist(),
                    )
                )
        return {
            name: [passage[index] for passage in passages]
            for index, name in enumerate(fields)
        }

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    sources = words.filter("is_source").selectExpr(
        "doc_id AS source_id", "version AS source_version", "words"
    )
    pairs = salted_join(candidates, sources, ["source_id"], "inner")
    pairs = pairs.withColumn("source", _slice_words("source_start", "source_end")).drop(
        "words"
    )
    pairs = pairs.join(
        words.filter("is_copy").select("doc_id", "version", "words"), "doc_id"
    )
    return map_batches(
        pairs.withColumn("own", _slice_words("start", "end")).drop("words"),
        verify_batch,
        schema,
    )


class _PassageMatch(NamedTuple):
    """Matching shingle ranges in a copy (``here``) and its source (``there``), with the long exact-match runs."""

    here: np.ndarray
    there: np.ndarray
    similarity: float
    verbatim: np.ndarray


def _find_passage_matches(
    copy_shingles: np.ndarray, source: np.ndarray, config: PassageSearchConfig
) -> Iterator[_PassageMatch]:
    """Trim a candidate to the shingles shared with its source, splitting below-threshold ranges at the widest gap."""
    if min(len(copy_shingles), len(source)) < config.min_shingles:
        return
    if np.array_equal(copy_shingles, source):
        full_range = np.array([0, len(copy_shingles)])
        yield _PassageMatch(full_range, full_range, 1.0, full_range[None])
        return
    vocab, first_positions = np.unique(source, return_index=True)
    vocab_idx = np.minimum(np.searchsorted(vocab, copy_shingles), len(vocab) - 1)
    pending = [np.flatnonzero(vocab[vocab_idx] == copy_shingles)]
    while pending:
        copy_pos = pending.pop()
        if not len(copy_pos) or copy_pos[-1] - copy_pos[0] + 1 < config.min_shingles:
            continue
        source_pos = first_positions[vocab_idx[copy_pos]]
        copy_range = np.array([copy_pos[0], copy_pos[-1] + 1])
        source_range = np.array([source_pos.min(), source_pos.max() + 1])
        copy_passage = copy_shingles[slice(*copy_range)]
        source_passage = source[slice(*source_range)]
        if (
            len(copy_passage) == len(copy_pos)
            and (source_pos[1:] - source_pos[:-1] == 1).all()
        ):
            yield _PassageMatch(copy_range, source_range, 1.0, copy_range[None])
            continue
        union_size = _count_distinct(np.concatenate([copy_passage, source_passage]))
        similarity = (
            _count_distinct(copy_passage) + _count_distinct(source_passage) - union_size
        ) / union_size
        gaps = np.maximum(np.diff(copy_pos) - 1, np.abs(np.diff(source_pos) - 1))
        if similarity >= config.threshold:
            starts, lengths = runs(np.cumulative_sum(gaps, include_initial=True))
            exact_runs = np.column_stack([copy_pos[starts], copy_pos[starts] + lengths])
            yield _PassageMatch(
                copy_range,
                source_range,
                similarity,
                exact_runs[lengths >= config.min_shingles],
            )
        else:
            widest_gaps = np.flatnonzero(gaps == gaps.max())
            pending += np.split(copy_pos, [widest_gaps[len(widest_gaps) // 2] + 1])


def _count_distinct(hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(hashes)
    return 1 + int(np.count_nonzero(sorted_hashes[1:] != sorted_hashes[:-1]))


def _find_exact_duplicates(
    suspects: DataFrame,
    near_matches: DataFrame,
    words: DataFrame,
    config: PassageSearchConfig,
    scratch: ScratchStorage,
) -> DataFrame:
    """Find minimum-length exact duplicates that start in a suspect range and are not yet fully removed.

    Passages already known to occur in their source are skipped, since the source represents them. Overlapping
    passages with the same shift relative to their source are merged.
    """
    width = config.min_words

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        results = []
        for row in batch.to_pylist():
            tokens = mix64(np.frombuffer(row["words"], np.uint32))
            is_suspect, is_removed = np.zeros(
                (2, max(len(tokens) - width + 1, 0)), bool
            )
            for span in row["suspect"]:
                is_suspect[span["start"] : span["end"]] = True
            for span in row["cut"] or ():
                is_removed[span["start"] : span["end"] - width + 1] = True
                for start, end in span["verbatim"]:
                    is_suspect[start : end - width + 1] = False
            starts = np.flatnonzero(is_suspect)
            results.append(
                (_hash_passages(tokens, starts, width), starts, is_removed[starts])
            )
        row_idx = lengths_to_segment_ids([len(starts) for _, starts, _ in results])
        keys, starts, is_removed = map(np.concatenate, zip(*results, strict=True))
        id_columns = {
            name: batch[name].to_numpy()[row_idx] for name in ("doc_id", "version")
        }
        return {"key": mix64(keys), "start": starts, "cut": is_removed, **id_columns}

    suspects_by_doc = suspects.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("suspect")
    )
    removed_by_doc = near_matches.groupBy("doc_id").agg(
        collect_list(struct("version", "start", "end", "verbatim")).alias("cut")
    )
    # Use doc_id as the only key in both joins, so the words are shuffled once.
    rows = words.join(suspects_by_doc, "doc_id").join(removed_by_doc, "doc_id", "left")
    rows = rows.withColumn(
        "cut", F.filter("cut", lambda span: span["version"] == col("version"))
    )
    estimated_entries = suspects.agg(F.sum(col("end") - col("start"))).first()[0] or 0
    schema = "key bigint, doc_id bigint, version bigint, start int, cut boolean"
    collisions = scratch.settle(
        find_collisions(
            rows, extract_passages, schema, estimated_entries, passive="cut"
        )
    )
    first_occurrences = collisions.groupBy("key").agg(
        F.min(struct("doc_id", "version", "start")).alias("first")
    )
    source_exprs = {
        "source_id": "first.doc_id",
        "source_version": "first.version",
        "shift": "first.start - start",
    }
    duplicates = salted_join(collisions, first_occurrences, ["key"], "inner").filter(
        "first.doc_id < doc_id AND NOT cut"
    )
    duplicates = duplicates.withColumns(
        {name: F.expr(expr) for name, expr in source_exprs.items()}
    )
    merged = _find_covered_ranges(
        duplicates.withColumn("end", col("start") + width),
        ["doc_id", "version", *source_exprs],
        1,
    )
    source_range_exprs = "start + shift AS source_start", "end + shift AS source_end"
    return merged.selectExpr("*", *source_range_exprs, "1D AS similarity").drop("shift")


def _hash_passages(tokens: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, np.uint64)
    weights = mix64(np.arange(width)) | np.uint64(1)
    return np.correlate(tokens[starts[0] : starts[-1] + width], weights)[
        starts - starts[0]
    ]


def _annotate_documents(
    words: DataFrame, regions: DataFrame, passages: DataFrame
) -> DataFrame:
    """Join each document's ``words`` with its ``regions``, removed passages (``cut``) and source ranges (``kept``)."""

    def attach_spans(
        rows: DataFrame, name: str, spans: DataFrame, *extra_columns: str
    ) -> DataFrame:
        spans_by_doc = spans.groupBy("doc_id").agg(
            collect_list(struct("version", "start", "end", *extra_columns)).alias(name)
        )
        version_spans = F.filter(name, lambda span: span["version"] == col("version"))
        return rows.join(spans_by_doc, "doc_id", "left").withColumn(
            name, coalesce(version_spans, array())
        )

    regions_by_doc = regions.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("regions")
    )
    rows = words.drop("is_copy", "is_source").join(regions_by_doc, "doc_id")
    return attach_spans(
        attach_spans(rows, "cut", passages, "verbatim"),
        "kept",
        _get_source_ranges(passages),
    )


def _compute_shingle_occurrences(
    annotated_docs: DataFrame, config: PassageSearchConfig, scratch: ScratchStorage
) -> tuple[DataFrame, pa.Table]:
    """Return the documents with their shared shingle positions, and a table of the most frequent shingles.

    Positions are split by whether the shingle occurs in ``earlier`` documents or only in ``later`` ones.
    Shingles in known exact duplicates are skipped, since their sources represent them.
    """

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        results = []
        for row, shingles in _iter_rows_with_shingles(
            batch.select(["words", "regions", "cut"]).to_pylist(), config, "words"
        ):
            in_region = np.zeros(len(shingles), bool)
            for span in row["regions"]:
                in_region[span["start"] : span["end"] + config.min_shingles - 1] = True
            positions = np.flatnonzero(
                in_region & ~_build_verbatim_mask(row["cut"], len(shingles), config)
            )
            results.append((shingles[positions], positions))
        row_idx = lengths_to_segment_ids([len(positions) for _, positions in results])
        keys, positions = map(np.concatenate, zip(*results, strict=True))
        id_columns = {
            name: batch[name].to_numpy()[row_idx] for name in ("doc_id", "variant")
        }
        return {"key": mix64(keys), "start": positions, **id_columns}

    total_shingles = F.sum(col("end") - col("start") + config.min_shingles)
    estimated_entries = (
        annotated_docs.select(inline("regions")).agg(total_shingles).first()[0] or 0
    )
    collisions = scratch.settle(
        find_collisions(
            annotated_docs,
            extract_shingles,
            "key bigint, doc_id bigint, variant int, start int",
            estimated_entries,
        )
    )
    agg_exprs = (
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        count("*").alias("count"),
    )
    shingle_stats = scratch.settle(
        collisions.groupBy("key").agg(*agg_exprs).filter("first < last").drop("last")
    )
    frequent_shingles = (
        shingle_stats.filter(col("count") > _RARE_DOC_FREQUENCY)
        .orderBy(desc("count"), "key")
        .limit(_MAX_FREQUENT_SHINGLES)
    )
    # A task rarely has two shingles from the same document, so collect the lists only after the shuffle.
    shared = salted_join(collisions, shingle_stats, ["key"], "inner")
    shared = shared.selectExpr(
        "doc_id", "variant", "start", "first < doc_id AS held"
    ).repartition("doc_id", "variant")
    list_exprs = (
        "collect_list(if(held, start, NULL)) AS earlier",
        "collect_list(if(held, NULL, start)) AS later",
    )
    shared = shared.groupBy("doc_id", "variant").agg(*map(F.expr, list_exprs))
    return annotated_docs.join(
        shared, ["doc_id", "variant"], "left"
    ), frequent_shingles.toArrow().sort_by("key")


def _build_verbatim_mask(
    cut: Sequence[dict], length: int, config: PassageSearchConfig
) -> np.ndarray:
    """Return a mask of the shingles inside the verbatim ranges of the removed passages."""
    mask = np.zeros(length, bool)
    for span in cut:
        for start, end in span["verbatim"] or ():
            mask[start : end - config.shingle_words + 1] = True
    return mask


def _find_candidate_segments(
    occurrences: DataFrame, frequent_shingles: pa.Table, config: PassageSearchConfig
) -> DataFrame:
    """Find segments of ``words`` that share enough shingles with other documents to be near duplicates.

    A potential copy has masks of its remaining words (``uncut``) and its ``probes``, and the number of probes
    a source must match (``needed``). These columns are null for source segments.
    """
    fields = {"doc_id": "bigint", "version": "bigint", "start": "int"}
    fields |= dict.fromkeys(("words", "uncut", "probes"), "binary") | {"needed": "int"}
    frequent_keys = np.append(
        frequent_shingles["key"].to_numpy(), np.iinfo(np.int64).max
    )
    log_frequencies = np.log2(
        np.append(frequent_shingles["count"].to_numpy(), 1)
    ).astype(np.int8)
    overlap = config.shingle_words - 1
    min_source_shingles = max(math.floor(config.threshold * config.min_shingles), 1)

    def get_log_frequencies(shingles: np.ndarray) -> np.ndarray:
        keys = mix64(shingles).view(np.int64) & ~1
        key_idx = np.searchsorted(frequent_keys, keys)
        return np.where(frequent_keys[key_idx] == keys, log_frequencies[key_idx], 0)

    def iter_segments(
        row: dict, shingles: np.ndarray, earlier: np.ndarray, later: np.ndarray
    ) -> Iterator[tuple]:
        in_earlier_doc = _build_verbatim_mask(row["cut"], len(shingles), config)
        in_earlier_doc[earlier] = True
        is_shared = in_earlier_doc.copy()
        is_shared[later] = True
        for span in row["kept"]:
            is_shared[span["start"] : span["end"] - overlap] = True
        for start, end in _find_dense_ranges(
            shingles, is_shared, min_source_shingles, config.threshold
        ):
            yield start, end + overlap, None, None, None
        keep_mask = np.ones(len(shingles) + overlap, bool)
        for span in row["cut"]:
            keep_mask[span["start"] : span["end"]] = False
        for start, end in _open(shingles, in_earlier_doc, keep_mask, config):
            segment_shingles = shingles[start:end]
            segment_mask = keep_mask[start : end + overlap]
            probes, min_probes = _select_probes(
                segment_shingles,
                in_earlier_doc[start:end],
                segment_mask,
                get_log_frequencies(segment_shingles),
                config,
            )
            yield start, end + overlap, segment_mask.tobytes(), probes.tobytes(), min_probes

    def extract_segments(batch: pa.RecordBatch) -> Columns:
        segments, list_columns = [], ["earlier", "later"]
        offsets = {
            name: lengths_to_offsets(
                batch[name].value_lengths().fill_null(0).to_numpy()
            )
            for name in list_columns
        }
        shared_positions = (
            np.split(batch[name].flatten().to_numpy(), offsets[name][1:-1])
            for name in list_columns
        )
        rows = _iter_rows_with_shingles(
            batch.drop_columns(list_columns).to_pylist(), config, "words"
        )
        for (row, shingles), *row_positions in zip(
            rows, *shared_positions, strict=True
        ):
            for start, end, *copy_fields in iter_segments(
                row, shingles, *row_positions
            ):
                words = row["words"][start * _WORD_HASH_BYTES : end * _WORD_HASH_BYTES]
                segments.append(
                    (row["doc_id"], row["version"], start, words, *copy_fields)
                )
        return {
            name: [segment[index] for segment in segments]
            for index, name in enumerate(fields)
        }

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    segments_df = map_batches(
        occurrences.drop("regions"), extract_segments, schema
    ).withColumn("is_source", isnull("uncut"))
    return segments_df.withColumn(
        "stretch", xxhash64("doc_id", "version", "start", "is_source")
    )


def _find_dense_ranges(
    shingles: np.ndarray, is_shared: np.ndarray, width: int, min_fraction: float
) -> list[tuple[int, int]]:
    """Merge ranges of at least ``width`` shingles with shared endpoints whose set may be ``min_fraction`` shared."""
    positions = np.flatnonzero(is_shared)
    if not len(positions) or positions[-1] - positions[0] + 1 < width:
        return []
    # A set counts each shingle once, so split an unshared shingle's penalty across its occurrences.
    scores = np.full(len(shingles), math.ceil((1 - min_fraction) * _FIXED_POINT_SCALE))
    scores[~is_shared] = -(
        math.floor(min_fraction * _FIXED_POINT_SCALE)
        // _count_occurrences(shingles[~is_shared])
    )
    prefix_sums = lengths_to_offsets(scores)
    return _find_nonnegative_ranges(
        positions, prefix_sums[positions], prefix_sums[positions + 1], width
    )


def _count_occurrences(hashes: np.ndarray) -> np.ndarray | int:
    if _count_distinct(hashes) >= len(hashes):
        return 1
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[inverse]


def _find_nonnegative_ranges(
    at: np.ndarray, start_scores: np.ndarray, end_scores: np.ndarray, width: int
) -> list[tuple[int, int]]:
    """Return the union of ranges of at least ``width`` with endpoints in ``at`` and a non-negative net score."""
    suffix_max = np.maximum.accumulate(end_scores[::-1])[::-1]
    ends = at[np.searchsorted(-suffix_max, -start_scores, "right").clip(1) - 1] + 1
    starts = at[ends - at >= width]
    ends = np.maximum.accumulate(ends[ends - at >= width])
    if not len(starts):
        return []
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
            strict=True,
        )
    )


def _open(
    shingles: np.ndarray,
    in_earlier_doc: np.ndarray,
    keep_mask: np.ndarray,
    config: PassageSearchConfig,
) -> list[tuple[int, int]]:
    """Return shingle ranges where a source containing only the ``in_earlier_doc`` shingles could remove more words."""
    dense_ranges = (
        _find_dense_ranges(
            shingles, in_earlier_doc, config.min_shingles, config.threshold
        )
        if keep_mask.any()
        else []
    )
    return [
        (start, end)
        for start, end in dense_ranges
        if keep_mask[start : end + config.shingle_words - 1].any()
    ]


class _ShingleBursts:
    """A segment's shingles, grouped into bursts so that repeated shingles are counted with set semantics.

    A burst is a series of occurrences of one shingle, each within the minimum passage length of the next.
    No passage fits between two such occurrences, so a passage contains the bursts that begin before its end,
    minus those that end before its start.
    """

    def __init__(self, shingles: np.ndarray, config: PassageSearchConfig) -> None:
        order = np.argsort(shingles, kind="stable")
        starts, counts = runs(shingles[order])
        self.distinct = shingles[order[starts]]
        self.which = np.empty_like(order)
        self.which[order] = lengths_to_segment_ids(counts)
        self.times = counts[self.which]
        is_boundary = np.ones(len(order) + 1, bool)
        is_boundary[1:-1] = order[1:] - order[:-1] > config.min_shingles
        is_boundary[starts] = True
        self.begins, self.ends = np.empty((2, len(order)), bool)
        self.begins[order], self.ends[order] = is_boundary[:-1], is_boundary[1:]
        self.gain = math.ceil((1 - config.threshold) * _FIXED_POINT_SCALE)
        self.losses = (
            math.floor(config.threshold * _FIXED_POINT_SCALE)
            // np.bincount(self.which[self.begins])[self.which]
        )

    def balances(self, is_shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return cumulative scores for starting and ending a passage at each shingle, per ``is_shared`` mask."""
        scores = np.where(is_shared, self.gain, -self.losses)
        burst_end_scores = scores * self.ends
        return np.cumsum(burst_end_scores, axis=-1) - burst_end_scores, np.cumsum(
            scores * self.begins, axis=-1
        )


def _select_probes(
    shingles: np.ndarray,
    in_earlier_doc: np.ndarray,
    keep_mask: np.ndarray,
    log_frequencies: np.ndarray,
    config: PassageSearchConfig,
) -> tuple[np.ndarray, int]:
    """Return a mask of probe shingles, chosen rarest first, and how many a source must match to remove more words."""
    bursts = _ShingleBursts(shingles, config)
    overlap = config.shingle_words - 1

    def expand_to_all_occurrences(mask: np.ndarray) -> np.ndarray:
        return (
            np.bincount(bursts.which[mask], minlength=len(bursts.distinct))[
                bursts.which
            ]
            > 0
        )

    non_probes = expand_to_all_occurrences(in_earlier_doc)
    positions = np.arange(len(shingles))
    has_kept_word = keep_mask[: len(shingles)] | keep_mask[overlap:]
    is_active = np.ones(len(shingles), bool)
    for log_frequency in np.unique(log_frequencies[in_earlier_doc]):
        for preferred in (has_kept_word, positions % 4 == 0, True):
            if (
                selected := non_probes
                & is_active
                & preferred
                & (log_frequencies == log_frequency)
            ).any():
                non_probes[expand_to_all_occurrences(selected)], is_active[:] = (
                    False,
                    False,
                )
                endpoints, (start_scores, end_scores) = np.flatnonzero(
                    non_probes
                ), bursts.balances(non_probes)
                for start, end in _find_nonnegative_ranges(
                    endpoints,
                    start_scores[endpoints],
                    end_scores[endpoints],
                    config.min_shingles,
                ):
                    is_active[start:end] = keep_mask[start : end + overlap].any()
    # A shingle repeated enough to fill a passage may have a source too short to appear in the occurrence counts.
    in_earlier_doc = in_earlier_doc | (
        has_kept_word & (bursts.times >= config.min_shingles)
    )
    endpoints, (start_scores, end_scores) = expand_to_all_occurrences(
        in_earlier_doc
    ), bursts.balances(non_probes)
    best_score = (
        _compute_suffix_max(np.where(endpoints, end_scores, -_INFINITY))[
            _find_nearest_ends(keep_mask, config)
        ]
        - start_scores
    )[endpoints].max()
    # Each probe that a source matches turns one penalty into a gain.
    return in_earlier_doc & ~non_probes, int(
        np.clip(-(best_score // (_FIXED_POINT_SCALE + 1)), 1, len(shingles))
    )


def _assign_tiles(
    stretches: DataFrame, config: PassageSearchConfig, scratch: ScratchStorage
) -> DataFrame:
    """Assign segments to tiles, each pairing a ``block`` of sources with a ``portion`` of the copies that probe it.

    Sources are grouped into cells by their most frequent key, so a large group spans few blocks. Each block is one
    partition of a cell. Segments are returned as their id and ``weight``.
    """

    def build_index_entries(batch: pa.RecordBatch) -> Columns:
        keys = []
        for row, shingles in _iter_rows_with_shingles(
            batch.select(["words", "probes"]).to_pylist(), config, "words"
        ):
            sorted_shingles = np.sort(
                shingles
                if row["probes"] is None
                else shingles[np.frombuffer(row["probes"], bool)]
            )
            keys.append(sorted_shingles[runs(sorted_shingles)[0]])
        row_idx = lengths_to_segment_ids([len(row_keys) for row_keys in keys])
        segment_columns = {
            name: batch[name].to_numpy(False)[row_idx]
            for name in ("stretch", "doc_id", "is_source")
        }
        return {"key": mix64(np.concatenate(keys)), **segment_columns}

    dedup_key = when(col("is_source"), xxhash64("words")).otherwise(col("stretch"))
    first_occurrences = stretches.groupBy(dedup_key).agg(
        F.min(struct("doc_id", "start", "stretch")).alias("first")
    )
    first_occurrences, size_bytes = scratch.settle_sized(
        first_occurrences.select("first.stretch")
    )
    stretches = broadcast_or_salted_join(
        stretches, first_occurrences, ["stretch"], "left_semi", size_bytes
    )
    word_count = octet_length("words") / _WORD_HASH_BYTES
    estimated_entries = stretches.agg(F.sum(word_count)).first()[0] or 0
    schema = "key bigint, stretch bigint, doc_id bigint, is_source boolean"
    entries = scratch.settle(
        find_collisions(
            stretches,
            build_index_entries,
            schema,
            estimated_entries,
            passive="is_source",
        )
    )
    agg_exprs = (
        "min(if(is_source, doc_id, NULL)) AS first",
        "max(if(is_source, NULL, doc_id)) AS last",
        "count(*) AS count",
    )
    key_stats = (
        entries.groupBy("key").agg(*map(F.expr, agg_exprs)).filter("first < last")
    )
    entries = salted_join(entries, key_stats, ["key"], "inner").filter(
        "if(is_source, doc_id < last, first < doc_id)"
    )
    entries = scratch.settle(entries.drop("first", "last"))
    source_entries = entries.filter("is_source")
    probe_entries = entries.filter("NOT is_source")
    weights = stretches.select(
        "stretch", "needed", greatest(word_count, lit(_MIN_WEIGHT)).alias("weight")
    )
    num_parts = ceil(F.sum("weight") / BLOCK_WORDS).alias("parts")

    cells = source_entries.groupBy("stretch").agg(
        F.max(struct("count", "key"))["key"].alias("cell")
    )
    cells, size_bytes = scratch.settle_sized(
        cells.join(weights.drop("needed"), "stretch")
    )
    source_blocks = broadcast_or_salted_join(
        cells, cells.groupBy("cell").agg(num_parts), ["cell"], "inner", size_bytes
    )
    source_blocks = scratch.settle(
        source_blocks.withColumn("part", pmod("stretch", "parts"))
    )
    block_keys = broadcast_or_salted_join(
        source_entries, source_blocks, ["stretch"], "inner", size_bytes
    ).groupBy("key", "cell", "parts", "part")
    copy_blocks = _compute_probe_bounds(
        probe_entries, scratch.settle(block_keys.agg(F.min("doc_id").alias("first")))
    )
    block_columns = "stretch", "weight", xxhash64("cell", "part").alias("block")
    copy_blocks = scratch.settle(
        copy_blocks.join(weights, "stretch")
        .filter("probes >= needed")
        .select(*block_columns)
    )
    source_blocks = source_blocks.select(*block_columns)

    portion_counts = scratch.settle(copy_blocks.groupBy("block").agg(num_parts))
    copies, sources = (
        broadcast_or_salted_join(df, portion_counts, ["block"], "inner", size_bytes)
        for df in (copy_blocks, source_blocks)
    )
    copy_tiles = copies.select(
        "stretch", "weight", "block", pmod("stretch", "parts").alias("portion")
    )
    return copy_tiles.union(
        sources.selectExpr(
            "stretch", "weight", "block", "explode(sequence(0, parts - 1))"
        )
    )


def _compute_probe_bounds(probe_entries: DataFrame, block_keys: DataFrame) -> DataFrame:
    """Return an upper bound on the ``probes`` an earlier source can match, per copy, ``cell`` and ``part``."""
    single_part_keys = block_keys.filter("parts = 1")
    block_keys = block_keys.filter("parts > 1")
    # Map a key found in most parts of a cell to the whole cell, so the join does not fan out per part for every probe.
    in_most_parts = 2 * count("*").over(Window.partitionBy("key", "cell")) > col(
        "parts"
    )
    block_keys = block_keys.withColumn("part", when(~in_most_parts, col("part")))
    block_keys = block_keys.groupBy("key", "cell", "parts", "part").agg(
        F.min("first").alias("first")
    )
    matches = salted_join(
        probe_entries, single_part_keys.union(block_keys), ["key"], "inner"
    ).filter("first < doc_id")
    matches = matches.groupBy("stretch", "cell", "parts", "part").count()
    part_expr = "explode(if(part IS NULL, sequence(0, parts - 1), array(part))) AS part"
    matches = matches.repartition("stretch").selectExpr(
        "stretch", "cell", "count", part_expr
    )
    return matches.groupBy("stretch", "cell", "part").agg(
        F.sum("count").alias("probes")
    )


def _waves(stretches: DataFrame, places: DataFrame) -> Iterator[DataFrame]:
    """Yield the tiled segments in waves of bounded size, since together they can be many times the corpus size."""
    total_words = (
        stretches.agg(F.sum(octet_length("words") / _WORD_HASH_BYTES)).first()[0] or 0
    )
    num_rows, total_weight = places.agg(count("*"), F.sum("weight")).first()
    num_waves = math.ceil(
        (total_weight or 1) / max(WAVE_FACTOR * total_words, WAVE_WORDS)
    )
    for wave in range(num_waves):
        wave_assignments = places.filter(
            pmod(xxhash64("block", "portion"), lit(num_waves)) == wave
        ).drop("weight")
        tiles = broadcast_or_salted_join(
            stretches,
            wave_assignments,
            ["stretch"],
            "inner",
            num_rows * ROW_OVERHEAD_BYTES // num_waves,
        )
        # Tiles are compute-heavy for their size, so set the partition count explicitly rather than by data size.
        yield tiles.repartition(get_shuffle_partitions(stretches), "block", "portion")


def _find_remaining_passages(
    stretches: DataFrame,
    places: DataFrame,
    config: PassageSearchConfig,
    scratch: ScratchStorage,
) -> DataFrame:
    """Find passages that duplicate any earlier document and cover segment words not yet removed."""
    fields = dict.fromkeys(
        ("doc_id", "version", "source_id", "source_version"), "bigint"
    )
    fields |= dict.fromkeys(("start", "end", "source_start", "source_end"), "int") | {
        "similarity": "double"
    }
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    output_schema = arrow_schema(schema)
    end_padding = np.array([0, config.shingle_words - 1])

    def match_tile(tile: pa.Table) -> pa.Table:
        passages = []
        rows = sorted(tile.to_pylist(), key=itemgetter("doc_id", "version", "start"))
        sources = [row for row in rows if row["is_source"]]
        source_index = _SourceIndex(sources, config)
        for copy, copy_shingles in _iter_rows_with_shingles(
            [row for row in rows if not row["is_source"]], config, "words"
        ):
            for (
                row_idx,
                copy_range,
                source_range,
                similarity,
            ) in source_index.passages_of(copy, copy_shingles):
                source = sources[row_idx]
                bounds = np.concatenate(
                    [
                        copy_range + end_padding + copy["start"],
                        source_range + end_padding + source["start"],
                    ]
                )
                passages.append(
                    (
                        copy["doc_id"],
                        copy["version"],
                        source["doc_id"],
                        source["version"],
                        *bounds,
                        similarity,
                    )
                )
        return pa.table(
            {
                name: [passage[index] for passage in passages]
                for index, name in enumerate(fields)
            },
            output_schema,
        )

    wave_results = (
        tiles.groupBy("block", "portion").applyInArrow(match_tile, schema)
        for tiles in _waves(stretches, places)
    )
    matches = reduce(lambda acc, df: acc.union(df), map(scratch.settle, wave_results))
    first_source = F.min(
        struct(
            "source_id", "source_version", "source_start", "source_end", "similarity"
        )
    ).alias("first")
    passage_keys = "doc_id", "version", "start", "end"
    return (
        matches.groupBy(*passage_keys)
        .agg(first_source)
        .select(*passage_keys, "first.*")
    )


class _SourceIndex:
    """An inverted shingle index over a block of source segments, for comparing a copy with all of them at once."""

    def __init__(self, rows: Sequence[dict], config: PassageSearchConfig) -> None:
        self.search = config
        self.ids = np.array([row["doc_id"] for row in rows])
        self.shingles = _hash_shingles(
            [row["words"] for row in rows], config.shingle_words
        )
        self.lengths = np.array([len(shingles) for shingles in self.shingles])
        self.offsets = lengths_to_offsets(self.lengths)
        self.known, self.codes = np.unique(
            np.concatenate(self.shingles), return_inverse=True
        )
        postings = self.codes * len(rows) + lengths_to_segment_ids(self.lengths)
        postings, inverse, counts = np.unique(
            postings, return_inverse=True, return_counts=True
        )
        self.held = self.known[postings // len(rows)]
        self.holders = postings % len(rows)
        self.losses = (
            math.floor(config.threshold * _FIXED_POINT_SCALE) // counts[inverse]
        )

    def passages_of(
        self, copy: dict, copy_shingles: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, float]]:
        """Yield the source's row index, both shingle ranges and the similarity of each match that removes more words."""
        keep_mask = np.frombuffer(copy["uncut"], bool).copy()
        probes = np.sort(copy_shingles[np.frombuffer(copy["probes"], bool)])
        left, right = (
            np.searchsorted(self.held, probes[runs(probes)[0]], side)
            for side in ("left", "right")
        )
        has_enough_probes = (
            np.bincount(
                self.holders[ranges(left, right - left)], minlength=len(self.ids)
            )
            >= copy["needed"]
        )
        candidates = np.flatnonzero(has_enough_probes & (self.ids < copy["doc_id"]))
        if not len(candidates):
            return
        bursts = _ShingleBursts(copy_shingles, self.search)
        for batch in (
            candidates[batch_slice]
            for batch_slice in slice_by_weight(
                self.lengths[candidates] + len(copy_shingles), _SHINGLE_BATCH_SIZE
            )
        ):
            bounds = self._balances(bursts, batch)
            (start_scores, end_scores), pending = bounds[0], np.arange(len(batch))
            while len(pending):
                ends = _find_nearest_ends(keep_mask, self.search)
                is_feasible = reduce(
                    np.logical_and,
                    (
                        end_bound[pending][:, ends] >= start_bound[pending]
                        for start_bound, end_bound in bounds
                    ),
                )
                pending, matches = pending[is_feasible.any(axis=1)], []
                while len(pending) and not matches:
                    row, pending = pending[0], pending[1:]
                    matches = _verify_and_cut_passages(
                        copy_shingles,
                        self.shingles[batch[row]],
                        start_scores[row],
                        end_scores[row],
                        keep_mask,
                        self.search,
                    )
                    yield from ((batch[row], *match) for match in matches)
            if not keep_mask.any():
                return

    def _balances(
        self, bursts: _ShingleBursts, sources: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, per source and shingle, the passage start score and the best end score at or after that shingle.

        A shared shingle scores 1 - threshold, and one missing from either side scores -threshold, so a passage can
        only match if its end score is at least its start score. If the copy has repeated shingles, two more score
        pairs are added that count its bursts, with and without the source's penalties. A passage must satisfy all.
        """
        threshold = self.search.threshold
        distinct = bursts.distinct
        inverse = bursts.which
        vocab_idx = np.searchsorted(self.known, distinct) % len(self.known)
        present = np.flatnonzero(self.known[vocab_idx] == distinct)
        code_to_column = np.full(len(self.known), -1, np.int32)
        code_to_column[vocab_idx[present]] = present
        positions = ranges(self.offsets[sources], self.lengths[sources])
        column_idx = code_to_column[self.codes[positions]]
        cumulative_penalties = np.cumsum(self.losses[positions] * (column_idx < 0))[
            column_idx >= 0
        ]
        flat_idx = (
            lengths_to_segment_ids(self.lengths[sources]) * len(distinct) + column_idx
        )[column_idx >= 0]
        min_penalty, max_penalty = (
            np.full((len(sources), len(distinct)), bound)
            for bound in (_INFINITY, -_INFINITY)
        )
        np.minimum.at(min_penalty.ravel(), flat_idx, cumulative_penalties)
        np.maximum.at(max_penalty.ravel(), flat_idx, cumulative_penalties)
        min_penalty = min_penalty[:, inverse]
        max_penalty = max_penalty[:, inverse]
        copy_penalties = math.floor(threshold * _FIXED_POINT_SCALE) // bursts.times
        scores = np.where(
            max_penalty >= 0,
            math.ceil((1 - threshold) * _FIXED_POINT_SCALE),
            -copy_penalties,
        )
        prefix_sums = np.cumsum(scores, axis=1)
        bounds = [(prefix_sums - scores - max_penalty, prefix_sums - min_penalty)]
        if not bursts.begins.all():
            start_scores, end_scores = bursts.balances(max_penalty >= 0)
            missing_penalty = _INFINITY * (max_penalty < 0)
            bounds += [
                (start_scores - max_penalty, end_scores - min_penalty),
                (start_scores + missing_penalty, end_scores - missing_penalty),
            ]
        return [
            (start_scores, _compute_suffix_max(end_scores))
            for start_scores, end_scores in bounds
        ]


def _compute_suffix_max(scores: np.ndarray) -> np.ndarray:
    """Return the maximum score at or after each shingle, followed by a ``-_INFINITY`` sentinel."""
    suffix_max = np.full((*scores.shape[:-1], scores.shape[-1] + 1), -_INFINITY)
    np.maximum.accumulate(scores[..., ::-1], axis=-1, out=suffix_max[..., -2::-1])
    return suffix_max


def _find_nearest_ends(
    keep_mask: np.ndarray, config: PassageSearchConfig
) -> np.ndarray:
    """For each start, return the last shingle of the shortest passage with a kept word, or one past the end if none."""
    starts = np.arange(len(keep_mask) - config.shingle_words + 1)
    kept_positions = np.append(np.flatnonzero(keep_mask), len(keep_mask))
    first_covering_shingle = (
        kept_positions[np.searchsorted(kept_positions, starts)]
        - config.shingle_words
        + 1
    )
    return np.minimum(
        np.maximum(starts + config.min_shingles - 1, first_covering_shingle),
        len(starts),
    )


def _verify_and_cut_passages(
    copy_shingles: np.ndarray,
    source: np.ndarray,
    start_scores: np.ndarray,
    end_scores: np.ndarray,
    keep_mask: np.ndarray,
    config: PassageSearchConfig,
) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Verify the longest passages that the scores allow, and clear the matched words from ``keep_mask`` in place.

    Repeated or reordered shingles inflate the scores, so if a passage fails, its subranges are checked as well.
    """
    matches = []
    any_failed = False
    overlap = config.shingle_words - 1

    def record_match(
        copy_range: np.ndarray, source_range: np.ndarray, similarity: float
    ) -> None:
        if keep_mask[copy_range[0] : copy_range[1] + overlap].any():
            keep_mask[copy_range[0] : copy_range[1] + overlap] = False
            matches.append((copy_range, source_range, similarity))

    starts = np.flatnonzero(
        end_scores[_find_nearest_ends(keep_mask, config)] >= start_scores
    )
    ends, longest_idx = np.unique(
        np.maximum.accumulate(
            np.searchsorted(-end_scores, -start_scores[starts], "right")
        ),
        True,
    )
    pending = np.column_stack([starts[longest_idx], ends])
    while (
        kept_counts := np.diff(lengths_to_offsets(keep_mask)[pending + [0, overlap]])
    ).any():
        copy_range, pending = pending[kept_counts.argmax()], np.delete(
            pending, kept_counts.argmax(), axis=0
        )
        source_range, similarity = _find_best_source_range(
            copy_shingles[slice(*copy_range)], source
        )
        if similarity >= config.threshold:
            record_match(copy_range, source_range, similarity)
        else:
            any_failed = True
    if any_failed:
        for match in _find_passage_matches(copy_shingles, source, config):
            record_match(match.here, match.there, match.similarity)
    return matches


def _find_best_source_range(
    passage: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the best-matching source range with the passage's first and last shingles, and its Jaccard similarity."""
    starts = np.flatnonzero(source == passage[0])
    ends = np.flatnonzero(source == passage[-1]) + 1
    ends = ends[ends > starts[0]]
    if not len(ends):
        return np.zeros(2, np.int64), 0.0
    sorted_shingles = np.sort(passage)
    prefix_sums = lengths_to_offsets(
        np.where(
            sorted_shingles[
                np.searchsorted(sorted_shingles, source) % len(sorted_shingles)
            ]
            == source,
            1,
            -1,
        )
    )
    end = ends[
        np.argmax(
            prefix_sums[ends]
            - np.minimum.accumulate(prefix_sums[starts])[
                np.searchsorted(starts, ends) - 1
            ]
        )
    ]
    start = starts[np.argmin(prefix_sums[starts[starts < end]])]
    union_size = _count_distinct(np.concatenate([passage, source[start:end]]))
    return (
        np.array([start, end]),
        (_count_distinct(passage) + _count_distinct(source[start:end]) - union_size)
        / union_size,
    )


def _get_source_ranges(passages: DataFrame) -> DataFrame:
    """Return the merged word ranges that are the source of at least one passage."""
    sources = passages.select(
        "source_id", "source_version", "source_start", "source_end"
    )
    # Grouping by start leaves at most one row per source word, however many documents duplicate it.
    grouped_by_start = sources.toDF("doc_id", "version", "start", "end").groupBy(
        "doc_id", "version", "start"
    )
    return _find_covered_ranges(
        grouped_by_start.agg(F.max("end").alias("end")), ["doc_id", "version"], 1
    )


def _collect_spans(passages: DataFrame) -> DataFrame:
    """Collect each document's duplicate passages (``removed``) and the ranges that are others' sources (``kept``)."""
    removed = _find_covered_ranges(
        passages, ["doc_id", "version", "source_id", "similarity"], 1
    )
    spans = removed.unionByName(_get_source_ranges(passages), allowMissingColumns=True)
    is_removed = col("source_id").isNotNull()
    passage = struct("start", "end", "source_id", "similarity")
    return spans.groupBy("doc_id", "version").agg(
        sort_array(collect_list(when(is_removed, passage))).alias("removed"),
        collect_list(when(~is_removed, struct("start", "end"))).alias("kept"),
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    """Delete the words in the ``removed`` spans from each text, along with their trailing whitespace."""
    texts = TextBuffer(batch["text"])
    words = WordSpans(texts)

    def build_word_mask(column: str) -> np.ndarray:
        spans = batch[column].flatten()
        mask = np.zeros(len(words.starts), bool)
        start = spans.field("start").to_numpy()
        end = spans.field("end").to_numpy()
        doc_offsets = np.repeat(
            words.offsets[:-1], batch[column].value_lengths().fill_null(0).to_numpy()
        )
        mask[ranges(doc_offsets + start, end - start)] = True
        return mask

    is_removed = build_word_mask("removed")
    row_idx = lengths_to_segment_ids(words.counts)
    removed_idx = np.flatnonzero(is_removed)
    end_offsets = np.minimum(
        np.append(words.starts, len(texts.data))[removed_idx + 1],
        texts.offsets[row_idx[removed_idx] + 1] - 1,
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_repeated_words": np.bincount(
            row_idx[is_removed | build_word_mask("kept")], minlength=len(texts)
        ),
        "n_removed_words": np.bincount(row_idx[removed_idx], minlength=len(texts)),
        "text": pc.if_else(
            batch["text"].is_valid(),
            texts.without(words.starts[removed_idx], end_offsets),
            None,
        ),
        "removed": batch["removed"].fill_null([]),
    }
