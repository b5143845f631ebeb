"""Cluster documents with an exact Jaccard similarity join on their word shingle sets (no false negatives).

Shingles are hash-partitioned into segments, whose number depends on the set's size band. Two similar sets differ in
at most ``d`` shingles, so probing the index with ``d + 1`` steps finds every similar set. A segment's first step
finds the sets that match it exactly, and its second finds those that differ from it by one shingle
(Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins", VLDB 2015).

1. Deduplicate identical sets, keeping one representative document for each.
2. Count full-segment collisions and prune documents that share too few segments to have any link.
3. Index the remaining sets by their segments and deletion variants (a segment with one shingle removed).
4. For each set, select the probe steps with the shortest posting lists.
5. Verify candidates on their full sets, tile by tile.

Shingles are compared by 64-bit hashes.
"""

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    hash_to_bucket,
    sum_segments,
)
from tickloom.llm.collisions import find_collisions
from tickloom.llm.lineage import settle, materialize_with_metrics, settle_sized
from tickloom.llm.tables import deduplicate_by_doc_id
from tickloom.llm.texts import (
    Columns,
    TextBuffer,
    WordSpans,
    map_batches,
    rolling_hashes,
)
from tickloom.llm.tiled_verification import (
    count_similarity_links,
    find_similarity_components,
)
from tickloom.operators.skew import salted_join, broadcast_or_salted_join

_BAND_GROWTH = Fraction(3, 2)
# Using more segments than the pigeonhole principle requires lets a set skip very common ones, such as empty segments.
_SEGMENT_COUNT_FACTOR = Fraction(9, 8)
_SET_KEY_COLUMNS = ["size", "digest", "second_digest"]
_GROUP_COLUMNS = ["doc_id", "n_shingles", "component_id", "same_set_id"]


def jaccard_components(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``same_set_id`` for every document.

    A document's set holds the distinct ``shingle_words``-word n-grams of its ``text``, with A-Z lowercased; a shorter
    text is one shingle. Documents are linked if their Jaccard similarity is at least ``threshold``. ``component_id``
    is the smallest id in the connected component, and ``same_set_id`` the smallest id with an identical set.

    A null or blank text has an empty set and no links. Rows with a null id are dropped. Duplicate ids
    produce a single row, based on the largest of their sets. Other columns are ignored.
    """
    members, sets, posting_lists, exact_threshold = _build_search_index(
        documents, shingle_words, threshold
    )
    labels, labels_bytes = find_similarity_components(
        sets, posting_lists, exact_threshold
    )
    return _assign_component_labels(members, labels, labels_bytes).select(
        *_GROUP_COLUMNS
    )


def jaccard_links(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows of :func:`jaccard_components` plus ``n_links``, the number of other documents linked to each.

    Documents with identical sets are counted without being compared. Near-duplicates must be compared pairwise,
    in bounded tiles, so a large cluster of them takes quadratic time. A null or blank text has 0 links.
    """
    members, sets, posting_lists, exact_threshold = _build_search_index(
        documents, shingle_words, threshold
    )
    duplicate_counts, counts_bytes = settle_sized(
        members.groupBy("same_set_id").count().filter("count > 1")
    )
    n_copies = coalesce("count", lit(1))
    sets = broadcast_or_salted_join(
        sets, duplicate_counts.toDF("doc_id", "count"), ["doc_id"], "left", counts_bytes
    )
    labels, labels_bytes = count_similarity_links(
        sets.select("doc_id", "shingles", n_copies.alias("copies")),
        posting_lists,
        exact_threshold,
    )
    labelled = broadcast_or_salted_join(
        _assign_component_labels(members, labels, labels_bytes),
        duplicate_counts,
        ["same_set_id"],
        "left",
        counts_bytes,
    )
    return labelled.select(
        *_GROUP_COLUMNS, (n_copies - 1 + coalesce("links", lit(0))).alias("n_links")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component of :func:`jaccard_components`, with all its columns.

    Rows are first deduplicated by id, keeping one with the longest text. Rows with a null id are dropped.
    """
    documents = deduplicate_by_doc_id(documents.filter("doc_id IS NOT NULL"))
    components = jaccard_components(documents, shingle_words, threshold)
    representatives, size_bytes = settle_sized(
        components.filter("doc_id = component_id").select("doc_id")
    )
    rows = documents.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    return broadcast_or_salted_join(
        rows, representatives, ["doc_id"], "left_semi", size_bytes
    ).select("row.*")


@dataclass(frozen=True)
class _SegmentedSets:
    """A batch of shingle sets, partitioned into segments.

    A pair is found in the size band of its smaller set. Each set is therefore assigned to its own band, and also as a
    probe-only ``visitor`` to the band below if sets in that band can be large enough to match it.
    """

    # Per band assignment: set index, probe-only flag, segment count, and the band's maximum set size.
    owner: np.ndarray
    visitor: np.ndarray
    counts: np.ndarray
    band_top: np.ndarray
    # Per segment: the sum of its shingle hashes, seeded with its band and segment index.
    sums: np.ndarray
    # Per shingle of each band assignment: its hash and segment index.
    shingles: np.ndarray
    segment: np.ndarray


@dataclass(frozen=True)
class _SignatureScheme:
    """Converts texts to shingle sets, and shingle sets to index entries."""

    shingle_words: int
    threshold: Fraction

    def profiles(self, batch: pa.RecordBatch) -> Columns:
        shingles, sizes = self._sets(batch["text"])
        offsets = lengths_to_offsets(sizes)
        return {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "digest": sum_segments(shingles, offsets).view(np.int64),
            "second_digest": sum_segments(mix64(shingles), offsets).view(np.int64),
            "shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),
        }

    def census_entries(self, batch: pa.RecordBatch) -> Columns:
        """Return one entry per segment, with the minimum number of segments its set shares with any similar set."""
        shingles, sizes = self._sets(batch["text"])
        segmented = self._segments(shingles, sizes)
        size = sizes[segmented.owner]
        max_match_size = np.where(
            segmented.visitor,
            segmented.band_top,
            size * self.threshold.denominator // self.threshold.numerator,
        )
        assignments = {
            "doc_id": batch["doc_id"].to_numpy()[segmented.owner],
            "visitor": segmented.visitor,
            "needed": segmented.counts - self._max_difference(size, max_match_size),
        }
        return {
            "key": mix64(segmented.sums),
            **{
                name: np.repeat(values, segmented.counts)
                for name, values in assignments.items()
            },
        }

    def index_entries(self, batch: pa.RecordBatch) -> Columns:
        """Return one entry per segment and deletion variant, with the number of probe steps its set can skip."""
        sizes = batch["shingles"].value_lengths().to_numpy().astype(np.int64)
        segmented = self._segments(
            batch["shingles"].flatten().to_numpy().view(np.uint64), sizes
        )
        size = sizes[segmented.owner]
        required_steps = (
            self._max_difference(size, np.minimum(size, segmented.band_top)) + 1
        )
        segment_ids = np.concatenate(
            [np.arange(len(segmented.sums)), segmented.segment]
        )
        assignment_ids = lengths_to_segment_ids(segmented.counts)[segment_ids]
        return {
            "key": mix64(
                np.concatenate(
                    [
                        segmented.sums,
                        segmented.sums[segmented.segment] - segmented.shingles,
                    ]
                )
            ),
            "shortened": np.arange(len(segment_ids)) >= len(segmented.sums),
            "segment": ranges(0, segmented.counts)[segment_ids],
            "doc_id": batch["doc_id"].to_numpy()[segmented.owner][assignment_ids],
            "size": size[assignment_ids],
            "visitor": segmented.visitor[assignment_ids],
            "spare_steps": (2 * segmented.counts - required_steps)[assignment_ids],
        }

    @property
    def segments_per_shingle(self) -> Fraction:
        return (1 / self.threshold - 1) * _SEGMENT_COUNT_FACTOR

    def _max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two similar sets of these sizes."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return (size + other_size) * ratio.numerator // ratio.denominator

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in one flat array, and the shingle count per text."""
        words = WordSpans(TextBuffer(texts, fold_case=True))
        # Zero-pad each text so that a short one still yields a single shingle.
        padded_offsets = lengths_to_offsets(words.counts + self.shingle_words)
        tokens = np.zeros(padded_offsets[-1], np.uint64)
        tokens[ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        shingles = mix64(
            rolling_hashes(tokens, self.shingle_words)[
                ranges(padded_offsets[:-1], counts)
            ]
        )
        offsets = lengths_to_offsets(counts)
        for start, end in itertools.pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_mask = shingles != np.roll(shingles, 1)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return shingles[distinct_mask], sum_segments(distinct_mask, offsets)

    def _segments(self, shingles: np.ndarray, sizes: np.ndarray) -> _SegmentedSets:
        band_bounds = [0, 1]
        while band_bounds[-1] < sizes.max():
            band_bounds.append(
                math.ceil(band_bounds[-1] * max(_BAND_GROWTH, 1 / self.threshold))
            )
        band_bounds = np.array(band_bounds)
        non_empty = np.flatnonzero(sizes)
        band = np.searchsorted(band_bounds, sizes[non_empty])
        probes_lower_band = (
            band_bounds[band - 1] * self.threshold.denominator
            >= sizes[non_empty] * self.threshold.numerator
        )
        set_ids = np.concatenate([non_empty, non_empty[probes_lower_band]])
        band_top = band_bounds[np.concatenate([band, band[probes_lower_band] - 1])]
        counts = (
            band_top
            * self.segments_per_shingle.numerator
            // self.segments_per_shingle.denominator
            + 1
        )

        size = sizes[set_ids]
        assigned_shingles = shingles[ranges(lengths_to_offsets(sizes)[set_ids], size)]
        segment_ids = np.repeat(lengths_to_offsets(counts)[:-1], size) + hash_to_bucket(
            assigned_shingles, np.repeat(counts, size)
        )
        sums = (
            np.repeat(mix64(band_top), counts)
            + ranges(0, counts).astype(np.uint64) * GOLDEN_GAMMA
        )
        np.add.at(sums, segment_ids, assigned_shingles)
        return _SegmentedSets(
            set_ids,
            np.arange(len(set_ids)) >= len(non_empty),
            counts,
            band_top,
            sums,
            assigned_shingles,
            segment_ids,
        )


def _build_search_index(
    documents: DataFrame, shingle_words: int, threshold: float
) -> tuple[DataFrame, DataFrame, DataFrame, Fraction]:
    """Return the document-to-set mapping, the candidate sets, their posting lists, and the exact threshold."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    scheme = _SignatureScheme(
        shingle_words, Fraction(threshold).limit_denominator(10_000)
    )
    texts = documents.select(col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    members, corpus_stats = _group_identical_sets(texts, scheme)
    candidates = _find_candidate_sets(texts, members, corpus_stats, scheme)
    sets, metrics = materialize_with_metrics(
        candidates, shingles=F.sum(F.size("shingles"))
    )
    return (
        members,
        sets,
        _select_posting_lists(sets, metrics["shingles"], scheme),
        scheme.threshold,
    )


def _assign_component_labels(
    members: DataFrame, labels: DataFrame, labels_bytes: int
) -> DataFrame:
    """Join each document to its set's component label. An unlabelled set forms its own component."""
    labelled = broadcast_or_salted_join(
        members,
        labels.withColumnRenamed("node", "same_set_id"),
        ["same_set_id"],
        "left",
        labels_bytes,
    )
    return labelled.withColumns(
        {
            "n_shingles": col("size"),
            "component_id": coalesce("component", "same_set_id"),
        }
    )


def _group_identical_sets(
    texts: DataFrame, scheme: _SignatureScheme
) -> tuple[DataFrame, dict[str, float]]:
    """Return each document's set size, digest and ``same_set_id``, along with total set and shingle counts."""
    profiles = map_batches(
        texts,
        scheme.profiles,
        "doc_id bigint, size bigint, digest bigint, second_digest bigint",
    )
    largest_sets = profiles.groupBy("doc_id").agg(
        F.max(struct(*_SET_KEY_COLUMNS)).alias("set")
    )
    profiles, corpus_stats = materialize_with_metrics(
        largest_sets.select("doc_id", "set.*"), sets=count("*"), shingles=F.sum("size")
    )
    by_set = profiles.filter("size > 0").groupBy(*_SET_KEY_COLUMNS)
    duplicate_sets, size_bytes = settle_sized(
        by_set.agg(F.min("doc_id").alias("first"), count("*").alias("n")).filter(
            "n > 1"
        )
    )
    members = broadcast_or_salted_join(
        profiles, duplicate_sets, _SET_KEY_COLUMNS, "left", size_bytes
    )
    return (
        members.select(
            "doc_id", "size", "digest", coalesce("first", "doc_id").alias("same_set_id")
        ),
        corpus_stats,
    )


def _find_candidate_sets(
    texts: DataFrame,
    members: DataFrame,
    corpus_stats: dict[str, float],
    scheme: _SignatureScheme,
) -> DataFrame:
    """Return ``doc_id`` and ``shingles`` for the distinct sets that share enough segments to possibly have a link."""
    schema = "key bigint, doc_id bigint, visitor boolean, needed int"
    estimated_entries = 2 * (
        corpus_stats["shingles"] * scheme.segments_per_shingle + corpus_stats["sets"]
    )
    collisions = find_collisions(
        texts, scheme.census_entries, schema, estimated_entries
    )
    eligible = (
        collisions.groupBy("doc_id", "visitor", "needed")
        .count()
        .filter("count >= needed")
    )
    candidates = members.filter("doc_id = same_set_id").join(
        eligible, "doc_id", "left_semi"
    )
    candidates, size_bytes = settle_sized(
        candidates.select("doc_id", col("digest").alias("wanted"))
    )

    def compute_profiles(batch: pa.RecordBatch) -> Columns:
        return {**scheme.profiles(batch), "wanted": batch["wanted"]}

    schema = "doc_id bigint, shingles array<bigint>, digest bigint, wanted bigint"
    sets = map_batches(
        broadcast_or_salted_join(texts, candidates, ["doc_id"], "inner", size_bytes),
        compute_profiles,
        schema,
    ).filter("digest = wanted")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("digest"))
    return sets.withColumn("n", row_number).filter("n = 1").select("doc_id", "shingles")


def _select_posting_lists(
    sets: DataFrame, n_shingles: int, scheme: _SignatureScheme
) -> DataFrame:
    """Return ``list, doc_id, size, lookup`` rows: the posting lists each set probes, and the sets in those lists."""
    schema = "key bigint, shortened boolean, segment int, doc_id bigint, size int, visitor boolean, spare_steps int"
    estimated_entries = 2 * n_shingles * (1 + scheme.segments_per_shingle)
    entries = settle(
        find_collisions(
            sets, scheme.index_entries, schema, estimated_entries, passive="shortened"
        )
    )
    is_variant = col("shortened")
    indexed = entries.filter("NOT visitor")
    list_lengths = indexed.groupBy("key").agg(
        count_if(~is_variant).alias("wholes"), count_if(is_variant).alias("shorts")
    )

    # Keys are even, so the posting list id is key for full segments and key + 1 for deletion variants.
    def build_probe(step: int, in_variants: bool, cost: Column) -> Column:
        list_id = col("key") + int(in_variants)
        return struct(
            lit(step).alias("step"), list_id.alias("list"), cost.alias("cost")
        )

    n_exact_matches = col("wholes") - (~col("visitor")).cast("int")
    full_segment_probes = array(
        build_probe(1, False, n_exact_matches), build_probe(2, True, col("shorts"))
    )
    probes = inline(
        when(is_variant, array(build_probe(2, False, col("wholes")))).otherwise(
            full_segment_probes
        )
    )
    probe_costs = salted_join(entries, list_lengths, ["key"], "inner")
    probe_costs = probe_costs.select(
        "doc_id", "size", "visitor", "segment", "spare_steps", probes
    ).repartition("doc_id")

    # The cost of step 2 includes step 1. Drop the most expensive steps; steps with no row here have zero cost.
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("doc_id", "visitor", "segment").orderBy("step")
    )
    by_cost_desc = Window.partitionBy("doc_id", "visitor").orderBy(
        desc("total"), "segment", desc("step")
    )
    ranked = probe_costs.withColumn("total", cumulative_cost).withColumn(
        "rank", dense_rank().over(by_cost_desc)
    )
    lookups = settle(
        ranked.filter("rank > spare_steps AND cost > 0").select(
            "list", "doc_id", "size"
        )
    )

    postings = indexed.select(
        (col("key") + is_variant.cast("int")).alias("list"), "doc_id", "size"
    )
    postings = salted_join(
        postings, lookups.select("list").distinct(), ["list"], "left_semi"
    )
    return settle(
        postings.withColumn("lookup", lit(False)).unionByName(
            lookups.withColumn("lookup", lit(True))
        )
    )
