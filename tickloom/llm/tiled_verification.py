"""Verify set-similarity join candidates in tiles, without materialising a row per pair.

A large group of similar sets produces long posting lists, and every pair of its members is a candidate. Sets are
therefore grouped into *cells* by their longest posting list, and cells are split into *blocks* of bounded size.
A *tile* is one block plus a bounded subset of the lower-weight blocks that contain its candidates. One task compares
the sets in a tile exactly and emits only the edges needed to connect the matches.

First, the cell of each long posting list is compared with the list's *hub*, the member that appears in the most long
lists (for near-duplicates, their original). Any large group connected by this pass becomes its own cell and needs
no further internal comparisons, so its cost is linear. The number of tiles is quadratic only for a large group of
sets that are all candidates of each other but fall below the similarity threshold.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from tickloom.llm.graph import find_local_roots, find_connected_components
from tickloom.llm.lineage import settle, materialize_with_metrics, settle_sized
from tickloom.operators.skew import ROW_OVERHEAD_BYTES, broadcast_or_salted_join

# A block holds about BLOCK_SETS sets, or fewer if their total size reaches BLOCK_ELEMENTS.
BLOCK_SETS = 256
BLOCK_ELEMENTS = 1 << 17
# Target total weight of the blocks paired with a tile's anchor, measured in full blocks.
_BLOCKS_PER_TILE = 8


def find_similarity_components(
    sets: DataFrame, lists: DataFrame, threshold: Fraction
) -> tuple[DataFrame, int]:
    """Cluster sets that meet the Jaccard ``threshold``, in the output format of :func:`find_connected_components`.

    ``sets`` has ``doc_id`` and the distinct ``shingles``. ``lists`` holds the posting lists as
    ``list, doc_id, size, lookup``: a set that probes a list (``lookup``) is a candidate for every set indexed in it.
    """
    postings, members, size, num_long_lists = _assign_cells(lists)

    def join_assignments(df: DataFrame, assignments: DataFrame) -> DataFrame:
        return broadcast_or_salted_join(df, assignments, ["doc_id"], "inner", size)

    hub_labels = sets.limit(0).select("doc_id", "doc_id")
    if num_long_lists:
        assignments = _assign_blocks(members.filter("centrality IS NOT NULL"), size)
        hubs = _select_hubs(
            join_assignments(postings.filter("is_long AND NOT lookup"), assignments)
        )
        pairs = (
            assignments.select("block")
            .distinct()
            .join(hubs, col("block.cell.id") == col("list"))
        )
        assignments = assignments.select("doc_id", "block").union(
            hubs.select("doc_id", "other").distinct()
        )
        hub_labels, labels_size = _find_components(
            _compute_similarity_edges(
                join_assignments(sets, assignments), _tiles(pairs), threshold
            )
        )
        members = _isolate_large_groups(members, hub_labels, labels_size)
    assignments = _assign_blocks(members, size)
    tiles = _tiles(_candidate_pairs(join_assignments(lists, assignments)))
    return _find_components(
        _compute_similarity_edges(
            join_assignments(sets, assignments), tiles, threshold
        ).union(hub_labels)
    )


def count_similarity_links(
    sets: DataFrame, lists: DataFrame, threshold: Fraction
) -> tuple[DataFrame, int]:
    """Return ``node, component, links`` for each set that matches another, and the result's size in bytes.

    ``sets`` must also have ``copies``, the number of duplicates each set represents. ``links`` sums ``copies`` over a
    set's matches, which requires comparing every candidate pair, even within a group known to be connected.
    """

    def count_tile_links(tile: pa.Table) -> pa.Table:
        ids, copies, paired = (
            tile[name].to_numpy() for name in ("doc_id", "copies", "paired")
        )
        in_anchor = tile["in_anchor"].to_numpy()
        anchor_indices = np.flatnonzero(in_anchor)
        a, b = np.nonzero(
            _compare_to_anchors(
                tile["shingles"].combine_chunks(), anchor_indices, threshold
            )
        )
        is_valid_pair = paired[a] & (a != anchor_indices[b])
        a = a[is_valid_pair]
        b = anchor_indices[b[is_valid_pair]]
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, b, copies[a])
        # Pairs within the anchor block appear in both orders, so avoid counting them twice.
        np.add.at(links, a, copies[b] * ~in_anchor[a])
        return pa.table(
            {"a": ids, "b": ids[find_local_roots(len(ids), a, b)], "links": links}
        ).filter(links > 0)

    _, members, size, _ = _assign_cells(lists)
    assignments = _assign_blocks(members, size)
    lists, sets = (
        broadcast_or_salted_join(df, assignments, ["doc_id"], "inner", size)
        for df in (lists, sets)
    )
    tiles = _group_sets_by_tile(_tiles(_candidate_pairs(lists)), sets)
    tile_links = settle(
        tiles.applyInArrow(count_tile_links, "a bigint, b bigint, links bigint")
    )
    labels, _ = _find_components(
        tile_links.filter("a != b").select("a", "b").distinct()
    )
    totals = tile_links.groupBy(col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    return settle_sized(labels.join(totals, "node"))


def _assign_cells(lists: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
    """Assign each set to the cell of its longest posting list.

    Returns the postings with their list lengths, a table of each set's weight, cell and centrality, that table's
    size in bytes, and the number of long lists.
    """
    lists = lists.withColumn(
        "weight", greatest("size", lit(BLOCK_ELEMENTS // BLOCK_SETS))
    )
    is_long = col("length") > BLOCK_ELEMENTS
    lengths = (
        lists.filter("NOT lookup").groupBy("list").agg(F.sum("weight").alias("length"))
    )
    lengths, metrics = materialize_with_metrics(
        lengths, lists=count("*"), long_lists=count_if(is_long)
    )
    postings = broadcast_or_salted_join(
        lists, lengths, ["list"], "inner", metrics["lists"] * ROW_OVERHEAD_BYTES
    )
    members = postings.groupBy("doc_id").agg(
        F.max("weight").alias("weight"),
        _build_cell(F.max(struct("length", "list"))["list"], connected=False).alias(
            "cell"
        ),
        F.sum(when(is_long, expr("if(lookup, 0, length)"))).alias("centrality"),
    )
    return (
        postings.withColumn("is_long", is_long),
        *settle_sized(members, ROW_OVERHEAD_BYTES),
        metrics["long_lists"],
    )


def _build_cell(cell_id: Column, connected: bool) -> Column:
    return struct(cell_id.alias("id"), lit(connected).alias("connected"))


def _block(weight: Column, cell: Column, index: Column) -> Column:
    """Build a block struct, with ``weight`` first so that blocks sort by weight."""
    return struct(
        weight.cast("bigint").alias("weight"),
        cell.alias("cell"),
        index.cast("bigint").alias("number"),
    )


def _assign_blocks(members: DataFrame, size: int) -> DataFrame:
    """Hash-partition each cell into blocks, replacing each set's ``weight`` and ``cell`` with its ``block``."""
    cells = members.groupBy("cell").agg(F.sum("weight").alias("total"))
    num_blocks = ceil(col("total") / BLOCK_ELEMENTS)
    block = _block(
        ceil(col("total") / num_blocks),
        col("cell"),
        pmod(xxhash64("doc_id"), num_blocks),
    )
    assignments = broadcast_or_salted_join(
        members, cells, ["cell"], "inner", size
    ).withColumn("block", block)
    return settle(assignments.drop("weight", "cell", "total"))


def _isolate_large_groups(
    members: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    grouped = broadcast_or_salted_join(
        members, labels.toDF("doc_id", "group"), ["doc_id"], "left", size
    )
    grouped = grouped.withColumn("group", coalesce("group", "doc_id"))
    weights = grouped.groupBy("group").agg(F.sum("weight").alias("total"))
    large_groups, size = settle_sized(
        weights.filter(col("total") > BLOCK_ELEMENTS // 2)
    )
    cell = when(col("total").isNull(), col("cell")).otherwise(
        _build_cell(col("group"), connected=True)
    )
    return broadcast_or_salted_join(
        grouped, large_groups, ["group"], "left", size
    ).select("doc_id", "weight", cell.alias("cell"))


def _select_hubs(lists: DataFrame) -> DataFrame:
    """Select the highest-centrality set in each list and give it a zero-weight singleton block, ``other``."""
    hub_id = F.max(struct("centrality", xxhash64("list", "doc_id"), "doc_id"))["doc_id"]
    hubs = lists.groupBy("list").agg(hub_id.alias("doc_id"))
    return settle(
        hubs.withColumn(
            "other", _block(lit(0), _build_cell(col("doc_id"), connected=True), lit(0))
        )
    )


def _candidate_pairs(lists: DataFrame) -> DataFrame:
    """Pair blocks that probe a list with the blocks indexed in it, excluding pairs within a connected cell."""
    blocks = settle(lists.select("list", "lookup", "block").distinct())
    indexed_blocks = blocks.filter("NOT lookup").select(
        "list", "block.cell", col("block").alias("other")
    )
    # Join to the cells first so that block pairs within a connected cell are never generated.
    candidate_cells = blocks.filter("lookup").join(
        indexed_blocks.select("list", "cell").distinct(), "list"
    )
    cells_to_compare = candidate_cells.filter(
        "NOT (cell.connected AND cell = block.cell)"
    )
    return cells_to_compare.join(indexed_blocks, ["list", "cell"]).select(
        "block", "other"
    )


def _tiles(pairs: DataFrame) -> DataFrame:
    """Assign block pairs to tiles as ``anchor, portion, block, paired``. A pair's higher-weight block is its anchor.

    An anchor appears in all of its tiles, but is ``paired`` with itself in at most one.
    """
    ordered = pairs.selectExpr(
        "greatest(block, other) AS anchor", "least(block, other) AS block"
    )
    pairs, size = settle_sized(ordered.distinct())
    num_tiles = (
        floor(F.sum("block.weight") / (_BLOCKS_PER_TILE * BLOCK_ELEMENTS)) + 1
    ).alias("portions")
    pairs = broadcast_or_salted_join(
        pairs, pairs.groupBy("anchor").agg(num_tiles), ["anchor"], "inner", 2 * size
    )
    tile_index = pmod(xxhash64("block"), col("portions")).alias("portion")
    tile_blocks = pairs.select(
        "anchor",
        tile_index,
        posexplode(array("anchor", "block")).alias("side", "block"),
    )
    return tile_blocks.groupBy("anchor", "portion", "block").agg(
        (F.max("side") == 1).alias("paired")
    )


def _group_sets_by_tile(tiles: DataFrame, sets: DataFrame) -> GroupedData:
    """Join sets to their tiles and group them by tile."""
    tile_sets = (
        tiles.join(sets, "block")
        .withColumn("in_anchor", col("block") == col("anchor"))
        .drop("block")
    )
    return tile_sets.groupBy("anchor", "portion")


def _compute_similarity_edges(
    sets: DataFrame, tiles: DataFrame, threshold: Fraction
) -> DataFrame:
    def compute_tile_edges(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        anchor_indices = np.flatnonzero(tile["in_anchor"].to_numpy())
        a, b = np.nonzero(
            _compare_to_anchors(
                tile["shingles"].combine_chunks(), anchor_indices, threshold
            )
        )
        roots = ids[find_local_roots(len(ids), a, anchor_indices[b])]
        return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})

    return _group_sets_by_tile(tiles, sets).applyInArrow(
        compute_tile_edges, "a bigint, b bigint"
    )


def _compare_to_anchors(
    sets: pa.ListArray, anchor_indices: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix (sets by anchors) marking the pairs that meet the Jaccard ``threshold``."""
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    vocabulary, element_ids = np.unique(
        sets.take(anchor_indices).flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(vocabulary), len(anchor_indices)), bool)
    membership[element_ids, lengths_to_segment_ids(sizes[anchor_indices])] = True

    overlap = np.empty((len(sets), len(anchor_indices)), np.int64)
    for row, elements in enumerate(
        np.split(sets.flatten().to_numpy(), lengths_to_offsets(sizes)[1:-1])
    ):
        positions = np.searchsorted(vocabulary, elements) % len(vocabulary)
        overlap[row] = membership[positions[vocabulary[positions] == elements]].sum(
            axis=0, dtype=np.int32
        )
    return (
        overlap * threshold.denominator
        >= (sizes[:, None] + sizes[anchor_indices] - overlap) * threshold.numerator
    )


def _find_components(edges: DataFrame) -> tuple[DataFrame, int]:
    edges, metrics = materialize_with_metrics(edges, edges=count("*"))
    return find_connected_components(edges, metrics["edges"])
