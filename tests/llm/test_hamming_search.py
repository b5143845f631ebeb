"""Tests for multi-index hashing against a brute-force scan of all codes."""

import random

import numpy as np
import pytest

from tests.llm.support import table
from tests.support.comparing import collect_rows, collect_sorted_values
from tickloom.llm import hamming_search
from tickloom.llm.hamming_search import (
    MultiIndex,
    find_nearest_neighbors,
    binary_quantise,
)

CODES_SCHEMA = "id bigint, code binary"
RESULT_COLUMNS = ("query_id", "rank", "distance", "neighbor_id")


def scan(queries, items, k) -> list[tuple]:
    def find_nearest(query: bytes) -> list[tuple[int, int]]:
        candidates = (
            (item_id, int.from_bytes(code))
            for item_id, code in items
            if len(code) == len(query)
        )
        return sorted(
            ((int.from_bytes(query) ^ code).bit_count(), item_id)
            for item_id, code in candidates
        )[:k]

    return sorted(
        (query_id, rank, *hit)
        for query_id, query in queries
        for rank, hit in enumerate(find_nearest(query), 1)
    )


@pytest.mark.parametrize(
    ("width", "size", "k"),
    [(1, 400, 7), (3, 300, 5), (8, 2000, 10), (16, 200, 3), (8, 2, 5)],
)
def test_index_matches_brute_force(width, size, k):
    codes = np.random.default_rng(width).integers(0, 256, (size, width), np.uint8)
    queries = np.concatenate([codes[:10], ~codes[:10]])
    distances, indices = MultiIndex(codes).nearest(queries, k)
    actual = [
        (query, rank + 1, distances[query, rank], indices[query, rank])
        for query, rank in np.ndindex(indices.shape)
    ]
    assert actual == scan(
        enumerate(map(bytes, queries)), list(enumerate(map(bytes, codes))), k
    )


def test_search_stops_once_radius_covers_nearest_neighbor(monkeypatch):
    codes = np.random.default_rng(1).integers(0, 256, (5000, 8), np.uint8)
    index, probes = MultiIndex(codes), []
    original_candidates = index._candidates
    monkeypatch.setattr(
        index,
        "_candidates",
        lambda *args: probes.append(args) or original_candidates(*args),
    )
    distances, _ = index.nearest(
        codes[:1] ^ np.array([7, 0, 0, 0, 3, 0, 0, 0], np.uint8), 1
    )
    assert (distances.item(), len(probes)) == (5, 6)


def test_sharded_search_matches_brute_force_on_skewed_codes(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "SHARD_CODES", 150)
    monkeypatch.setattr(hamming_search, "BLOCK_QUERIES", 20)
    rng = random.Random(1)
    items = [
        (item_id, rng.randbytes(4) if item_id % 3 else b"same")
        for item_id in range(-50, 850)
    ]
    neighbors_df = find_nearest_neighbors(
        table(spark, items[::20], CODES_SCHEMA), table(spark, items, CODES_SCHEMA), 6
    )
    assert collect_sorted_values(neighbors_df, *RESULT_COLUMNS) == scan(
        items[::20], items, 6
    )


def test_search_handles_edge_cases_and_empty_input(spark):
    valid_rows = [(1, b"ab"), (2, b"ac"), (3, b"abc")]
    rows = [*valid_rows, (1, b"ab"), (2, b"zz"), (None, b"ab"), (4, None), (5, b"")]
    neighbors_df = find_nearest_neighbors(
        table(spark, [*rows, (6, b"a")], CODES_SCHEMA),
        table(spark, [*rows, (7, b"abcd")], CODES_SCHEMA),
        5,
    )
    assert collect_sorted_values(neighbors_df, *RESULT_COLUMNS) == scan(
        valid_rows, valid_rows, 5
    )
    assert (
        collect_rows(
            find_nearest_neighbors(
                table(spark, valid_rows, CODES_SCHEMA), table(spark, [], CODES_SCHEMA)
            )
        )
        == []
    )
    assert (
        collect_rows(
            find_nearest_neighbors(
                table(spark, [], CODES_SCHEMA), table(spark, valid_rows, CODES_SCHEMA)
            )
        )
        == []
    )


def test_binary_quantise_encodes_signs(spark):
    vectors = [
        None,
        [],
        [1.0],
        [-1.0, 2.0, 0.0, None, float("nan"), float("inf"), -0.0, 1e-30, 5.0],
    ]
    codes_df = table(
        spark, enumerate(vectors), "id int, vector array<float>"
    ).withColumn("code", binary_quantise("vector"))
    assert collect_sorted_values(codes_df, "id", "code") == list(
        enumerate([None, None, b"\x80", b"\x45\x80"])
    )
