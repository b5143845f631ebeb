"""Tests for best-fit bin packing against a brute-force search, and for per-bin constraints."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import table
from tests.support.comparing import (
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
)
from tickloom.llm import packing
from tickloom.llm.packing import pack_best_fit, pack_documents, pack_tokens

DOCUMENTS_SCHEMA = "doc_id bigint, n_tokens int, source string, cluster bigint"
TOKENS_SCHEMA = "doc_id bigint, tokens array<int>, source string, cluster bigint"
LABELS = st.none() | st.integers(0, 3)


@given(
    st.lists(st.tuples(st.integers(1, 12), LABELS, LABELS), min_size=1, max_size=40),
    st.none() | st.integers(1, 3),
)
def test_best_fit_matches_brute_force(pieces, max_per_source):
    bins, expected = [], []
    for size, source, cluster in pieces:
        candidate_bins = [
            (-used, bin_id)
            for bin_id, bin_pieces in enumerate([*bins, []])
            if (used := sum(piece[0] for piece in bin_pieces)) + size <= 12
            and (cluster is None or all(piece[2] != cluster for piece in bin_pieces))
            and (
                source is None
                or max_per_source is None
                or sum(piece[1] == source for piece in bin_pieces) < max_per_source
            )
        ]
        used, bin_id = min(candidate_bins)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -used))
    assert list(pack_best_fit(*zip(*pieces), 12, max_per_source)) == expected


def test_packing_fills_bins_respects_constraints_and_covers_each_token_once(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "SHARD_PIECES", 1000)
    rng = random.Random(1)
    sizes = [int(rng.lognormvariate(4.5, 1)) + 1 for _ in range(4000)]
    rows = [
        (n, size, f"s{n % 17 * (n % 3 > 0)}", n * (n % 10 > 0))
        for n, size in enumerate(sizes)
    ]
    input_df = table(spark, rows, DOCUMENTS_SCHEMA)
    packed = collect_rows(pack_documents(input_df, capacity=512, max_per_source=3))
    bins = defaultdict(list)
    pieces_by_doc = defaultdict(list)
    for piece in sorted(packed, key=lambda piece: piece["bin_offset"]):
        assert piece["bin_offset"] == sum(
            previous["n_tokens"] for previous in bins[piece["bin_id"]]
        )
        assert piece["bin_offset"] + piece["n_tokens"] <= 512
        bins[piece["bin_id"]].append(piece)
        pieces_by_doc[piece["doc_id"]].append((piece["doc_offset"], piece["n_tokens"]))
    for bin_pieces in bins.values():
        assert len({piece["cluster"] for piece in bin_pieces}) == len(bin_pieces)
        assert max(Counter(piece["source"] for piece in bin_pieces).values()) <= 3
    for doc_id, n_tokens, _, _ in rows:
        assert sorted(pieces_by_doc[doc_id]) == [
            (start, min(512, n_tokens - start)) for start in range(0, n_tokens, 512)
        ]
    assert sum(row[1] for row in rows) > 0.97 * 512 * len(bins)
    assert_same_rows(
        pack_documents(input_df.repartition(5), capacity=512, max_per_source=3), packed
    )


def test_packing_handles_duplicate_count_exceeding_shard_size(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 10)
    packed_df = pack_documents(table(spark, [(1, 4, "a", 1)] * 35, DOCUMENTS_SCHEMA))
    assert (
        collect_sorted_values(packed_df, "copy") == list(range(35))
        and len(set(collect_sorted_values(packed_df, "bin_id"))) == 35
    )


def test_packing_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, 4, "a", 1),
        (1, 4, "a", 1),
        (2, None, "a", 2),
        (3, 0, None, None),
        (4, -1, "a", 4),
    ]
    rows += [(None, 3, None, None), (5, 3, None, None), (6, 20, "b", 6)]
    packed_df = pack_documents(table(spark, rows, DOCUMENTS_SCHEMA), capacity=10)
    assert collect_sorted_values(
        packed_df, "doc_id", "copy", "piece", "n_tokens", "bin_id", "bin_offset"
    ) == [
        (None, 0, 0, 3, 2, 7),
        (1, 0, 0, 4, 2, 0),
        (1, 1, 0, 4, 3, 0),
        (2, 0, 0, 0, None, None),
        (3, 0, 0, 0, None, None),
        (4, 0, 0, 0, None, None),
        (5, 0, 0, 3, 2, 4),
        (6, 0, 0, 10, 0, 0),
        (6, 0, 1, 10, 1, 0),
    ]
    assert collect_sorted_values(
        pack_documents(table(spark, rows[2:3], DOCUMENTS_SCHEMA)), "doc_id", "bin_id"
    ) == [(2, None)]
    assert collect_rows(pack_documents(table(spark, [], DOCUMENTS_SCHEMA))) == []


def test_pack_tokens_emits_each_piece_exactly_once(spark, either_size):
    rng = random.Random(2)
    rows = [
        (n, rng.choices(range(999), k=rng.randint(1, 80)), f"s{n % 3}", n % 50)
        for n in range(200)
    ]
    rows += [rows[0]] * 200 + [
        (1, [7] * 5, "other", None),
        (None, [1, 2], None, None),
        (300, [*range(9000)], "a", 60),
    ]
    empty_docs = [(400, None, "a", 1), (401, [], "a", 1)]
    piece_counts = Counter()
    for row in pack_tokens(
        table(spark, rows + empty_docs, TOKENS_SCHEMA), capacity=32
    ).collect():
        assert row.starts[0] == 0 and len(row.tokens) <= 32
        pieces = (
            tuple(row.tokens[start:end]) for start, end in pairwise([*row.starts, None])
        )
        piece_counts.update(zip(row.doc_ids, pieces, strict=True))
    expected = (
        (doc_id, tuple(tokens[offset : offset + 32]))
        for doc_id, tokens, *_ in rows
        for offset in range(0, len(tokens), 32)
    )
    assert piece_counts == Counter(expected)
    assert (
        collect_rows(pack_tokens(table(spark, empty_docs, TOKENS_SCHEMA)))
        == collect_rows(pack_tokens(table(spark, [], TOKENS_SCHEMA)))
        == []
    )
