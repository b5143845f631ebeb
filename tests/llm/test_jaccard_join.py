"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
from fractions import Fraction

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    folded_words,
    ngrams,
    generate_words,
)
from tests.support.comparing import collect_rows, collect_sorted_values
from tickloom.llm import tiled_verification
from tickloom.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)


def build_shingle_sets(texts: list[str | None], width: int) -> list[set]:
    return [
        set(ngrams(words, width) or [tuple(words)] * bool(words))
        for words in map(folded_words, texts)
    ]


def brute_force_neighbor_counts(
    texts: list[str | None], width: int, threshold: float
) -> list[int]:
    sets = build_shingle_sets(texts, width)
    min_similarity = Fraction(str(threshold))
    return [
        sum(
            a is not b
            and not a.isdisjoint(b)
            and len(a & b) >= min_similarity * len(a | b)
            for b in sets
        )
        for a in sets
    ]


def brute_force_components(
    texts: list[str | None], width: int, threshold: float
) -> list[tuple[int, int, int]]:
    sets = build_shingle_sets(texts, width)
    min_similarity, labels = Fraction(str(threshold)), list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b]) if labels[a] != labels[b] else 0
        if overlap and overlap >= min_similarity * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in range(len(sets))]


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate texts above and below each threshold: varied lengths, a large cluster, a chain and chance matches."""
    variants = itertools.product(range(1, 130, 2), range(4))
    texts = [
        apply_random_edits(
            generate_words(size, size), 9 * size + n, size * n // 60 + n % 2
        )
        for size, n in variants
    ]
    texts += [
        apply_random_edits(generate_words(500, 120), seed, 1 + seed % 5)
        for seed in range(200)
    ]
    texts += [
        generate_words(501, 400)[start : start + 150] for start in range(0, 250, 6)
    ]
    texts += [
        generate_words(502, 300)[:length]
        for length in (60, 66, 74, 83, 104, 130, 163, 203, 254)
    ]
    texts += [
        generate_words(seed, 3 + seed % 20, vocabulary=2 + seed % 9)
        for seed in range(120)
    ]
    return (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS
        + ["", "TWO\tWords", "NAÏVE 東京 😀"]
    )


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5), (2, 1.0)]
)
def test_components_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(tiled_verification, "BLOCK_SETS", 4)
    texts = generate_near_duplicate_texts()
    components_df = jaccard_components(
        documents(spark, enumerate(texts)), width, threshold
    )
    assert collect_sorted_values(
        components_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(texts, width, threshold)


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"), [(3, 0.9, 256), (5, 0.8, 4)]
)
def test_link_counts_match_brute_force(
    spark, monkeypatch, width, threshold, block_sets
):
    monkeypatch.setattr(tiled_verification, "BLOCK_SETS", block_sets)
    texts = generate_near_duplicate_texts() + generate_near_duplicate_texts()[::3]
    links_df = jaccard_links(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])]),
        width,
        threshold,
    )
    components = brute_force_components(texts, width, threshold)
    link_counts = brute_force_neighbor_counts(texts, width, threshold)
    expected = [
        (*row, count) for row, count in zip(components, link_counts, strict=True)
    ]
    assert (
        collect_sorted_values(
            links_df, "doc_id", "n_shingles", "component_id", "n_links"
        )
        == expected
    )


def test_threshold_is_inclusive_for_all_set_sizes(spark, as_if_huge):
    texts = []
    for scale in [*range(1, 60), 20_000]:
        words = [f"{scale}.{n}" for n in range(10 * scale + 1)]
        texts += [
            words[: 5 * scale],
            words[: 4 * scale],
            words[5 * scale :],
            words[5 * scale : 9 * scale],
        ]
    components_df = jaccard_components(
        documents(spark, enumerate(map(" ".join, texts))), 1, 0.8
    )
    assert collect_sorted_values(components_df, "doc_id", "component_id") == [
        (n, n - (n % 4 == 1)) for n in range(len(texts))
    ]


def test_large_cluster_needs_linear_number_of_block_comparisons(spark, monkeypatch):
    pair_counts = []
    original_tiles = tiled_verification._tiles

    def tile_and_count(pairs_df):
        pair_counts.append(pairs_df.distinct().count())
        return original_tiles(pairs_df)

    monkeypatch.setattr(tiled_verification, "_tiles", tile_and_count)
    monkeypatch.setattr(tiled_verification, "BLOCK_SETS", 16)
    # Each near-duplicate matches the original but rarely matches another near-duplicate.
    texts = [
        " ".join(apply_random_edits(generate_words(1, 150), seed, 3 * (seed != 1234)))
        for seed in range(16 * 200)
    ]
    assert set(
        collect_sorted_values(
            jaccard_components(documents(spark, enumerate(texts))), "component_id"
        )
    ) == {0}
    assert sum(pair_counts) < 4 * 200


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(generate_words(1, 200))
    other_text = " ".join(generate_words(2, 200))
    docs = [
        (5, text),
        (-3, text + " more"),
        (-3, text + " more"),
        (None, other_text),
        (7, "short"),
        (7, other_text),
        (8, other_text),
    ]
    docs = documents(spark, [*docs, (9, None), (10, None)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_values(deduplicated_df, "doc_id", "text") == [
        (-3, text + " more"),
        (7, other_text),
        (9, None),
        (10, None),
    ]


def test_keeps_document_that_only_matches_a_discarded_row(spark):
    shared_text = " ".join(generate_words(1, 60))
    longer_text = "x" * 1000
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(1, shared_text), (1, longer_text), (2, shared_text)])
    )
    assert collect_sorted_values(deduplicated_df, "doc_id", "text") == [
        (1, longer_text),
        (2, shared_text),
    ]


@pytest.mark.parametrize("join", [jaccard_components, jaccard_links])
def test_empty_input_returns_no_rows(spark, join):
    assert collect_rows(join(documents(spark, []))) == []
