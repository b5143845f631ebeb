"""Test compact windows and substring deduplication against brute-force searches."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    folded_words,
    ngrams,
    generate_words,
    split_words,
)
from tests.support.comparing import collect_rows, collect_sorted_values
from tickloom.llm import substring_dedup
from tickloom.llm.arrays import lengths_to_offsets
from tickloom.llm.substring_dedup import (
    PassageSearchConfig,
    cartesian_windows,
    remove_repeated_passages,
)


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=25), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_each_long_range_maps_to_one_window_with_its_min_hash(sequences, min_width):
    hashes = np.array(sum(sequences, []), np.uint64)
    offsets = lengths_to_offsets([len(seq) for seq in sequences])
    windows = cartesian_windows(hashes, offsets[:-1], offsets[1:], min_width).T.tolist()
    for tree, (start, end) in enumerate(zip(offsets, offsets[1:])):
        for lo, hi in (
            (lo, hi)
            for lo in range(start, end)
            for hi in range(lo + min_width, end + 1)
        ):
            covering_windows = [
                (t, hashes[node])
                for t, node, left, right in windows
                if left <= lo <= node < hi <= right
            ]
            assert covering_windows == [(tree, hashes[lo:hi].min())]


def test_identical_hashes_do_not_inflate_window_count():
    assert (
        cartesian_windows(
            np.zeros(100_000, np.uint64), np.array([0]), np.array([100_000]), 50
        ).shape[1]
        < 4500
    )


def get_removed_positions(row: dict) -> set[int]:
    return {
        pos
        for passage in row["removed"]
        for pos in range(passage["start"], passage["end"])
    }


@pytest.mark.parametrize("threshold", [1.0, 0.8])
def test_removes_all_exact_duplicates_among_many_shared_phrases(spark, threshold):
    rng = random.Random(3)
    phrases = [generate_words(seed, 3 + seed) for seed in range(12)]
    texts = [
        sum(
            (
                rng.choice([*phrases, generate_words(rng.random(), 2)])
                for _ in range(12)
            ),
            [],
        )
        for _ in range(150)
    ]
    config = PassageSearchConfig(min_words=20, shingle_words=3, threshold=threshold)
    result_df = remove_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts))), config
    )
    seen = set()
    for words, row in zip(
        texts, collect_rows(result_df.orderBy("doc_id")), strict=True
    ):
        duplicate_positions = {
            pos + n
            for pos, passage in enumerate(ngrams(words, 20))
            if passage in seen
            for n in range(20)
        }
        seen.update(ngrams(words, 20))
        assert duplicate_positions <= get_removed_positions(row)
        assert split_words(row["text"]) == [
            word
            for pos, word in enumerate(words)
            if pos not in get_removed_positions(row)
        ]
        for passage in row["removed"]:
            passage_shingles = set(ngrams(words[passage["start"] : passage["end"]], 3))
            source_shingles = set(ngrams(texts[passage["source_id"]], 3))
            assert (
                passage["source_id"] < row["doc_id"]
                and passage["end"] - passage["start"] >= 20
            )
            assert len(passage_shingles & source_shingles) >= 0.8 * len(
                passage_shingles
            )


def test_removes_injected_duplicates_and_preserves_unique_text(spark, either_size):
    texts, expected_counts = [], []
    for seed in range(60):
        passage = generate_words(seed, (49, 50, 51, 160)[seed % 4])
        duplicate = [word.upper() for word in passage]
        if len(passage) > 100:
            duplicate[40], duplicate[80:80], duplicate[120:121] = (
                "replaced",
                ["inserted"],
                [],
            )
        texts.append(
            generate_words(seed + 100, 30) + passage + generate_words(seed + 200, 7)
        )
        texts.append(
            generate_words(seed + 300, seed)
            + duplicate
            + generate_words(seed + 400, 60)
        )
        long_enough = len(passage) >= 50
        expected_counts += [
            (len(passage) * long_enough, 0),
            (len(duplicate) * long_enough, len(duplicate) * long_enough),
        ]
    result = remove_repeated_passages(documents(spark, enumerate(map(" ".join, texts))))
    result = [
        row[1:]
        for row in collect_sorted_values(
            result, "doc_id", "n_repeated_words", "n_removed_words"
        )
    ]
    assert all(
        actual == expected
        for actual, expected in zip(result, expected_counts, strict=True)
        if expected[0] < 100
    )
    near_dup_counts = [
        actual[1]
        for actual, expected in zip(result, expected_counts)
        if expected[1] > 100
    ]
    assert max(near_dup_counts) == 160 and sum(near_dup_counts) >= 0.95 * 160 * len(
        near_dup_counts
    )


def replaced(words: list[str], positions: range | list[int], prefix: str) -> list[str]:
    return [
        f"{prefix}{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def test_earlier_partial_matches_do_not_mask_source_passage(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "BLOCK_WORDS", 256)
    # Synthetic passages, deliberately perturbed for this test.
    distractors, pairs = [], []
    for seed in range(30):
        passage = generate_words(seed, 80)
        excerpts = [passage[start : start + 35] for start in (0, 22, 45)]
        partial_matches = (
            excerpts,
            [passage[18:62]],
            [replaced(passage, range(8, 80, 20), "loose")],
        )[seed % 3]
        distractors += [
            generate_words(-1000 * seed - n - 100, 30) + words
            for n, words in enumerate(partial_matches * 3)
        ]
        pairs += [passage, replaced(passage, [40], "changed")]

    def collect_removed_positions(texts: list[list[str]]) -> list[set[int]]:
        result_df = remove_repeated_passages(
            documents(spark, enumerate(map(" ".join, texts)))
        )
        return [
            get_removed_positions(row)
            for row in collect_rows(result_df.orderBy("doc_id"))[-len(pairs) :]
        ]

    baseline = collect_removed_positions(pairs)
    with_distractors = collect_removed_positions(distractors + pairs)
    assert not any(with_distractors[::2])
    assert all(
        before <= after
        for before, after in zip(baseline, with_distractors, strict=True)
    )
    assert sum(map(len, with_distractors)) >= 0.98 * 30 * 80


def generate_near_duplicates(count: int) -> list[list[str]]:
    """Generate synthetic passages and their near-duplicates, preceded by excerpts that mask the source passages."""
    passages = [generate_words(seed, 80) for seed in range(count)]
    excerpts = [
        generate_words(-seed - 100, 30) + passage[18:62]
        for seed, passage in enumerate(passages * 3)
    ]
    return (
        excerpts
        + passages
        + [replaced(passage, [40], "changed") for passage in passages]
    )


def test_deletes_intermediate_checkpoints_before_result_is_read(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    result_df = remove_repeated_passages(
        documents(spark, enumerate([" ".join(generate_words(1, 60))] * 2))
    )
    assert (
        len(
            {
                file.parent
                for file in set(checkpoint_dir.rglob("part-*")) - existing_files
            }
        )
        == 1
    )
    assert collect_sorted_values(result_df, "doc_id", "n_removed_words") == [
        (0, 0),
        (1, 60),
    ]


def test_batched_shuffle_matches_unbatched_result(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_WORDS", 256)
    documents_df = documents(
        spark, enumerate(map(" ".join, generate_near_duplicates(30)))
    )
    unbatched_rows = collect_rows(
        remove_repeated_passages(documents_df).orderBy("doc_id")
    )
    batch_sizes = []
    iter_batches = substring_dedup._waves

    def record_batch_sizes(*tables):
        for batch_df in iter_batches(*tables):
            batch_sizes.append(batch_df.count())
            yield batch_df

    monkeypatch.setattr(substring_dedup, "_waves", record_batch_sizes)
    monkeypatch.setattr(substring_dedup, "WAVE_FACTOR", 0)
    monkeypatch.setattr(substring_dedup, "WAVE_WORDS", 5000)
    assert (
        collect_rows(remove_repeated_passages(documents_df).orderBy("doc_id"))
        == unbatched_rows
    )
    assert len(batch_sizes) > 2 and 0 < max(batch_sizes) <= 0.6 * sum(batch_sizes)


def get_probe_shingles(
    shingles: np.ndarray,
    retained: np.ndarray,
    levels: np.ndarray,
    config: PassageSearchConfig,
) -> tuple[set, int]:
    probes, min_matches = substring_dedup._select_probes(
        shingles, np.ones(len(shingles), bool), retained, levels, config
    )
    return set(shingles[probes].tolist()), min_matches


def test_short_runs_of_frequent_words_are_probed_by_rare_boundary_shingles():
    words = np.repeat([1, 2, 3, 4], 30).tolist()
    shingles = np.array(
        [int("".join(map(str, shingle))) for shingle in ngrams(words, 5)], np.uint64
    )
    is_frequent = shingles % 11111 == 0
    probes, _ = get_probe_shingles(
        shingles, np.ones(len(words), bool), is_frequent * 10, PassageSearchConfig()
    )
    assert probes and probes.isdisjoint(shingles[is_frequent].tolist())


@given(
    st.lists(
        st.tuples(st.integers(0, 12), st.integers(1, 4), st.booleans()),
        min_size=6,
        max_size=14,
    ),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_probe_selection_has_no_false_negatives(runs, threshold):
    values, run_lengths, retained = zip(*runs, strict=True)
    shingles = np.repeat(values, run_lengths).astype(np.uint64)
    retained = np.repeat(retained, run_lengths)
    config = PassageSearchConfig(min_words=6, shingle_words=1, threshold=threshold)
    probes, min_matches = get_probe_shingles(shingles, retained, shingles % 3, config)
    for start, end in (
        (start, end) for end in range(len(shingles) + 1) for start in range(end - 5)
    ):
        passage = set(shingles[start:end].tolist())
        endpoints = set(shingles[[start, end - 1]].tolist())
        if retained[start:end].any() and len(endpoints & probes) < min_matches:
            max_overlap = len(passage - probes) + min(
                min_matches - 1, len(passage & probes)
            )
            assert max_overlap / len(passage) < threshold


def test_handles_edge_case_duplicate_and_long_documents(spark):
    passage = " ".join(generate_words(1, 60))
    long_text = " ".join(generate_words(2, 100_000))
    rows = [
        (20, f"é {passage}\nend"),
        (21, f"ü\n{passage} tail 😀"),
        (None, passage),
        (22, long_text),
        (23, f"{long_text} more"),
    ]
    rows += [
        rows[0],
        rows[1],
        (21, "another text"),
        (24, "la " * 3000),
        (25, "la " * 70),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    deduplicated_texts = {rows[1][1]: "ü\ntail 😀", rows[4][1]: "more", "la " * 70: ""}
    actual = collect_rows(remove_repeated_passages(documents(spark, rows)))
    expected = [
        (doc_id, deduplicated_texts.get(text, text), len(folded_words(text)))
        for doc_id, text in rows
    ]
    assert Counter(
        (row["doc_id"], row["text"], row["n_words"]) for row in actual
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_passages(documents(spark, []))) == []
