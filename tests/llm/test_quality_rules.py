"""Test repetition metrics against a reference implementation, and check quality filter decisions."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    ngrams,
    generate_words,
    split_words,
)
from tests.support.comparing import collect_rows, collect_sorted_values
from tickloom.llm.quality_rules import (
    filter_by_quality,
    measure_repetition,
    build_quality_report,
)
from tickloom.llm.texts import TextBuffer, WordSpans

NGRAM_SIZES = (3, 5, 7, 10)
TEXT_FRAGMENTS = ["a ", "a ", "bé ", "#\n", "\n", "\r", "a\n"]


def compute_reference_metrics(text: str | None) -> dict:
    words = split_words(text)
    word_chars = sum(map(len, words))
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    trigram_counts = Counter(ngrams(words, 3))
    repeated_positions = {
        pos + n
        for pos, gram in enumerate(ngrams(words, 3))
        if trigram_counts[gram] > 1
        for n in range(3)
    }
    dup_line_chars = sum(
        (count - 1) * len("".join(split_words(line)))
        for line, count in line_counts.items()
    )
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "n_repeat_words": len(repeated_positions),
        "line_coverage": dup_line_chars / (word_chars or 1),
    }
    for size in NGRAM_SIZES:
        first_seen = {}
        dup_starts = [
            pos
            for pos, gram in enumerate(ngrams(words, size))
            if first_seen.setdefault(gram, pos) < pos
        ]
        covered = {pos + n for pos in dup_starts for n in range(size)}
        metrics[f"ngram_coverage_{size}"] = sum(len(words[pos]) for pos in covered) / (
            word_chars or 1
        )
    return metrics


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join), min_size=1
    )
)
def test_repetition_metrics_match_reference(texts):
    words = WordSpans(TextBuffer(pa.array(texts)))
    metrics = measure_repetition(words, words.hashes(), NGRAM_SIZES)
    for index, text in enumerate(texts):
        assert {
            name: values[index] for name, values in metrics.items()
        } == pytest.approx(compute_reference_metrics(text))


def test_handles_edge_case_duplicate_and_long_documents(spark):
    long_text = " ".join(generate_words(1, 120_000) + generate_words(1, 40))
    texts = {None: "no id", **dict(enumerate([*EDGE_CASE_TEXTS, long_text]))}
    report = collect_rows(
        build_quality_report(documents(spark, [*texts.items(), (3, texts[3])]))
    )
    assert len(report) == len(texts) + 1
    for row in report:
        expected = compute_reference_metrics(texts[row["doc_id"]])
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert (
            row["kept"]
            == (not row["base_failed"])
            == (texts[row["doc_id"]] == long_text)
        )


def test_flags_and_filters_low_quality_documents(spark):
    half_repeated = (
        generate_words(1, 25) + generate_words(2, 50) + generate_words(1, 25)
    )
    long_line = " ".join(word * 9 for word in generate_words(3, 2))
    cases = [
        (generate_words(1, 49), True, False),
        (generate_words(1, 50), False, True),
        (half_repeated, False, True),
        (half_repeated[:30] + half_repeated[31:], True, False),
        ([f"{word}###" for word in generate_words(1, 80)], False, False),
        (generate_words(1, 60) + [f"\n{long_line}\n"] * 5, False, False),
        (
            generate_words(1, 60) + [word * 12 for word in generate_words(2, 12)] * 2,
            False,
            False,
        ),
    ]
    documents_df = documents(spark, enumerate(" ".join(words) for words, _, _ in cases))
    flags = collect_sorted_values(
        build_quality_report(documents_df), "doc_id", "base_failed", "kept"
    )
    assert flags == [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    filtered_df = filter_by_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert collect_sorted_values(filtered_df, "doc_id", "kept") == [
        (1, "extra"),
        (2, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(build_quality_report(documents(spark, []))) == []
