"""Tests for finding the temperature exponent by bisection and sampling to the resulting source weights."""

import math
import random
from collections import Counter

import pytest

from tests.llm.support import table
from tests.support.comparing import (
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
)
from tickloom.llm.mixing import mix_sources, temperature_weights

DOCUMENTS_SCHEMA = "doc_id bigint, source string, n_tokens bigint"
SOURCES = ["large"] * 3000 + ["medium"] * 600 + [None] * 200 + ["small"] * 50
ROWS = [
    (doc_id, source, random.Random(doc_id).randint(1, 200))
    for doc_id, source in enumerate(SOURCES)
]
TOKENS_BY_SOURCE = {
    source: sum(row[2] for row in ROWS if row[1] == source) for source in set(SOURCES)
}
TOTAL_TOKENS = sum(TOKENS_BY_SOURCE.values())


def compute_weights(
    spark, target_entropy: float, max_epochs: float, budget: float = 1.0
) -> list[dict]:
    weights = collect_rows(
        temperature_weights(
            table(spark, ROWS, DOCUMENTS_SCHEMA), target_entropy, max_epochs, budget
        )
    )
    powers = [TOKENS_BY_SOURCE[row["source"]] ** row["exponent"] for row in weights]
    assert [row["weight"] for row in weights] == pytest.approx(
        [power / sum(powers) for power in powers]
    )
    return weights


def test_exponent_achieves_target_entropy(spark):
    entropy = -sum(
        row["weight"] * math.log(row["weight"])
        for row in compute_weights(spark, 0.9, 100)
    )
    assert entropy == pytest.approx(0.9 * math.log(4), abs=1e-4)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    assert (
        2.999
        < max(
            row["quota"] / row["tokens"]
            for row in compute_weights(spark, 1.0, 3, budget=0.5)
        )
        <= 3
    )


def test_entropy_extremes_give_proportional_and_uniform_weights(spark):
    assert compute_weights(spark, 0.1, 100)[0]["exponent"] == 1
    assert compute_weights(spark, 1.0, 100)[0]["weight"] == pytest.approx(
        0.25, abs=1e-4
    )


def test_sampling_fills_quotas_evenly_and_tracks_progress(spark, either_size):
    input_df = table(spark, ROWS, DOCUMENTS_SCHEMA)
    sampled = collect_rows(mix_sources(input_df, 0.9, 100))
    for source, n_tokens in TOKENS_BY_SOURCE.items():
        source_rows = sorted(
            (row for row in sampled if row["source"] == source),
            key=lambda row: row["progress"],
        )
        quota = round(source_rows[0]["weight"] * TOTAL_TOKENS)
        cumulative_tokens = 0
        for row in source_rows:
            assert row["progress"] == pytest.approx(cumulative_tokens / quota)
            cumulative_tokens += row["n_tokens"]
        assert abs(cumulative_tokens - quota) <= 100
        copy_counts = Counter(row["doc_id"] for row in source_rows)
        assert {copy_counts[row[0]] for row in ROWS if row[1] == source} == {
            quota // n_tokens,
            quota // n_tokens + 1,
        }
    assert_same_rows(mix_sources(input_df.repartition(5), 0.9, 100), sampled)


def test_different_seeds_sample_different_documents(spark):
    input_df = table(spark, ROWS, DOCUMENTS_SCHEMA)
    first_ids, second_ids = (
        collect_sorted_values(mix_sources(input_df, budget=0.2, seed=n), "doc_id")
        for n in (1, 2)
    )
    assert len(set(first_ids) & set(second_ids)) < 0.5 * len(first_ids)


def test_mixing_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (1, "b", 2),
        (2, "a", None),
        (3, "a", 0),
        (None, "a", 9),
        (4, "a", 10**12),
    ]
    assert collect_sorted_values(
        mix_sources(table(spark, rows, DOCUMENTS_SCHEMA)), "doc_id", "epoch", "weight"
    ) == [(1, 0, 1), (4, 0, 1)]
    assert collect_rows(mix_sources(table(spark, [], DOCUMENTS_SCHEMA))) == []


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="budget"):
        temperature_weights(
            table(spark, ROWS, DOCUMENTS_SCHEMA), 0.9, max_epochs=2, budget=3
        )
