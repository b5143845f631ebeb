"""Tests for tokenization, hashing, the packed shuffle and connected components."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count, create_map, lit
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, table, split_words
from tests.support.comparing import collect_sorted_values
from tickloom.llm import collisions, graph
from tickloom.llm.arrays import mix64, slice_by_weight
from tickloom.llm.tables import deduplicate_by_doc_id
from tickloom.llm.texts import TextBuffer, WordSpans
from tickloom.llm.tokens import token_count, token_ids, word_count


@given(st.lists(st.none() | st.text("ab\x00é😀 \n\t\x1c\xa0", max_size=40), min_size=2))
def test_word_spans_count_words_and_hash_without_collisions(texts):
    spans = WordSpans(TextBuffer(pa.array(texts, pa.string())[1:]))
    expected = [split_words(text) for text in texts[1:]]
    assert spans.counts.tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    hashes = spans.hashes().tolist()
    assert (
        len(set(all_words))
        == len(set(hashes))
        == len(set(zip(all_words, hashes, strict=True)))
    )


def test_word_hash_depends_on_block_order():
    blocks = ["a" * 8, "b" * 8]
    texts = [
        "".join(blocks[mask >> bit & 1] for bit in range(8)) for mask in range(256)
    ]
    assert len(set(WordSpans(TextBuffer(pa.array(texts))).hashes().tolist())) == 256


def test_slice_by_weight_respects_limit_and_isolates_oversized_elements():
    assert list(slice_by_weight(np.array([2, 2, 9, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_word_count_handles_edge_cases(spark):
    counts_df = documents(spark, enumerate(EDGE_CASE_TEXTS)).withColumn(
        "words", word_count("text")
    )
    assert collect_sorted_values(counts_df, "doc_id", "words") == [
        (n, len(split_words(text))) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_tokens_match_reference_tokenizer(spark):
    vocab_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    reference_tokenizer = Tokenizer.from_file(f"{vocab_path}.json")
    reference_tokenizer.encode_special_tokens = True
    texts = [*EDGE_CASE_TEXTS, "It's 2024: <|endoftext|>"]
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    encoded_df = documents(spark, enumerate(texts)).withColumn(
        "tokens", token_ids("text", f"{vocab_path}.tiktoken")
    )
    assert [row["tokens"] for row in encoded_df.orderBy("doc_id").collect()] == expected
    input_df = documents(spark, enumerate([*texts, " " * 2_000_000]))
    counts_df = input_df.withColumn(
        "tokens", token_count("text", f"{vocab_path}.tiktoken")
    )
    assert collect_sorted_values(counts_df, "doc_id", "tokens") == list(
        enumerate([*map(len, expected), 2_000_000])
    )


def test_deduplicate_by_doc_id_is_order_independent(spark, either_size):
    rows = [
        *((1, "tied", source) for source in "abc"),
        (1, None, "d"),
        (2, "alone", None),
        *[(None, "x", "e")] * 2,
    ]
    schema = "doc_id bigint, text string, source string"
    tags = create_map(lit("a"), "text")
    input_df, reversed_df = (
        table(spark, rows[::step], schema).coalesce(1).withColumn("tags", tags)
        for step in (1, -1)
    )
    result_df = deduplicate_by_doc_id(input_df)
    reversed_result_df = deduplicate_by_doc_id(reversed_df)
    assert result_df.dtypes == input_df.dtypes
    assert Counter(collect_sorted_values(result_df, "doc_id", "text")) == Counter(
        [(1, "tied"), (2, "alone"), (None, "x")]
    )
    assert collect_sorted_values(
        result_df, "doc_id", "source"
    ) == collect_sorted_values(reversed_result_df, "doc_id", "source")


def _build_entries(batch):
    columns = {
        name: batch[name].to_numpy(zero_copy_only=False)
        for name in ("id", "value", "passive")
    }
    return {"key": mix64(columns["value"]), **columns}


_ENTRY_SCHEMA = "key bigint, id bigint, value bigint, passive boolean"


@pytest.mark.parametrize("fan_out", [4096, 4])
def test_collisions_require_at_least_one_active_entry(spark, monkeypatch, fan_out):
    monkeypatch.setattr(collisions, "FAN_OUT", fan_out)
    monkeypatch.setattr(collisions, "ENTRIES_AT_ONCE", 100)
    rng = random.Random(1)
    rows = [
        (entry_id, rng.randrange(2000) * (entry_id % 3 > 0), rng.random() < 0.5)
        for entry_id in range(3000)
    ]
    counts = Counter(row[1] for row in rows)
    active_values = {value for _, value, passive in rows if not passive}
    input_df = table(spark, rows, "id bigint, value bigint, passive boolean")
    collisions_df = collisions.find_collisions(
        input_df, _build_entries, _ENTRY_SCHEMA, len(rows), "passive"
    )
    assert collect_sorted_values(collisions_df, "id") == [
        entry_id
        for entry_id, value, _ in rows
        if counts[value] > 1 and value in active_values
    ]


def test_skewed_key_is_distributed_across_buckets():
    values = np.where(np.arange(90_000) % 3, np.arange(90_000), -1)
    packed = collisions._pack_entries(
        {"key": mix64(values).view(np.int64), "_known": np.zeros(90_000, bool)},
        100,
        None,
    )
    assert max(map(len, packed["key"].to_pylist())) < 2 * 8 * 90_000 / 100


@pytest.mark.parametrize("edges_per_task", [10_000, 120])
def test_connected_components_of_chain_star_pair_and_self_loop(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", edges_per_task)
    edges = (
        [(n + 1, n) for n in range(-5, 300)]
        + [(1099, n) for n in range(1000, 1099)]
        + [(2001, 2000), (7000, 7000)]
    )
    labels_df, _ = graph.find_connected_components(
        table(spark, edges, "a bigint, b bigint", clashing=False), len(edges)
    )
    sizes_df = labels_df.groupBy("component").agg(count("*").alias("nodes"))
    assert collect_sorted_values(sizes_df, "component", "nodes") == [
        (-5, 306),
        (1000, 100),
        (2000, 2),
        (7000, 1),
    ]
