"""Tests for the corpus queries against their reference SQL, and for each pipeline stage."""

import html
import re
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    table,
    split_words,
)
from tests.support.comparing import (
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
)
from tickloom.llm import queries
from tickloom.llm.tables import SCHEMAS, read_table
from tickloom.session import checkpoint


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "near_duplicate_groups", "texts_without_boilerplate"]
)
def test_query_matches_reference_sql(spark, sample_tables, name):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, read_table(spark, sample_tables, table_name).toArrow()
            )
        expected = (
            connection.sql(queries.equivalent_sql(name)).to_arrow_table().to_pylist()
        )
    assert expected
    assert_same_rows(getattr(queries, name)(spark, sample_tables), expected)


def test_main_text_matches_article_element_in_sample_pages(spark, sample_tables):
    pages_df = queries.page_main_texts(spark, sample_tables).join(
        read_table(spark, sample_tables, "pages"), "page_id"
    )
    for page, text in collect_sorted_values(pages_df, "html", "text"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        assert text.split() == html.unescape(re.sub("<[^>]*>", " ", article)).split()


def test_word_counts_reconcile_with_sample_documents(spark, sample_tables):
    texts = dict(
        collect_sorted_values(
            read_table(spark, sample_tables, "documents"), "doc_id", "text"
        )
    )
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    assert (
        dict(
            collect_sorted_values(
                queries.repetition_report(spark, sample_tables), "doc_id", "n_words"
            )
        )
        == word_counts
    )
    packed_df = (
        queries.packed_sequences(spark, sample_tables).groupBy("doc_id").sum("n_tokens")
    )
    assert dict(packed_df.collect()) == word_counts
    deduplicated = collect_sorted_values(
        queries.repeated_passages(spark, sample_tables),
        "doc_id",
        "text",
        "n_removed_words",
    )
    assert {
        doc_id: len(split_words(text)) + n_removed
        for doc_id, text, n_removed in deduplicated
    } == word_counts
    sampled = collect_sorted_values(
        queries.source_mixture(spark, sample_tables), "doc_id", "n_tokens"
    )
    assert set(sampled) < word_counts.items()
    assert sum(n_tokens for _, n_tokens in sampled) == pytest.approx(
        sum(word_counts.values()), rel=0.02
    )


def test_near_duplicates_are_packed_into_separate_sequences(spark, tmp_path):
    # Synthetic text plus deliberately perturbed copies created for this test.
    text = " ".join(generate_words(1, 200))
    near_duplicates = [
        " ".join(apply_random_edits(generate_words(1, 200), seed, 2))
        for seed in range(3)
    ]
    copies = [
        (1, text),
        (2, text),
        (3, text.upper()),
        (4, text.replace(" ", "\n ")),
        *zip((5, 6, None), near_duplicates),
    ]
    rows = [(doc_id, copy, "en", None, len(copy)) for doc_id, copy in copies]
    rows += [
        (6, " ".join(generate_words(2, 300)), "en", "other", 0),
        (7, " ".join(generate_words(3, 300)), "en", "other", 0),
    ]
    table(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    packed = collect_rows(queries.packed_sequences(spark, str(tmp_path)))
    assert sorted(row["n_tokens"] for row in packed) == sorted(
        len(split_words(row[1])) for row in rows
    )
    assert len({row["bin_id"] for row in packed if row["source"] is None}) == len(
        copies
    )
    assert len({row["cluster"] for row in packed}) == 3


def generate_corpus() -> list[tuple]:
    """Generate valid documents for a large and a small source, plus documents the pipeline should drop (IDs >= 200)."""
    texts = {
        n: " ".join(generate_words(n, 300)) + "\nSubscribe today" * (n % 2)
        for n in range(120)
    }
    texts |= {
        200: texts[0],
        201: " ".join(apply_random_edits(generate_words(1, 300), 1, 3)),
        202: "spam " * 300,
        203: "too short",
    }
    return [
        (n, text, "en", "small" if n < 20 else "large", len(text))
        for n, text in texts.items()
    ]


def test_pipeline_applies_all_stages(spark, tmp_path):
    table(spark, generate_corpus(), SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    packed = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    copy_counts = Counter(row["doc_id"] for row in packed)
    assert max(copy_counts) < 200
    assert {row["n_tokens"] for row in packed} == {300}
    assert {copy_counts[n] for n in range(20)} == {2, 3} and {
        copy_counts[n] for n in range(20, 120)
    } == {0, 1}
    assert len({(row["bin_id"], row["doc_id"]) for row in packed}) == len(packed) == 120


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    long_text = " ".join(generate_words(1, 50_000))
    normal_text = " ".join(generate_words(2, 60))
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, normal_text),
        (11, normal_text),
        (None, " ".join(generate_words(3, 60))),
    ]
    ids = [doc_id for doc_id, _ in texts]
    expected = {
        "quality_rules": [10, 11, 11, None],
        "line_dedup": ids,
        "jaccard_join": [*range(len(EDGE_CASE_TEXTS)), 10, 11],
        "source_mixing": [
            *(n for n, text in enumerate(EDGE_CASE_TEXTS) if split_words(text)),
            10,
            11,
        ],
        "best_fit_packing": ids + [10] * (50_000 // 2048),
    }
    input_df = table(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in texts],
        SCHEMAS["documents"],
    )
    result_df = stage(spark, checkpoint(input_df), "")
    assert Counter(collect_sorted_values(result_df, "doc_id")) == Counter(
        expected[name]
    )
    assert name == "best_fit_packing" or result_df.dtypes == input_df.dtypes[:5]
    assert collect_rows(stage(spark, table(spark, [], SCHEMAS["documents"]), "")) == []


def test_mixing_deduplicates_before_counting_words(spark):
    rows = [
        (1, "a b c", "en", "one", 5),
        (1, " " * 9, "en", "one", 9),
        (2, "d e f", "en", "two", 5),
    ]
    mixed_df = corpus_pipeline.mix_to_target_weights(
        spark, table(spark, rows, SCHEMAS["documents"]), ""
    )
    assert collect_sorted_values(mixed_df, "doc_id", "text") == [(2, "d e f")]
