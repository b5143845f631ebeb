"""Queries that run each corpus operator with production settings on its full table in an input folder.

The ``sql`` folder holds plain DuckDB SQL equivalents of some queries, used as references in the tests.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    transform,
    xxhash64,
)

from tickloom.llm.hamming_search import find_nearest_neighbors, binary_quantise
from tickloom.llm.html_extraction import (
    load_default_labelled_blocks,
    extract_main_text,
    fit_block_tree,
)
from tickloom.llm.jaccard_join import jaccard_components
from tickloom.llm.line_dedup import drop_boilerplate_lines
from tickloom.llm.lineage import settle, settle_sized
from tickloom.llm.mixing import mix_sources
from tickloom.llm.packing import pack_documents
from tickloom.llm.quality_classifier import (
    compute_document_statistics,
    fit_quality_model,
)
from tickloom.llm.quality_rules import build_quality_report
from tickloom.llm.secret_scan import BASE_RULES, scan_secrets
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.tables import read_table
from tickloom.llm.tokens import word_count
from tickloom.operators.skew import broadcast_or_salted_join


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbors by sign-bit Hamming distance for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    codes = embeddings.select(
        col("vec_id").alias("id"), binary_quantise("embedding").alias("code")
    )
    return find_nearest_neighbors(codes.filter("id % 20 = 0"), codes, k=10)


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    return build_quality_report(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a third of the ids from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    statistics = settle(
        compute_document_statistics(read_table(spark, folder, "documents"))
    )
    labels = (
        read_table(spark, folder, "labels")
        .filter(~is_held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    scores = fit_quality_model(statistics.join(labels.distinct(), "doc_id")).score(
        statistics
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "ridge_score",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard_components(
        read_table(spark, folder, "documents"), shingle_words=3, threshold=0.9
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-word sequences, keeping exact and near duplicates in separate sequences.

    A cluster is a connected component of texts, using a Jaccard threshold of 0.8 on five-word shingles.
    """
    # Key texts by content hash so that rows with a null or duplicate id also get the correct cluster.
    hash_columns = {"version": xxhash64("text"), "holder": xxhash64("doc_id")}
    documents = read_table(spark, folder, "documents").withColumns(hash_columns)
    canonical_keys, size = settle_sized(
        documents.groupBy("version").agg(F.min("holder").alias("holder"))
    )
    texts = broadcast_or_salted_join(
        documents, canonical_keys, list(hash_columns), "left_semi", size
    ).selectExpr("version AS doc_id", "text")
    components = jaccard_components(texts, shingle_words=5, threshold=0.8)
    clusters, size = settle_sized(
        components.selectExpr("doc_id AS version", "component_id AS cluster")
    )
    token_counts = documents.select(
        "doc_id", "source", "version", word_count("text").alias("n_tokens")
    )
    return pack_documents(
        broadcast_or_salted_join(token_counts, clusters, ["version"], "left", size)
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Resample documents for training so that each source contributes a roughly equal share of the words."""
    return mix_sources(
        read_table(spark, folder, "documents").withColumn(
            "n_tokens", word_count("text")
        )
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that have an exact or near duplicate in an earlier document."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret spans, with per-kind counts and a digest of the base rule matches."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines that appear in many documents from the same source."""
    cleaned = drop_boilerplate_lines(
        read_table(spark, folder, "documents"), host="source"
    )
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped_lines", "text")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(
        read_table(spark, folder, "pages"),
        fit_block_tree(load_default_labelled_blocks(spark)),
    )


def equivalent_sql(name: str) -> str | None:
    """Return the DuckDB SQL that reproduces the named query from the input tables, or None if there is none."""
    sql_path = files(__package__) / "sql" / f"{name}.sql"
    return sql_path.read_text() if sql_path.is_file() else None
