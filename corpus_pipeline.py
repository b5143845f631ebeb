"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory. All stages but the
last return the ``documents`` table's columns. Extra columns are dropped, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, length, lit, sequence, xxhash64

from tickloom.llm.jaccard_join import drop_near_duplicates
from tickloom.llm.line_dedup import drop_boilerplate_lines
from tickloom.llm.lineage import settle_sized
from tickloom.llm.mixing import mix_sources
from tickloom.llm.packing import pack_documents
from tickloom.llm.quality_rules import filter_by_quality
from tickloom.llm.tables import deduplicate_by_doc_id, read_table
from tickloom.llm.tokens import word_count
from tickloom.operators.skew import broadcast_or_salted_join
from tickloom.session import new_scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short (including null or blank), mostly symbols or highly repetitive.

    Only the text is checked, so duplicate rows and rows with nulls in other columns are retained.
    """
    return filter_by_quality(docs.select(*COLUMNS))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated within a source and recompute ``n_chars``.

    Rows are retained even if their text becomes empty. Null text stays null, and null sources form one group.
    """
    cleaned_df = drop_boilerplate_lines(docs.select(*COLUMNS), host="source")
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Duplicate rows are collapsed and rows with a null ID are dropped. Null and blank texts never match and are kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=5, threshold=0.8)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Rebalance word counts across sources by downsampling large sources and upsampling small ones.

    Null sources form one group. Rows with a null ID or no words are dropped. Duplicate IDs use the longest text.
    """
    docs = deduplicate_by_doc_id(docs.select(*COLUMNS))
    sampled_df = mix_sources(docs.withColumn("n_tokens", word_count("text")))
    copy_counts_df, size = settle_sized(sampled_df.groupBy("doc_id").count())
    selected_df = broadcast_or_salted_join(
        docs, copy_counts_df, ["doc_id"], "inner", size
    )
    return selected_df.withColumn("copy", explode(sequence(lit(1), "count"))).select(
        *COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document copies into 2,048-word sequences, never placing the same text twice in one sequence.

    Returns the output of ``pack_documents``: a null or blank text yields one row with no bin assignment.
    """
    n_tokens = word_count("text").alias("n_tokens")
    cluster = xxhash64("text").alias("cluster")
    return pack_documents(docs.select("doc_id", "source", n_tokens, cluster))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to a new directory under ``spark.checkpoint.dir`` and read back.
    """
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
