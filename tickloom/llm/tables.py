"""Input tables for the corpus queries. Each is a Parquet file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    desc,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from tickloom.llm.lineage import settle, settle_sized
from tickloom.operators import skew
from tickloom.operators.picking import top_per_key

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep the row with the longest ``text`` for each ``doc_id``, treating null as a single ID.

    Ties are broken on all columns, so task retries are deterministic. If the duplicate IDs are small enough to
    broadcast, only their rows are shuffled. The result can be reused without another shuffle.
    """
    key = xxhash64("doc_id").alias("key")
    duplicate_keys, size_bytes = settle_sized(
        documents.groupBy(key).count().filter("count > 1").select("key")
    )
    if not size_bytes:
        return documents
    df = documents.select(key, struct("*").alias("row"))
    unique_df = df.limit(0)
    if size_bytes <= skew.BROADCAST_BYTES:
        unique_df, df = (
            df.join(broadcast(duplicate_keys), "key", how)
            for how in ("left_anti", "left_semi")
        )
    longest_first = [
        desc(octet_length("row.text")),
        xxhash64("row.text"),
        xxhash64(to_json("row")),
    ]
    return unique_df.union(
        settle(top_per_key(df, ["row.doc_id"], longest_first))
    ).select("row.*")
