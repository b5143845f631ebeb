"""Schemas and readers for the landing tables, each stored as a Parquet file or folder ``NAME.parquet``."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The first column of each table is its ID, which also defines arrival order.
SCHEMAS = {
    "stock_payloads": """payload_id bigint, run_date date, symbol string, fetched_at timestamp,
        http_status int, body string""",
    "crypto_payloads": "payload_id bigint, run_date date, fetched_at timestamp, http_status int, body string",
    "history_payloads": """payload_id bigint, crypto_id string, fetched_at timestamp, http_status int,
        body string""",
    "news_pages": """page_id bigint, run_date date, symbol string, source string, url string,
        fetched_at timestamp, http_status int, html string""",
    "staged_files": """file_id bigint, run_id string, scheduled_at timestamp, file_name string,
        written_at timestamp, content string""",
    "stock_bars": """bar_id bigint, symbol string, date date, open double, high double, low double,
        close double, volume bigint, extraction_timestamp timestamp""",
    "crypto_quotes": """quote_id bigint, crypto_id string, price_usd double, market_cap double,
        volume_24h double, change_24h double, timestamp timestamp""",
    "headlines": """headline_id bigint, symbol string, title string, url string, source string,
        scraped_at timestamp, label string""",
    "user_holdings": """id bigint, user_id bigint, symbol string, quantity decimal(18,8),
        purchase_price decimal(18,2), purchase_date date, asset_type string, created_at timestamp""",
    "user_transactions": """id bigint, user_id bigint, symbol string, transaction_type string,
        quantity decimal(18,8), price decimal(18,2), transaction_date timestamp, created_at timestamp""",
    "watchlist": "entry_id bigint, symbol string, asset_type string",
    "run_metrics": """run_id string, table_name string, records_extracted bigint, records_transformed bigint,
        records_loaded bigint, errors bigint, execution_time_seconds double, status string,
        error_message string, run_timestamp timestamp""",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table of JSON or HTML documents, partitioned so parsing uses all cores."""
    return repartition_to_cores(read_table(spark, folder, name))


def repartition_to_cores(documents: DataFrame) -> DataFrame:
    """Repartition ``documents`` if there are fewer partitions than cores.

    Documents compress well, so even a few input splits can be expensive to parse. Larger inputs
    keep their partitioning to avoid a shuffle.
    """
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents.repartition(num_cores)
        if documents.rdd.getNumPartitions() < num_cores
        else documents
    )


def stream_table(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files of input table ``name`` as they arrive in ``landing_dir``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a typed DataFrame from a small, possibly empty, sequence of records. Missing fields are null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
