"""Extract the holdings table from a landed snapshot or directly from the database."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickloom.sources.tables import SCHEMAS


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    schema_key: str = "user_holdings",
    connections: int = 16,
) -> DataFrame:
    """Read a table over JDBC, partitioned by ``id`` range, and conform it to ``SCHEMAS[schema_key]``.

    Spark pushes downstream projections and filters down to the database.
    """
    properties = {"fetchsize": "10000", **(properties or {})}
    bounds_query = f"(SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {table}) bounds"
    min_id, max_id = spark.read.jdbc(url, bounds_query, properties=properties).first()
    df = spark.read.jdbc(
        url,
        table,
        "id",
        min_id or 0,
        (max_id or 0) + 1,
        connections,
        properties=properties,
    )
    return df.to(StructType.fromDDL(SCHEMAS[schema_key]))


def extract_holdings(
    holdings: DataFrame, as_of: datetime, user_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the lots for ``user_ids`` (all users by default) with an ``extraction_timestamp`` column."""
    filtered = (
        holdings
        if user_ids is None
        else holdings.filter(col("user_id").isin(list(user_ids)))
    )
    return filtered.withColumn("extraction_timestamp", lit(as_of))
