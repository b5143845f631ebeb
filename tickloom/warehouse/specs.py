"""Table specification classes and the definitions of the five core tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, trunc
from pyspark.sql.types import DataType, DateType, IntegerType, StringType

from tickloom.functions.dates import utc_day
from tickloom.functions.labels import KEYWORD_FLAGS
from tickloom.transforms.portfolio import LOT_REQUIRED_COLUMNS

LOAD_ID = "load_id"
BUCKET = "bucket"


@dataclass(frozen=True)
class DatePartition:
    """A table's date partition column and the expression that derives it."""

    column: str
    derive: Callable[[], Column]


BY_DATE = DatePartition("date", lambda: col("date"))


def partition_by_day(timestamp_col: str) -> DatePartition:
    """Partition by the UTC day of a timestamp column."""
    return DatePartition("day", lambda: utc_day(timestamp_col))


def partition_by_month(date_col: str) -> DatePartition:
    """Partition by the month of a date column."""
    return DatePartition("month", lambda: trunc(date_col, "month"))


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing within each date partition, which limits the data rewritten when a row changes."""

    columns: tuple[str, ...]
    count: int = 16

    def derive(self) -> Column:
        """Return the expression for a row's bucket number."""
        return pmod(F.hash(*self.columns), lit(self.count))


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema (as DDL), required columns and partitioning.

    A ``per_load`` table stores the load ID with each row, which makes loads idempotent.
    Other tables are merged by key or overwritten.
    Files are sorted by ``sort_by``, so that a filter on those columns skips most row groups.
    """

    name: str
    columns: str
    required: tuple[str, ...] = ()
    period: DatePartition | None = None
    per_load: bool = False
    sort_by: tuple[str, ...] = ()
    buckets: BucketSpec | None = None

    @property
    def partitions(self) -> dict[str, DataType]:
        """Partition columns and their types. A per-load table without a date partition is partitioned by load ID."""
        by_load = {LOAD_ID: StringType()} if self.per_load else {}
        by_bucket = {BUCKET: IntegerType()} if self.buckets else {}
        return (
            {self.period.column: DateType()} if self.period else by_load
        ) | by_bucket

    def with_partitions(self, df: DataFrame) -> DataFrame:
        """Add the date partition and bucket columns, if the table defines them."""
        if self.period:
            df = df.withColumn(self.period.column, self.period.derive())
        return df.withColumn(BUCKET, self.buckets.derive()) if self.buckets else df


STOCK_PRICES = TableSpec(
    "stock_prices",
    """payload_id bigint, date date, symbol string, open double, high double, low double, close double,
    volume bigint, daily_return double, price_range double, price_change double, price_change_pct double,
    ma_7 double, ma_30 double, volatility_30d double, extraction_timestamp timestamp,
    transformed_at timestamp""",
    required=("date", "symbol", "close"),
    period=BY_DATE,
    per_load=True,
    sort_by=("symbol",),
)

CRYPTO_PRICES = TableSpec(
    "crypto_prices",
    """payload_id bigint, quote_id bigint, timestamp timestamp, crypto_id string, price_usd double,
    market_cap double, volume_24h double, change_24h double, price_category string,
    transformed_at timestamp""",
    required=("timestamp", "crypto_id", "price_usd"),
    period=partition_by_day("timestamp"),
    per_load=True,
    sort_by=("crypto_id",),
)

MARKET_NEWS = TableSpec(
    "market_news",
    f"""headline_id bigint, run_date date, symbol string, title string, url string, source string,
    title_length bigint, {", ".join(f"{flag} boolean" for flag in KEYWORD_FLAGS)}, scraped_at timestamp,
    transformed_at timestamp""",
    required=("symbol", "title"),
    period=partition_by_day("scraped_at"),
    per_load=True,
    sort_by=("symbol",),
)

USER_PORTFOLIO = TableSpec(
    "user_portfolio",
    """id bigint, user_id bigint, symbol string, quantity double, purchase_price double, purchase_date date,
    asset_type string, cost_basis double, holding_days bigint, created_at timestamp,
    extraction_timestamp timestamp, transformed_at timestamp""",
    required=LOT_REQUIRED_COLUMNS,
)

PIPELINE_METRICS = TableSpec(
    "pipeline_metrics",
    """pipeline_run_id string, table_name string, records_extracted bigint, records_transformed bigint,
    records_loaded bigint, errors bigint, execution_time_seconds double, status string,
    error_message string, run_timestamp timestamp""",
    required=("pipeline_run_id", "table_name", "run_timestamp"),
    period=partition_by_day("run_timestamp"),
    per_load=True,
)

DATA_TABLES = (STOCK_PRICES, CRYPTO_PRICES, MARKET_NEWS, USER_PORTFOLIO)
CORE_TABLES = (*DATA_TABLES, PIPELINE_METRICS)
