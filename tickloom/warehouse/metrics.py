"""Pipeline run log, which is also the durable state that restarted runs use to identify completed loads."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tickloom.functions.dates import to_utc_date
from tickloom.operators.picking import top_per_key
from tickloom.sources.tables import create_literal_df
from tickloom.warehouse.catalog import Warehouse
from tickloom.warehouse.specs import LOAD_ID, PIPELINE_METRICS

SUCCESS = "SUCCESS"
FAILED = "FAILED"


@dataclass(frozen=True)
class LoadLogEntry:
    """Load metrics for one run and table. ``errors`` counts skipped payloads or quarantined rows."""

    pipeline_run_id: str
    table_name: str
    run_timestamp: datetime
    records_extracted: int = 0
    records_transformed: int = 0
    records_loaded: int = 0
    errors: int = 0
    execution_time_seconds: float = 0.0
    status: str = SUCCESS
    error_message: str | None = None

    @property
    def load_id(self) -> str:
        """Idempotency key: an entry replaces earlier ones with the same run, table and UTC date."""
        return f"{self.pipeline_run_id}.{self.table_name}.{to_utc_date(self.run_timestamp)}"


def load_entries_to_df(
    spark: SparkSession, entries: Sequence[LoadLogEntry]
) -> DataFrame:
    """Convert entries to a DataFrame with the run log schema."""
    records = [{**asdict(entry), LOAD_ID: entry.load_id} for entry in entries]
    return create_literal_df(
        spark, records, f"{PIPELINE_METRICS.columns}, {LOAD_ID} string"
    )


def log_loads(warehouse: Warehouse, entries: Sequence[LoadLogEntry]) -> None:
    """Append entries to the log as a single file. A retry on the same day replaces the earlier entry."""
    entries_df = load_entries_to_df(warehouse.spark, entries)
    warehouse.table(PIPELINE_METRICS).append(
        entries_df, [entry.load_id for entry in entries]
    )


def get_effective_load_entries(
    warehouse: Warehouse, run_ids: Sequence[str]
) -> DataFrame:
    """Return one entry per given run and table: the successful one if any, otherwise the latest failure."""
    entries_df = (
        warehouse.table(PIPELINE_METRICS)
        .read()
        .filter(col("pipeline_run_id").isin(list(run_ids)))
    )
    order_by = [col("status") != SUCCESS, desc("run_timestamp")]
    return top_per_key(entries_df, ["pipeline_run_id", "table_name"], order_by)


def get_successful_loads(
    warehouse: Warehouse, run_ids: Sequence[str]
) -> set[tuple[str, str]]:
    """Return the run ID and table name of each successful load in the given runs (at most four per run)."""
    successful_df = get_effective_load_entries(warehouse, run_ids).filter(
        col("status") == SUCCESS
    )
    return {
        tuple(row)
        for row in successful_df.select("pipeline_run_id", "table_name").collect()
    }


def import_run_log(warehouse: Warehouse, run_metrics: DataFrame, load_id: str) -> int:
    """Import the monitoring log of earlier runs into the warehouse, dropping exact duplicates."""
    attempts = run_metrics.distinct().withColumnRenamed("run_id", "pipeline_run_id")
    return warehouse.table(PIPELINE_METRICS).append(attempts, load_id)
