"""Helpers for configuring and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from tickloom.operators.batches import split_at
from tickloom.session import get_shared_folder
from tickloom.sources.tables import read_table, stream_table
from tickloom.warehouse import Warehouse
from tickloom.warehouse.files import FileSystemClient

StreamJob = Callable[[DataFrame, Warehouse], DataStreamWriter]


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    sink: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to ``sink`` and checkpoints under the warehouse root."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(sink)
    return writer.option("checkpointLocation", f"{warehouse.root}/_streams/{name}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Start or resume a stream, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    job: StreamJob,
    input_folder: str,
    table: str,
    warehouse: Warehouse,
    num_batches: int = 3,
) -> None:
    """Replay a full, unmodified archived input table through a streaming job into a new warehouse.

    Rows are split into consecutive batches by ID, which reflects arrival order. The stream stops
    after each batch and resumes from its checkpoint for the next.
    """
    spark = warehouse.spark
    archive_df = read_table(spark, input_folder, table)
    shared_folder = get_shared_folder(spark)
    id_col = archive_df.columns[0]
    percentiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = archive_df.agg(
        percentile_approx(id_col, percentiles, accuracy=100)
    ).first()[0]
    with FileSystemClient(spark, shared_folder).staging_folder(
        shared_folder
    ) as landing_folder:
        for batch_df in split_at(archive_df, id_col, boundaries or []):
            batch_df.write.mode("append").parquet(landing_folder)
            run_available_now(
                job(stream_table(spark, landing_folder, table), warehouse)
            )
