"""Materialize intermediate results to shared storage so that they survive executor loss."""

from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tickloom.operators.skew import ROW_OVERHEAD_BYTES
from tickloom.session import checkpoint, default_settings, new_scratch_path

# Shuffle files upstream of a checkpoint are never read again, so free their disk space immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and clean up the upstream shuffle files."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return checkpoint(rows.select("*"))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, float]]:
    """Checkpoint ``rows`` and compute aggregate metrics in the same pass. Metrics are 0 for empty input."""
    observation = Observation()
    materialized = settle(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, {name: observation.get[name] or 0 for name in metrics}


def settle_sized(
    rows: DataFrame, extra_bytes: Column | int = 0
) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and estimate their broadcast size in bytes: a fixed overhead plus ``extra_bytes`` per row."""
    materialized, metrics = materialize_with_metrics(
        rows, size=F.sum(lit(ROW_OVERHEAD_BYTES) + extra_bytes)
    )
    return materialized, metrics["size"]


class ScratchStorage:
    """Context manager that stores a long job's intermediate tables as Parquet in shared storage until exit.

    Spark only frees a checkpoint after garbage collection, if at all, whereas these tables are deleted as soon as the
    job no longer needs them. Each is written to a new directory with a generated name; no other path is ever deleted.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._written: dict[str, DataFrame | None] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.keep_only()

    def settle(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet, clean up the upstream shuffle files, and read the table back."""
        table_dir = new_scratch_path(self._spark, "scratch")
        self._written[table_dir] = None
        with default_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.parquet(table_dir)
        self._written[table_dir] = self._spark.read.schema(rows.schema).parquet(
            table_dir
        )
        return self._written[table_dir]

    def settle_sized(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``rows`` and estimate their broadcast size in bytes, assuming a few numeric columns."""
        materialized = self.settle(rows)
        return materialized, materialized.count() * ROW_OVERHEAD_BYTES

    def keep_only(self, *retained: DataFrame) -> None:
        """Delete all tables written so far except those in ``retained``. Deleted tables can no longer be read."""
        for table_dir in [
            table_dir
            for table_dir, rows in self._written.items()
            if rows not in retained
        ]:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(table_dir)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )
            del self._written[table_dir]
