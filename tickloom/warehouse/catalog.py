"""Warehouse catalog: table setup, SQL access and row counts."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring_index

from tickloom.session import new_scratch_path
from tickloom.warehouse.files import FileSystemClient, file_name
from tickloom.warehouse.specs import CORE_TABLES, DATA_TABLES, LOAD_ID, TableSpec
from tickloom.warehouse.table import Table


class Warehouse:
    """A catalog of tables under one ``root`` folder, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystemClient(spark, self.root)
        self._tables: dict[TableSpec, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the cluster's shared folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def set_up(self) -> "Warehouse":
        """Create any of the five core tables that do not exist, preserving existing data."""
        for spec in CORE_TABLES:
            self.table(spec)
        return self

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, creating it if it does not exist."""
        return self._tables.setdefault(spec, Table(self.spark, self.root, spec)).open()

    @contextmanager
    def loading(self, run_ids: Iterable[str]) -> Iterator[None]:
        """Mark runs as unfinished until the ``with`` block that loads them succeeds.

        A row belongs to a run if its load ID equals the run ID or starts with ``<run_id>/``.
        """
        with ExitStack() as stack:
            for run_id in run_ids:
                stack.enter_context(
                    self._files.marker(
                        f"{self.root}/_runs/{file_name(run_id)}.unfinished"
                    )
                )
            yield

    def scan_finished(self, specs: Iterable[TableSpec]) -> list[DataFrame]:
        """Return a :meth:`scan` of each table, excluding rows appended by in-progress or interrupted runs."""

        def list_unfinished_runs() -> list[str]:
            markers = self._files.glob(f"{self.root}/_runs/*.unfinished")
            return [
                marker.rpartition("/")[2].removesuffix(".unfinished")
                for marker in markers
            ]

        unfinished_before_scan = list_unfinished_runs()
        scans = {spec: self.scan(spec) for spec in specs}
        is_finished = ~substring_index(LOAD_ID, "/", 1).isin(
            unfinished_before_scan + list_unfinished_runs()
        )
        return [
            df.filter(is_finished) if spec.per_load else df
            for spec, df in scans.items()
        ]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's declared columns without side effects. A missing table reads as empty."""
        table = Table(self.spark, self.root, spec)
        return table.read().to(table.schema)

    def scan(self, spec: TableSpec) -> DataFrame:
        """Like :meth:`read`, but include the load and partition columns; filtering on the latter prunes partitions."""
        return Table(self.spark, self.root, spec).read()

    def row_count(self, spec: TableSpec) -> int:
        """Return the number of rows in a table, or 0 if it does not exist."""
        return self.read(spec).count()

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Register the five core tables as temporary views under their own names and run a SQL statement.

        ``parameters`` are bound to the ``:name`` markers as values, never interpolated into the SQL.
        The views include the load and partition columns.
        """
        for spec in CORE_TABLES:
            self.scan(spec).createOrReplaceTempView(spec.name)
        return self.spark.sql(statement, args=dict(parameters or {}))

    def daily_row_counts(self) -> DataFrame:
        """Return daily and total row counts for the four data tables, computed from the stored files."""

        def count_by_day(spec: TableSpec) -> DataFrame:
            day = col(spec.period.column) if spec.period else lit(None).cast("date")
            grouped = self.scan(spec).groupBy(
                lit(spec.name).alias("table_name"), day.alias("partition_day")
            )
            return grouped.agg(count("*").alias("row_count"))

        counts = reduce(DataFrame.unionByName, map(count_by_day, DATA_TABLES))
        return counts.withColumn(
            "table_rows", F.sum("row_count").over(Window.partitionBy("table_name"))
        )
