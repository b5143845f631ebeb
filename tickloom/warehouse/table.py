"""A warehouse table and its write operations, all of which are safe to retry after a failure.

A table is a plain Parquet directory that any tool can read. Its metadata (schema versions, staged
rewrites and registered load IDs) is stored separately, under ``_tables/NAME``. Only one application
may write to a table at a time.
"""

import json
import logging
import math
import secrets
import threading
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    lead,
    lit,
    pmod,
    raise_error,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tickloom.operators.counting import RowCounts
from tickloom.operators.picking import top_per_key
from tickloom.operators.skew import (
    filter_by_allowlist,
    prefilter_by_keys,
    deterministic_salt,
    null_safe_anti_join,
)
from tickloom.session import checkpoint, default_settings
from tickloom.sources.tables import create_literal_df
from tickloom.warehouse.files import FileSystemClient, file_name
from tickloom.warehouse.specs import LOAD_ID, TableSpec

# How a load handles columns that are not in the table schema.
NewColumnPolicy = Literal["add", "drop", "refuse"]
# A single load ID, or a sequence or DataFrame of IDs, in which case each row supplies its own ``load_id``.
LoadIds = str | Sequence[str] | DataFrame
# Append to the target partitions, overwrite those partitions, or replace the whole table.
_WriteMode = Literal["append", "overwrite", "replace"]

# Target number of rows per file for compaction.
ROWS_PER_FILE = 4_000_000

_WRITE_SETTINGS = {
    # Unlike the default encoding, this one lets readers skip row groups by timestamp.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # File creation is the bottleneck for a small load spanning many days, so it should still use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
}
# Relative path of the table root, used to select the whole table.
_WHOLE_TABLE = ""

log = logging.getLogger(__name__)


class RewriteInProgressError(RuntimeError):
    """Raised when reading a table that has an unfinished rewrite."""


class MergeResult(NamedTuple):
    """The number of rows inserted or updated, and all periods present in the batch."""

    rows: int
    periods: list[date]


class _MergeBatch(NamedTuple):
    """A batch to merge by key. The period and folder lists are bounded by the date range and bucket count."""

    rows: DataFrame
    size: int
    periods: list[date]
    folders: list[str]


class Table:
    """A table in the warehouse at ``root``. Appends through a shared instance are thread-safe."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._notes = f"{root}/_tables/{spec.name}"
        self._files = FileSystemClient(spark, root)
        self._appending = threading.Lock()

    def open(self) -> "Table":
        """Prepare for writing: create the table if it does not exist and recover any interrupted rewrite."""
        with self._appending:
            if not self._schema_files():
                if self._files.exists(f"{self.path}/*"):
                    raise FileExistsError(
                        f"{self.path} holds files but is not a table of this warehouse."
                    )
                self._files.make_folder(self.path)
                self._save_schema(self.schema)
            for staging_path in self._unfinished_rewrites():
                self._publish(staging_path)
                self._files.write_text(f"{staging_path}/_RECOVERED")
        return self

    @property
    def schema(self) -> StructType:
        """The current schema: the declared columns, followed by any added through schema evolution."""
        versions = self._schema_files()
        if not versions:
            return StructType.fromDDL(self.spec.columns)
        return StructType.fromJson(json.loads(self._files.read_text(versions[-1])))

    def read(self, only: Sequence[str | date] | None = None) -> DataFrame:
        """Read the table, including its load ID and partition columns. Files written later are not visible.

        ``only`` restricts the read to the given load IDs for a per-load table, or to the given periods otherwise.
        To avoid exposing a partial rewrite, this raises :class:`RewriteInProgressError` while a rewrite is
        running, or until :meth:`open` recovers an interrupted one.
        """
        if only is not None and self.spec.per_load:
            return self.read().filter(col(LOAD_ID).isin(list(only)))
        if only is not None and self.spec.period:
            return self._read(
                [f"{self.spec.period.column}={period}" for period in only]
            )
        return self._read([_WHOLE_TABLE])

    def append(
        self,
        rows: DataFrame,
        loads: LoadIds | None = None,
        new_columns: NewColumnPolicy = "add",
        keep_compact: bool = False,
        counts: RowCounts | None = None,
    ) -> int:
        """Append rows and return the row count. New columns extend the schema without rewriting existing files.

        Per-load tables require ``loads``. Rows from earlier attempts at those loads are deleted, even if the
        retry is empty. Previously unused load IDs skip that lookup, unless they are passed as a DataFrame.

        Deleting a load rewrites the partitions that contain it. With ``keep_compact``, the new rows are included
        in that rewrite, so those partitions do not need :meth:`compact`. The input is then read more than once.

        ``counts`` are collected during the write, so their conditions are evaluated against the stored columns.
        """
        rows = self.open()._conformed(self._with_load(rows, loads), new_columns)
        with self._appending:
            if new_fields := self._new_fields(rows):
                self._save_schema(StructType([*self.schema, *new_fields]))
            if (retried_loads_df := self._repeated(loads)) is not None:
                if keep_compact:
                    return self._reload(retried_loads_df, rows, counts)
                self._withdraw(retried_loads_df)
            return self._write(rows, "append", None, counts)

    def replace(
        self, rows: DataFrame, load_id: str | None = None, allow_empty: bool = False
    ) -> int:
        """Overwrite the entire table, across all periods, and return the row count.

        An empty extract is more likely a source failure than an empty source, so it leaves the
        table unchanged unless ``allow_empty`` is set.
        """
        rows = self.open()._conformed(self._with_load(rows, load_id))
        self._register([load_id] if load_id else [])
        return self._rewrite(rows, [_WHOLE_TABLE], allow_empty)

    def insert_new(
        self, rows: DataFrame, keys: Sequence[str], row_id: str
    ) -> MergeResult:
        """Insert the row with the lowest ``row_id`` for each key not yet in the table. Key matching is null-safe.

        Only the batch's partitions are scanned, so a key must determine its partition. For a small batch, only
        matching existing keys are shuffled. The batch is read more than once, so checkpoint it if it is expensive.
        """
        batch = self._keyed_batch(rows)
        existing_df = prefilter_by_keys(
            self._read(batch.folders).select(*keys), batch.rows, keys, batch.size
        )
        deduped_df = top_per_key(
            _union_stored_and_incoming(existing_df, batch.rows), keys, ["_new", row_id]
        )
        return MergeResult(
            self._write(deduped_df.filter("_new").drop("_new"), "append"), batch.periods
        )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
    ) -> MergeResult:
        """Upsert rows, keeping the first row per key by ``order_by``, or the incoming row if no order is given.

        Only partitions in which an existing row changes are rewritten. Elsewhere, new keys are appended, and
        replaying a batch modifies no files. As in :meth:`insert_new`, a key must determine its partition and
        the batch is read more than once.
        """
        batch = self._keyed_batch(rows)
        if not batch.size:
            return MergeResult(0, batch.periods)
        existing_df = self._read(batch.folders)
        if not existing_df.inputFiles():
            return MergeResult(
                self._write(top_per_key(batch.rows, keys, order_by or keys), "append"),
                batch.periods,
            )

        metrics = Observation()
        changes_df = _get_rows_to_upsert(
            prefilter_by_keys(existing_df, batch.rows, keys, batch.size),
            batch.rows,
            keys,
            order_by,
        )
        changes_df = checkpoint(
            changes_df.observe(
                metrics,
                F.count("*").alias("rows"),
                collect_set(self._folder()).alias("changed"),
                collect_set(when(col("_replaces"), self._folder())).alias("outdated"),
            ).drop("_replaces")
        )
        # Rewrite updated partitions first. If the append then fails, a replay only has to insert the missing rows.
        if stale_folders := metrics.get["outdated"]:
            unchanged_df = null_safe_anti_join(
                self._read(stale_folders), changes_df.select(*keys)
            )
            self._rewrite(
                unchanged_df.unionByName(
                    changes_df.filter(self._folder().isin(stale_folders))
                ),
                stale_folders,
            )
        if len(metrics.get["changed"]) > len(stale_folders):
            self._write(
                changes_df.filter(~self._folder().isin(stale_folders)), "append"
            )
        return MergeResult(metrics.get["rows"], batch.periods)

    def refresh_periods(self, rows: DataFrame) -> int:
        """Overwrite the periods present in ``rows``. Intended for derived tables that can be recomputed."""
        return self._rewrite(self.open()._conformed(rows), [])

    def file_rows(self) -> DataFrame:
        """Return the partition columns, path (``file``) and row count (``rows``) of each non-empty data file."""
        self._check_settled()
        by_file = self._scan([self.path]).groupBy(
            *self.spec.partitions, col("_metadata.file_path").alias("file")
        )
        return by_file.agg(F.count("*").alias("rows"))

    def compact(self) -> int:
        """Compact partitions with more files than their row count requires, and return how many were compacted.

        Row values and other partitions are unchanged, and an interrupted compaction loses no data.
        Single-file partitions are skipped without being read.
        """
        file_stats_df = self.open().file_rows()
        file_counts = Counter(
            self._folder_of(path) for path in file_stats_df.inputFiles()
        )
        is_multi_file = self._folder().isin(
            [folder for folder, num_files in file_counts.items() if num_files > 1]
        )
        stats = (
            file_stats_df.filter(is_multi_file)
            .groupBy(self._folder())
            .agg(F.count("*"), F.sum("rows"))
            .collect()
        )
        target_files = {
            folder: math.ceil(num_rows / ROWS_PER_FILE) for folder, _, num_rows in stats
        }
        to_compact = {
            folder: target_files[folder]
            for folder, num_files, _ in stats
            if num_files > target_files[folder]
        }
        if to_compact:
            self._rewrite(self._read(to_compact), to_compact, files=to_compact)
        return len(to_compact)

    def _read(self, folders: Collection[str]) -> DataFrame:
        """Read the given partition folders without listing any others."""
        self._check_settled()
        existing_paths = [
            path
            for folder in folders
            if self._files.exists(path := f"{self.path}/{folder}")
        ]
        df = (
            self._scan(existing_paths)
            if existing_paths
            else self.spark.range(0).limit(0).drop("id")
        )
        self._check_settled()
        return df.to(self._stored_schema())

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        # Cap partition discovery parallelism; by default Spark starts one listing task per folder.
        cores = str(self.spark.sparkContext.defaultParallelism)
        with default_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores},
        ):
            return (
                self.spark.read.schema(self._stored_schema())
                .option("basePath", self.path)
                .parquet(*paths)
            )

    def _stored_schema(self) -> StructType:
        schema = self.schema
        if self.spec.per_load:
            schema.add(LOAD_ID, StringType())
        for name, data_type in self.spec.partitions.items():
            if name not in schema.names:
                schema.add(name, data_type)
        return schema

    def _folder(self) -> Column:
        """Build an expression for each row's Hive-style partition path, as Spark writes it."""
        null_partition = lit("__HIVE_DEFAULT_PARTITION__")
        values = {
            name: coalesce(col(name).cast("string"), null_partition)
            for name in self.spec.partitions
        }
        return concat_ws(
            "/", *(concat(lit(f"{name}="), value) for name, value in values.items())
        )

    def _folder_of(self, path: str) -> str:
        """Extract the partition path from a data file path, in the same format as :meth:`_folder`."""
        return "/".join(path.split("/")[-1 - len(self.spec.partitions) : -1])

    def _unfinished_rewrites(self) -> list[str]:
        ready_paths = (
            marker.removesuffix("/_READY")
            for marker in self._files.glob(f"{self._notes}/staged/*/_READY")
        )
        return [
            staging_path
            for staging_path in ready_paths
            if not self._files.exists(f"{staging_path}/_RECOVERED")
        ]

    def _check_settled(self) -> None:
        if self._unfinished_rewrites():
            raise RewriteInProgressError(
                f"{self.spec.name} is being rewritten. If that job has stopped, run it again."
            )

    def _with_load(self, rows: DataFrame, loads: LoadIds | None) -> DataFrame:
        if self.spec.per_load == (loads is None):
            raise ValueError(
                f"{self.spec.name} {'needs a' if self.spec.per_load else 'takes no'} load id."
            )
        if isinstance(loads, DataFrame) and LOAD_ID in self.spec.partitions:
            raise ValueError(
                f"{self.spec.name} has a folder for each load, so its loads must be named one by one."
            )
        return rows.withColumn(LOAD_ID, lit(loads)) if isinstance(loads, str) else rows

    def _register(self, loads: Sequence[str]) -> list[str]:
        """Mark the loads as started and return the IDs that were already registered."""
        return [
            load_id
            for load_id in loads
            if not self._files.touch(f"{self._notes}/loads/{file_name(load_id)}.begun")
        ]

    def _repeated(self, loads: LoadIds | None) -> DataFrame | None:
        """Register the loads and return the IDs that may have rows from an earlier attempt, or ``None``.

        IDs passed as a DataFrame are not registered and are all treated as possible retries.
        """
        if loads is None:
            return None
        if isinstance(loads, DataFrame):
            return loads.toDF(LOAD_ID)
        retried_ids = self._register([loads] if isinstance(loads, str) else loads)
        return (
            create_literal_df(
                self.spark,
                [{LOAD_ID: load_id} for load_id in retried_ids],
                f"{LOAD_ID} string",
            )
            if retried_ids
            else None
        )

    def _withdraw(self, loads: DataFrame) -> None:
        """Delete the rows of the given loads by rewriting the partitions that contain them."""
        load_folders_df = (
            self.read().select(LOAD_ID, self._folder().alias("folder")).distinct()
        )
        if (
            folders := filter_by_allowlist(load_folders_df, LOAD_ID, loads)
            .agg(collect_set("folder"))
            .first()[0]
        ):
            self._rewrite(null_safe_anti_join(self._read(folders), loads), folders)

    def _reload(
        self, loads: DataFrame, rows: DataFrame, counts: RowCounts | None
    ) -> int:
        """Replace the given loads with ``rows``, compacting their existing partitions in the same rewrite."""
        stats_df = self.read().groupBy(LOAD_ID, *self.spec.partitions).count()
        stats_df = stats_df.withColumn(
            "total", F.sum("count").over(Window.partitionBy(*self.spec.partitions))
        )
        delete_counts_df = filter_by_allowlist(stats_df, LOAD_ID, loads).select(
            self._folder(), "total", "count"
        )
        retained_counts = {}
        for folder, total, count in delete_counts_df.collect():
            retained_counts[folder] = retained_counts.get(folder, total) - count
        if not retained_counts:
            return self._write(rows, "append", None, counts)

        new_counts = Counter(
            dict(
                rows.groupBy(*self.spec.partitions)
                .count()
                .select(self._folder(), "count")
                .collect()
            )
        )
        target_files = {
            folder: math.ceil((count + new_counts[folder]) / ROWS_PER_FILE)
            for folder, count in retained_counts.items()
        }
        needs_rewrite = self._folder().isin(list(target_files))
        incoming_df = (counts.watch(rows) if counts else rows).filter(needs_rewrite)
        self._rewrite(
            incoming_df.unionByName(
                null_safe_anti_join(self._read(target_files), loads)
            ),
            target_files,
            files=target_files,
        )
        if new_counts.keys() - target_files.keys():
            self._write(rows.filter(~needs_rewrite), "append")
        return new_counts.total()

    def _new_fields(self, rows: DataFrame) -> list[StructField]:
        existing_columns = self._stored_schema().names
        return [
            StructField(field.name, field.dataType)
            for field in rows.schema
            if field.name not in existing_columns
        ]

    def _conformed(
        self, rows: DataFrame, new_columns: NewColumnPolicy = "refuse"
    ) -> DataFrame:
        """Cast rows to the table schema and add partition columns. A null in a required column fails the load."""
        new_fields = [] if new_columns == "drop" else self._new_fields(rows)
        if new_fields and new_columns == "refuse":
            names = [field.name for field in new_fields]
            raise ValueError(
                f"{self.spec.name} has no columns {names}; only an append can add them."
            )
        load_fields = [StructField(LOAD_ID, StringType())] if self.spec.per_load else []
        null_checks = {
            name: coalesce(name, raise_error(f"{self.spec.name}.{name} is required"))
            for name in self.spec.required
        }
        return self.spec.with_partitions(
            rows.to(StructType([*self.schema, *new_fields, *load_fields])).withColumns(
                null_checks
            )
        )

    def _keyed_batch(self, rows: DataFrame) -> _MergeBatch:
        if self.spec.per_load:
            raise ValueError(
                f"{self.spec.name} is kept per load and cannot be maintained by key."
            )
        rows = self.open()._conformed(rows)
        stats = (
            rows.groupBy(self._folder().alias("_folder"), *self.spec.partitions)
            .count()
            .collect()
        )
        periods = (
            {row[self.spec.period.column] for row in stats}
            if self.spec.period
            else set()
        )
        if None in periods:
            raise ValueError(
                f"Every row of {self.spec.name} needs a {self.spec.period.column}."
            )
        return _MergeBatch(
            rows,
            sum(row["count"] for row in stats),
            sorted(periods),
            [row["_folder"] for row in stats],
        )

    def _write(
        self,
        rows: DataFrame,
        mode: _WriteMode,
        files: Mapping[str, int] | None = None,
        counts: RowCounts | None = None,
    ) -> int:
        """Write rows and return the row count, rebalancing by partition to avoid small or oversized files.

        If given, ``files`` maps each partition folder to its target file count and is used to repartition instead.
        """
        partition_cols = list(self.spec.partitions)
        if files:
            file_counts = [
                {"_folder": folder, "_files": count} for folder, count in files.items()
            ]
            file_counts = broadcast(
                create_literal_df(self.spark, file_counts, "_folder string, _files int")
            )
            salted_df = rows.withColumns(
                {"_folder": self._folder(), "_lot": deterministic_salt(rows)}
            ).join(file_counts, "_folder")
            rows = salted_df.repartition("_folder", pmod("_lot", "_files")).select(
                *rows.columns
            )
        elif partition_cols not in ([], [LOAD_ID]):
            rows = rows.hint("rebalance", *partition_cols)
        metrics = Observation()
        rows = rows.observe(metrics, F.count("*").alias("rows"))
        if counts:
            rows = counts.watch(rows)
        if self.spec.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.spec.sort_by)
        writer = rows.write.mode("append" if mode == "append" else "overwrite")
        writer = writer.option(
            "partitionOverwriteMode", "static" if mode == "replace" else "dynamic"
        )
        # With the default attempt ID, the commit would also pick up orphaned files from a killed write.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        with default_settings(rows.sparkSession, _WRITE_SETTINGS):
            writer.partitionBy(*partition_cols).parquet(self.path)
        log.info("Wrote %d rows to %s", metrics.get["rows"], self.spec.name)
        return metrics.get["rows"]

    def _rewrite(
        self,
        rows: DataFrame,
        folders: Collection[str],
        allow_empty: bool = True,
        files: Mapping[str, int] | None = None,
    ) -> int:
        """Overwrite the partitions present in ``rows`` and clear any other data in ``folders``.

        The new rows are fully staged before existing data is modified. If the overwrite is interrupted,
        :meth:`open` retries it from the staged copy, so no data is lost.
        """
        metrics = Observation()
        observed_df = rows.observe(
            metrics,
            F.count("*").alias("rows"),
            collect_set(self._folder()).alias("folders"),
        )
        with self._files.staging_folder(f"{self._notes}/staged") as staging_path:
            observed_df.write.parquet(staging_path)
            if metrics.get["rows"] or allow_empty:
                self._files.write_text(
                    f"{staging_path}/_EMPTIED",
                    json.dumps(list(set(folders) - set(metrics.get["folders"]))),
                )
                with self._files.marker(f"{staging_path}/_READY"):
                    self._publish(staging_path, files)
        return metrics.get["rows"]

    def _publish(
        self, staging_path: str, files: Mapping[str, int] | None = None
    ) -> None:
        """Overwrite partitions with the staged rows and clear any other data in the folders listed in ``_EMPTIED``."""
        staged_df = self.spark.read.schema(self._stored_schema()).parquet(staging_path)
        folders_to_clear = json.loads(self._files.read_text(f"{staging_path}/_EMPTIED"))
        if _WHOLE_TABLE in folders_to_clear:
            self._write(staged_df, "replace")
            return
        for folder in folders_to_clear:
            staged_df.limit(0).drop(*self.spec.partitions).write.mode(
                "overwrite"
            ).parquet(f"{self.path}/{folder}")
        self._write(staged_df, "overwrite", files)

    def _schema_files(self) -> list[str]:
        return self._files.glob(f"{self._notes}/schema-*.json")

    def _save_schema(self, schema: StructType) -> None:
        self._files.write_text(
            f"{self._notes}/schema-{len(self._schema_files()):05d}.json", schema.json()
        )


def _union_stored_and_incoming(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Union existing and incoming rows, adding a ``_new`` flag that is true for incoming rows."""
    flagged_existing_df = existing_df.withColumn("_new", lit(False))
    return incoming_df.withColumn("_new", lit(True)).unionByName(
        flagged_existing_df, allowMissingColumns=True
    )


def _get_rows_to_upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Return the incoming rows that change the table, with ``_replaces`` true for updates and false for inserts."""
    combined_df = _union_stored_and_incoming(
        existing_df, top_per_key(incoming_df, keys, order_by or keys)
    )
    window = Window.partitionBy(*keys).orderBy(
        *order_by, asc("_new") if order_by else desc("_new")
    )
    values = struct(*incoming_df.columns)
    ranked_df = combined_df.withColumns(
        {"_place": row_number().over(window), "_beaten": lead(values).over(window)}
    )
    changes_df = ranked_df.filter(
        (col("_place") == 1) & col("_new") & ~values.eqNullSafe(col("_beaten"))
    )
    return changes_df.select(
        *incoming_df.columns, col("_beaten").isNotNull().alias("_replaces")
    )
