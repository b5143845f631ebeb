"""The daily pipeline: extract, validate, transform, load, log and report.

All run dates are batched into the same few Spark jobs, so backfilling a month takes as many jobs
as a single day. The feeds are extracted in parallel, then loaded in parallel once it is known
which runs passed validation.
"""

import logging
import time
from collections import Counter
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, substring_index, when

from tickloom.functions.dates import is_in_dates, seconds_between, utc_midnight
from tickloom.functions.display import second_text
from tickloom.jobs.feeds import (
    FEEDS,
    RUN_PREFIX,
    STOCK_FEED,
    Feed,
    record_skipped_payloads,
    run_id,
    run_id_column,
)
from tickloom.jobs.loads import PORTFOLIO, quarantine_incomplete
from tickloom.jobs.staging import DATASET_TABLES, format_symbol_list
from tickloom.operators.counting import RowCounts
from tickloom.operators.quality import split_required
from tickloom.session import cached, default_settings, run_in_parallel
from tickloom.sources.csv_files import stage_csv
from tickloom.sources.tables import read_documents, read_table
from tickloom.warehouse import Warehouse
from tickloom.warehouse.metrics import (
    FAILED,
    SUCCESS,
    LoadLogEntry,
    load_entries_to_df,
    get_successful_loads,
    log_loads,
    get_effective_load_entries,
)
from tickloom.warehouse.specs import DATA_TABLES, LOAD_ID, TableSpec, partition_by_month

# Scheduled start of a run, as an offset from midnight UTC on its run date.
SCHEDULE_OFFSET = timedelta(hours=6)
# Number of runs that share one read of the holdings. Bounds a task's work and open files in a long backfill.
RUNS_PER_READ = 31

# With one writer per run, a task need not sort its rows by run. At this limit, Spark sorts the remaining rows.
_EXTRACT_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": str(RUNS_PER_READ + 1)}

RUN_REPORTS = TableSpec(
    "run_reports",
    f"""run_date date, status string, execution_date string, duration_seconds double,
    {", ".join(f"{name}_count bigint" for name in DATASET_TABLES)}, symbols string,
    {", ".join(f"{name}_loaded bigint" for name in DATASET_TABLES)}, total_loaded bigint""",
    period=partition_by_month("run_date"),
    per_load=True,
)

log = logging.getLogger(__name__)


def run_daily(
    input_folder: str,
    warehouse: Warehouse,
    as_of: datetime,
    run_dates: Sequence[date] | None = None,
    holdings: DataFrame | None = None,
    stage_folder: str | None = None,
) -> DataFrame:
    """Run the pipeline for ``run_dates`` (default: all dates with input) and return their :func:`build_run_report`.

    ``holdings`` overrides the landed snapshot, e.g. with one read directly from the database. Given a new
    ``stage_folder``, the stages exchange rows through CSV files there: the transform reads only
    ``DATASET_data``, and the load only ``DATASET_transformed``. The same rows are stored either way.

    A run without bars or without quotes fails and stores none of its data; news and holdings are
    optional. An exception is logged as a failure of all pending runs and re-raised. Runs that already succeeded
    are skipped. Any other run can be retried at any time without creating duplicates. Each run writes one
    summary row to the ``run_reports`` table.
    """
    spark = warehouse.spark
    run_dates = sorted(
        set(
            list_landed_run_dates(spark, input_folder)
            if run_dates is None
            else run_dates
        )
    )
    holdings = (
        read_table(spark, input_folder, PORTFOLIO.source)
        if holdings is None
        else holdings
    )
    completed = get_successful_loads(
        warehouse.set_up(), [run_id(day) for day in run_dates]
    )
    pending_dates = [
        day
        for day in run_dates
        if any((run_id(day), spec.name) not in completed for spec in DATA_TABLES)
    ]
    if pending_dates:
        try:
            with warehouse.loading(map(run_id, pending_dates)):
                entries = _RunBatch(
                    warehouse, pending_dates, as_of, stage_folder
                ).execute(input_folder, holdings)
        except Exception as error:
            failed_entry = partial(
                LoadLogEntry,
                run_timestamp=as_of,
                status=FAILED,
                error_message=str(error),
            )
            log_loads(
                warehouse,
                [
                    failed_entry(run_id(day), spec.name)
                    for day in pending_dates
                    for spec in DATA_TABLES
                ],
            )
            raise
        log_loads(warehouse, entries)
    return build_run_report(warehouse, run_dates)


def build_run_report(warehouse: Warehouse, run_dates: Sequence[date]) -> DataFrame:
    """Return each run's status, extracted and loaded row counts per table, and total loaded, from the load log."""
    entries = get_effective_load_entries(warehouse, [run_id(day) for day in run_dates])
    return entries.select(
        _parse_run_date("pipeline_run_id"),
        "table_name",
        "status",
        "records_extracted",
        "records_loaded",
        F.sum("records_loaded")
        .over(Window.partitionBy("pipeline_run_id"))
        .alias("total_loaded"),
    )


def list_landed_run_dates(
    spark: SparkSession, input_folder: str, feeds: Sequence[Feed] = FEEDS
) -> list[date]:
    """Return the sorted run dates for which at least one feed has documents."""
    date_dfs = (
        read_table(spark, input_folder, feed.source).select("run_date")
        for feed in feeds
    )
    return sorted(_count_rows_per_run(reduce(DataFrame.union, date_dfs)))


@dataclass(frozen=True)
class _TableMetrics:
    """Row counts for one table, by run date. ``seconds`` is the load time of the whole batch of runs."""

    table_name: str
    records: DataFrame
    extracted: Counter[date]
    errors: Counter[date] = field(default_factory=Counter)
    loaded: Counter[date] = field(default_factory=Counter)
    seconds: float = 0.0


@dataclass(frozen=True)
class _RunBatch:
    """A batch of daily runs that are processed together."""

    warehouse: Warehouse
    dates: Sequence[date]
    as_of: datetime
    stage_folder: str | None

    def execute(self, input_folder: str, holdings: DataFrame) -> list[LoadLogEntry]:
        spark = self.warehouse.spark
        with ExitStack() as cache_stack:
            parsed = {}
            for feed in FEEDS:
                documents = _filter_by_run_dates(
                    read_documents(spark, input_folder, feed.source), self.dates
                )
                parsed[feed] = cache_stack.enter_context(cached(feed.parse(documents)))
            steps = [partial(self._extract, feed, parsed[feed]) for feed in FEEDS]
            with default_settings(
                spark, _EXTRACT_SETTINGS if self.stage_folder else {}
            ):
                *extracts, snapshots = run_in_parallel(
                    spark, [*steps, partial(self._extract_portfolio, holdings)]
                )
            failures = self._failures(extracts)
            valid_dates = [day for day in self.dates if day not in failures]
            results = run_in_parallel(
                spark,
                [
                    partial(self._load, *pair, valid_dates)
                    for pair in zip(FEEDS, extracts)
                ],
            )
            # Appended rows can be hidden until their run completes. An overwrite cannot, so it runs last.
            results.append(self._load_portfolio(snapshots, valid_dates))
            entries = [
                self._entry(day, metrics, failures.get(day))
                for day in self.dates
                for metrics in results
            ]
            self._save_reports(entries, STOCK_FEED.records(parsed[STOCK_FEED]))
        return entries

    def _handed_on(self, rows: DataFrame, name: str) -> DataFrame:
        """Return the input for the next stage, round-tripped through CSV if staging is enabled."""
        return (
            stage_csv(rows, f"{self.stage_folder}/{name}", "run_date")
            if self.stage_folder
            else rows
        )

    def _counted(self, rows: DataFrame, name: str) -> tuple[DataFrame, Counter[date]]:
        """Return the result of :meth:`_handed_on` and its row count per run. Staged rows are counted on write."""
        if not self.stage_folder:
            return rows, _count_rows_per_run(rows)
        counts = self._run_counts()
        return self._handed_on(counts.watch(rows), name), counts.get()

    def _run_counts(self) -> RowCounts:
        return RowCounts({day: is_in_dates("run_date", [day]) for day in self.dates})

    def _extract(self, feed: Feed, parsed: DataFrame) -> _TableMetrics:
        metrics = _TableMetrics(
            feed.table.name, *self._counted(feed.records(parsed), f"{feed.name}_data")
        )
        skipped_counts = self._run_counts()
        total_skipped = record_skipped_payloads(
            feed, parsed, self.warehouse, self.dates, skipped_counts
        )
        return (
            replace(metrics, errors=skipped_counts.get()) if total_skipped else metrics
        )

    def _extract_portfolio(self, holdings: DataFrame) -> DataFrame:
        if self.stage_folder:
            return self._stage_portfolio(holdings)
        snapshots = (
            holdings.withColumn("run_date", lit(day.isoformat()).cast("date"))
            for day in self.dates
        )
        return reduce(DataFrame.union, snapshots)

    def _stage_portfolio(self, holdings: DataFrame) -> DataFrame:
        """Stage a copy of the snapshot per run, exploding each lot across run dates so one read serves many runs."""
        chunks = batched((day.isoformat() for day in self.dates), RUNS_PER_READ)
        copies = (
            holdings.withColumn(
                "run_date", explode(lit(list(days)).cast("array<date>"))
            )
            for days in chunks
        )
        return self._handed_on(reduce(DataFrame.union, copies), "portfolio_data")

    def _failures(self, extracts: Sequence[_TableMetrics]) -> dict[date, str]:
        """Return an error message for each run date on which a required feed has no records."""
        failures = {}
        for day in self.dates:
            empty_sources = [
                feed.source
                for feed, metrics in zip(FEEDS, extracts)
                if feed.essential and not metrics.extracted[day]
            ]
            if empty_sources:
                failures[day] = f"No records in {' or '.join(empty_sources)}"
                log.error("The run of %s failed. %s", day, failures[day])
        return failures

    def _load(
        self, feed: Feed, extract: _TableMetrics, valid_dates: Sequence[date]
    ) -> _TableMetrics:
        start_time = time.monotonic()
        transformed = feed.transform(
            _filter_by_run_dates(extract.records, valid_dates), self.as_of
        )
        loaded_counts = RowCounts(
            {day: col(LOAD_ID) == run_id(day) for day in self.dates}
        )
        self._append(
            feed.table,
            self._handed_on(transformed, f"{feed.name}_transformed"),
            loaded_counts,
        )
        return replace(
            extract, loaded=loaded_counts.get(), seconds=time.monotonic() - start_time
        )

    def _load_portfolio(
        self, snapshots: DataFrame, valid_dates: Sequence[date]
    ) -> _TableMetrics:
        """Overwrite the portfolio table once, for the last valid run, since all runs share the same snapshot."""
        spec = PORTFOLIO.table
        if not valid_dates:
            row_count = _filter_by_run_dates(snapshots, self.dates[-1:]).count()
            return _TableMetrics(
                spec.name, snapshots, Counter(dict.fromkeys(self.dates, row_count))
            )
        start_time = time.monotonic()
        lots = _filter_by_run_dates(snapshots, valid_dates[-1:])
        observation = Observation()
        _, quarantined = quarantine_incomplete(
            PORTFOLIO, lots, self.warehouse, run_id(valid_dates[-1])
        )
        # The load scans every lot anyway, so observe the extracted row count in the same pass.
        valid_rows, _ = split_required(
            lots.observe(observation, F.count("*").alias("rows")), spec.required
        )
        transformed = self._handed_on(
            PORTFOLIO.transform(valid_rows, self.as_of), "portfolio_transformed"
        )
        loaded = self.warehouse.table(spec).replace(transformed.drop("run_date"))
        extracted = Counter(dict.fromkeys(self.dates, observation.get["rows"]))
        errors, loaded = (
            Counter(dict.fromkeys(valid_dates, count))
            for count in (quarantined, loaded)
        )
        return _TableMetrics(
            spec.name,
            snapshots,
            extracted,
            errors,
            loaded,
            time.monotonic() - start_time,
        )

    def _append(
        self, spec: TableSpec, rows: DataFrame, counts: RowCounts | None = None
    ) -> None:
        """Append rows idempotently, replacing any written by earlier attempts at these runs, including failed ones."""
        rows = rows.withColumn(LOAD_ID, run_id_column())
        load_ids = [run_id(day) for day in self.dates]
        self.warehouse.table(spec).append(
            rows, load_ids, new_columns="drop", counts=counts
        )

    def _entry(
        self, day: date, metrics: _TableMetrics, error_message: str | None
    ) -> LoadLogEntry:
        return LoadLogEntry(
            run_id(day),
            metrics.table_name,
            self.as_of,
            records_extracted=metrics.extracted[day],
            records_transformed=metrics.loaded[day],
            records_loaded=metrics.loaded[day],
            errors=metrics.errors[day],
            execution_time_seconds=metrics.seconds,
            status=FAILED if error_message else SUCCESS,
            error_message=error_message,
        )

    def _save_reports(self, entries: Sequence[LoadLogEntry], bars: DataFrame) -> None:
        count_aggs = [
            F.sum(when(col("table_name") == spec.name, col(count_column))).alias(
                f"{dataset}_{suffix}"
            )
            for dataset, spec in DATASET_TABLES.items()
            for count_column, suffix in (
                ("records_extracted", "count"),
                ("records_loaded", "loaded"),
            )
        ]
        runs = load_entries_to_df(self.warehouse.spark, entries).groupBy(
            _parse_run_date("pipeline_run_id")
        )
        runs = runs.agg(
            F.max("status").alias("status"),
            *count_aggs,
            F.sum("records_loaded").alias("total_loaded"),
        )
        symbols = (
            bars.filter(col("symbol") != "")
            .groupBy("run_date")
            .agg(collect_set("symbol").alias("symbols"))
        )
        scheduled_at = utc_midnight("run_date") + SCHEDULE_OFFSET
        report_columns = {
            "execution_date": second_text(scheduled_at),
            "duration_seconds": seconds_between(scheduled_at, lit(self.as_of)),
            "symbols": format_symbol_list(col("symbols")),
        }
        self._append(
            RUN_REPORTS,
            runs.join(symbols, "run_date", "left").withColumns(report_columns),
        )


def _filter_by_run_dates(rows: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    return rows.filter(is_in_dates("run_date", run_dates))


def _count_rows_per_run(rows: DataFrame) -> Counter[date]:
    """Collect the row count per run to the driver. The result is small, as there is at most one run a day."""
    return Counter(dict(rows.groupBy("run_date").count().collect()))


def _parse_run_date(column_name: str) -> Column:
    return substring_index(column_name, RUN_PREFIX, -1).cast("date").alias("run_date")
