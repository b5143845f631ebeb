"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Results are printed, or written as Parquet if --output specifies a new folder. The exit status
is 1 if a daily run failed.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tickloom.dashboard.refresh import refresh_panels, save_panels
from tickloom.dashboard.stocks import DATE_RANGES
from tickloom.jobs import incremental
from tickloom.jobs.catch_up import load_staged_runs
from tickloom.jobs.daily import RUN_REPORTS, run_daily
from tickloom.jobs.loads import (
    DATASETS,
    backfill_watchlist,
    load_extracts,
    read_extracts,
    rebuild_dataset,
)
from tickloom.jobs.staging import save_run_summaries, transform_staged_runs
from tickloom.plans import named_queries
from tickloom.session import build_session
from tickloom.sources.holdings import read_database_table
from tickloom.sources.tables import read_table, stream_table
from tickloom.sources.watchlist import build_watchlist
from tickloom.streaming import crypto, news, stocks
from tickloom.streaming.runner import run_available_now
from tickloom.warehouse import Warehouse
from tickloom.warehouse.metrics import FAILED, get_effective_load_entries
from tickloom.warehouse.specs import CORE_TABLES, TableSpec

# Streaming job name -> (source table, job function).
STREAMS = {
    "bar-ingest": ("stock_payloads", stocks.ingest_payloads),
    "bar-dedup": ("stock_bars", stocks.emit_once),
    "indicators": ("stock_bars", stocks.maintain_indicators),
    "daily-volume": ("stock_bars", stocks.maintain_daily_volume),
    "quote-append": ("crypto_quotes", crypto.append_once),
    "quote-board": ("crypto_quotes", crypto.maintain_board),
    "candles": ("crypto_quotes", crypto.maintain_candles),
    "sentiment": ("headlines", news.maintain_sentiment),
}

# Tables that batch loads and streams append to, keyed by name.
APPEND_TABLES = {spec.name: spec for spec in (*CORE_TABLES, RUN_REPORTS)} | {
    spec.name: spec
    for module in (incremental, stocks, crypto, news)
    for spec in vars(module).values()
    if isinstance(spec, TableSpec)
}

_FOLDER_OPTION_HELP = {
    "input": "folder of the input tables, NAME.parquet each",
    "warehouse": "root folder of the warehouse",
    "landing": "folder in which Parquet files arrive",
    "into": "new folder for the files that the command writes",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in the active Spark session, creating one if needed, and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name}: {query.__doc__}" for name, query in named_queries().items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    return options.run(SparkSession.getActiveSession() or build_session(), options) or 0


def _cmd_daily(spark: SparkSession, options: argparse.Namespace) -> int:
    """Extract, validate, transform, load and log the runs that have not succeeded yet."""
    holdings = (
        read_database_table(spark, *options.holdings) if options.holdings else None
    )
    warehouse = Warehouse(spark, options.warehouse)
    report = run_daily(
        options.input,
        warehouse,
        options.as_of,
        options.run_dates,
        holdings,
        options.stages,
    )
    _write_or_show(report.orderBy("run_date", "table_name"), options)
    return 0 if report.filter(col("status") == FAILED).isEmpty() else 1


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the four extracted tables. Reusing a run id resumes an interrupted load."""
    warehouse = Warehouse(spark, options.warehouse)
    load_extracts(
        read_extracts(spark, options.input), warehouse, options.run_id, options.as_of
    )
    _write_or_show(get_effective_load_entries(warehouse, [options.run_id]), options)


def _cmd_rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild a table from its archived extracts, e.g. after a bad load."""
    [dataset] = (dataset for dataset in DATASETS if dataset.table.name == options.table)
    source_df = read_table(spark, options.input, dataset.source)
    result = rebuild_dataset(
        dataset,
        source_df,
        Warehouse(spark, options.warehouse),
        options.run_id,
        options.as_of,
    )
    print(f"Loaded {result.loaded} rows and quarantined {result.set_aside}.")


def _cmd_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files created by appends to a table."""
    num_compacted = (
        Warehouse(spark, options.warehouse)
        .table(APPEND_TABLES[options.table])
        .compact()
    )
    print(f"Compacted {num_compacted} partitions.")


def _cmd_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill all bars and headlines for the selected stocks."""
    extracts = read_extracts(spark, options.input)
    warehouse = Warehouse(spark, options.warehouse)
    report = backfill_watchlist(
        _resolve_watchlist(spark, options),
        extracts,
        warehouse,
        options.run_id,
        options.as_of,
    )
    _write_or_show(report, options)


def _cmd_staged(spark: SparkSession, options: argparse.Namespace) -> None:
    """Transform each run's staged CSV extracts, optionally load them, and save the run summaries."""
    staged_files = read_table(spark, options.input, "staged_files")
    if options.warehouse:
        counts = load_staged_runs(
            staged_files,
            options.into,
            Warehouse(spark, options.warehouse),
            options.as_of,
        )
    else:
        counts = transform_staged_runs(staged_files, options.into, options.as_of)
    save_run_summaries(staged_files, f"{options.into}/summaries")
    _write_or_show(counts, options)


def _cmd_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume a streaming job on the files in the landing folder."""
    table, job = STREAMS[options.job]
    writer = job(
        stream_table(spark, options.landing, table), Warehouse(spark, options.warehouse)
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _cmd_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build and write the table for each dashboard panel."""
    warehouse = Warehouse(spark, options.warehouse)
    watchlist = _resolve_watchlist(spark, options)
    save_panels(
        refresh_panels(
            warehouse, watchlist, options.range, options.as_of, options.user
        ),
        options.into,
    )


def _cmd_counts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the stored rows per table and day."""
    _write_or_show(
        Warehouse(spark, options.warehouse)
        .daily_row_counts()
        .orderBy(desc("partition_day")),
        options,
    )


def _cmd_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement against the five warehouse tables."""
    _write_or_show(
        Warehouse(spark, options.warehouse).sql(options.statement, dict(options.bind)),
        options,
    )


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the named queries."""
    _write_or_show(named_queries()[options.name](spark, options.input), options)


def _resolve_watchlist(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.stocks or options.coins:
        return build_watchlist(spark, options.stocks, options.coins)
    if not options.input:
        raise SystemExit(
            "Name the --stocks and --coins, or an --input folder with a watch list."
        )
    return read_table(spark, options.input, "watchlist")


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(50, truncate=60)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="time of the run (default: now)",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result there instead of showing its start",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in folder_options:
            subparser.add_argument(
                f"--{option}",
                required=True,
                metavar="FOLDER",
                help=_FOLDER_OPTION_HELP[option],
            )
        return subparser

    daily = add_command("daily", _cmd_daily, "input", "warehouse")
    daily.add_argument(
        "--run-dates",
        nargs="+",
        type=date.fromisoformat,
        help="default: all that have input",
    )
    daily.add_argument(
        "--holdings",
        nargs=2,
        metavar=("JDBC_URL", "TABLE"),
        help="default: the landed snapshot",
    )
    daily.add_argument(
        "--stages",
        metavar="FOLDER",
        help="new folder through which the stages pass CSV files",
    )

    load = add_command("load", _load, "input", "warehouse")
    backfill = add_command("backfill", _cmd_backfill, "input", "warehouse")
    rebuild = add_command("rebuild", _cmd_rebuild, "input", "warehouse")
    rebuild.add_argument("table", choices=[dataset.table.name for dataset in DATASETS])
    for command in (load, backfill, rebuild):
        command.add_argument(
            "--run-id", required=True, help="repeating a run id stores nothing twice"
        )

    add_command("compact", _cmd_compact, "warehouse").add_argument(
        "table", choices=APPEND_TABLES
    )

    staged = add_command("staged", _cmd_staged, "input", "into")
    staged.add_argument(
        "--warehouse", metavar="FOLDER", help="load the results into this warehouse"
    )

    stream = add_command("stream", _cmd_stream, "landing", "warehouse")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch per interval: '5 minutes'",
    )

    dashboard = add_command("dashboard", _cmd_dashboard, "warehouse", "into")
    dashboard.add_argument("--input", metavar="FOLDER", help="folder of the watch list")
    dashboard.add_argument("--range", choices=DATE_RANGES, default="Last 30 Days")
    dashboard.add_argument(
        "--user", type=int, help="whose portfolio to show (default: everyone's)"
    )
    for command in (backfill, dashboard):
        command.add_argument(
            "--stocks", nargs="+", default=(), help="default: those of the watch list"
        )
        command.add_argument(
            "--coins", nargs="+", default=(), help="default: those of the watch list"
        )

    add_command("counts", _cmd_counts, "warehouse")

    sql = add_command("sql", _cmd_sql, "warehouse")
    sql.add_argument("statement")
    sql.add_argument(
        "--bind",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="value of :NAME",
    )

    add_command("query", _cmd_query, "input").add_argument(
        "name", choices=named_queries(), metavar="NAME"
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser
