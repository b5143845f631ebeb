"""Load CSV extracts staged by earlier runs. Runs are not collected to the driver, so there can be any number."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    struct,
    substr,
    when,
)

from tickloom.jobs.loads import to_json_record
from tickloom.jobs.staging import (
    DATASET_TABLES,
    read_transformed,
    transform_staged_runs,
)
from tickloom.operators.quality import split_required
from tickloom.session import checkpoint, run_in_parallel
from tickloom.warehouse import Warehouse
from tickloom.warehouse.metrics import FAILED, SUCCESS
from tickloom.warehouse.specs import (
    LOAD_ID,
    PIPELINE_METRICS,
    USER_PORTFOLIO,
    TableSpec,
    partition_by_day,
)

# Load ids for staged runs have the form "<prefix>/<run_id>".
STAGED_LOAD_PREFIX = "staged"

STAGED_REJECTS = TableSpec(
    "staged_rejects",
    "run_id string, table_name string, missing_columns array<string>, record string, rejected_at timestamp",
    period=partition_by_day("rejected_at"),
    per_load=True,
)


def load_staged_runs(
    staged_files: DataFrame, output_dir: str, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Transform each run's files into a new ``output_dir``, load the results, and log each run.

    A run with no bars or no quotes fails and loads nothing. Bars, quotes and articles are appended, replacing any
    rows previously loaded by the same run. The portfolio is overwritten from the latest run that has holdings.
    Records missing a required value go to ``staged_rejects``.

    Returns the status and the extracted, transformed, loaded and currently stored row counts per run and table.
    """
    spark = warehouse.set_up().spark
    counts = transform_staged_runs(staged_files, output_dir, as_of)
    runs = checkpoint(
        staged_files.groupBy("run_id").agg(F.min("scheduled_at").alias("scheduled_at"))
    )
    valid_dfs, rejected_dfs = {}, []
    for dataset, spec in DATASET_TABLES.items():
        records = read_transformed(spark, output_dir, dataset)
        valid_dfs[spec], invalid_df = split_required(records, spec.required)
        rejected_dfs.append(
            invalid_df.select(
                *_run_and_table_columns(spec),
                "missing_columns",
                to_json_record(records.columns),
            )
        )

    def append(spec: TableSpec, df: DataFrame) -> None:
        warehouse.table(spec).append(
            df.withColumn(LOAD_ID, _load_id_column()),
            runs.select(_load_id_column()),
            new_columns="drop",
        )

    dfs_to_append = {spec: df for spec, df in valid_dfs.items() if spec.per_load}
    dfs_to_append[STAGED_REJECTS] = reduce(DataFrame.union, rejected_dfs).withColumn(
        "rejected_at", lit(as_of)
    )
    with warehouse.loading([STAGED_LOAD_PREFIX]):
        run_in_parallel(
            spark, [partial(append, spec, df) for spec, df in dfs_to_append.items()]
        )
        portfolio_run_id = _replace_portfolio(
            valid_dfs[USER_PORTFOLIO], runs, warehouse
        )

    log_entries = checkpoint(
        _build_log_entries(counts, _counted(valid_dfs, "records_loaded"))
    )
    error_count = col("records_transformed") - col("records_loaded")
    metric_cols = {
        "pipeline_run_id": col("run_id"),
        "errors": error_count,
        "run_timestamp": lit(as_of),
    }
    append(PIPELINE_METRICS, log_entries.withColumns(metric_cols))

    stored_dfs = {
        spec: warehouse.scan(spec).withColumn(
            "run_id", _parse_run_id() if spec.per_load else lit(portfolio_run_id)
        )
        for spec in valid_dfs
    }
    report = log_entries.drop("error_message").join(
        _counted(stored_dfs, "rows_stored"), ["run_id", "table_name"], "left"
    )
    return report.fillna(0, ["rows_stored"])


def _replace_portfolio(
    lots: DataFrame, runs: DataFrame, warehouse: Warehouse
) -> str | None:
    """Overwrite the portfolio from the latest run that has lots. Return its id, or None if there is no such run."""
    runs_with_lots = runs.join(lots.select("run_id").distinct(), "run_id")
    latest_run_id = runs_with_lots.agg(
        F.max(struct("scheduled_at", "run_id"))["run_id"]
    ).first()[0]
    if latest_run_id is not None:
        warehouse.table(USER_PORTFOLIO).replace(
            lots.filter(col("run_id") == latest_run_id).drop("run_id")
        )
    return latest_run_id


def _build_log_entries(
    transform_counts: DataFrame, load_counts: DataFrame
) -> DataFrame:
    table_name = coalesce(
        *(
            when(col("dataset") == name, spec.name)
            for name, spec in DATASET_TABLES.items()
        )
    )
    log_entries = transform_counts.select(
        "run_id",
        table_name.alias("table_name"),
        when(col("run_ok"), SUCCESS).otherwise(FAILED).alias("status"),
        when(~col("run_ok"), "No stock records or no crypto records").alias(
            "error_message"
        ),
        col("records_in").alias("records_extracted"),
        col("records_out").alias("records_transformed"),
    )
    return log_entries.join(load_counts, ["run_id", "table_name"], "left").fillna(
        0, ["records_loaded"]
    )


def _counted(tables: dict[TableSpec, DataFrame], count_col: str) -> DataFrame:
    union_df = reduce(
        DataFrame.union,
        (df.select(*_run_and_table_columns(spec)) for spec, df in tables.items()),
    )
    return union_df.groupBy("run_id", "table_name").agg(count("*").alias(count_col))


def _run_and_table_columns(spec: TableSpec) -> tuple[Column, Column]:
    return col("run_id"), lit(spec.name).alias("table_name")


def _load_id_column() -> Column:
    return concat(lit(f"{STAGED_LOAD_PREFIX}/"), "run_id")


def _parse_run_id() -> Column:
    return when(
        col(LOAD_ID).startswith(f"{STAGED_LOAD_PREFIX}/"),
        substr(LOAD_ID, lit(len(STAGED_LOAD_PREFIX) + 2)),
    )
