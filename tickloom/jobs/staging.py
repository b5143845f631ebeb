"""Pipeline stages that read staged CSV extracts: the transform and the per-run summary report."""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tickloom.functions.dates import seconds_between
from tickloom.functions.display import second_text
from tickloom.session import checkpoint, run_in_parallel
from tickloom.sources.csv_files import read_csv, stage_csv
from tickloom.sources.staged_files import (
    FILE_SCHEMAS,
    get_latest_files,
    parse_file_records,
)
from tickloom.sources.tables import create_literal_df
from tickloom.transforms.crypto import transform_crypto
from tickloom.transforms.news import transform_news
from tickloom.transforms.portfolio import transform_portfolio
from tickloom.transforms.stocks import transform_stock_documents
from tickloom.warehouse.specs import (
    CRYPTO_PRICES,
    MARKET_NEWS,
    STOCK_PRICES,
    USER_PORTFOLIO,
)

# The target warehouse table for each dataset.
DATASET_TABLES = {
    "stock": STOCK_PRICES,
    "crypto": CRYPTO_PRICES,
    "news": MARKET_NEWS,
    "portfolio": USER_PORTFOLIO,
}
# A run only proceeds if both of these datasets have at least one record.
REQUIRED_DATASETS = ("stock", "crypto")

_TRANSFORMS = {
    "stock": lambda rows, as_of: transform_stock_documents(
        rows, as_of, document="run_id", arrival=["line"]
    ),
    "crypto": transform_crypto,
    "news": lambda rows, as_of: transform_news(
        rows, as_of, within=["run_id"], arrival="line"
    ),
    "portfolio": transform_portfolio,
}


def transform_files(files: DataFrame, dataset: str, as_of: datetime) -> DataFrame:
    """Apply a dataset's transform to each run's file separately."""
    return _TRANSFORMS[dataset](parse_file_records(files, dataset), as_of).drop("line")


def transform_staged_runs(staged: DataFrame, folder: str, as_of: datetime) -> DataFrame:
    """Transform the four files of each run that has the required datasets into ``folder/DATASET_transformed``.

    Return the input and output record counts per run and dataset. Runs are identified by the ``run_id``
    column; partitioning by it would create one small file per run.
    """
    has_required_data = col("dataset").isin(*REQUIRED_DATASETS) & (
        col("record_count") > 0
    )
    run_ok = count_if(has_required_data).over(Window.partitionBy("run_id")) == len(
        REQUIRED_DATASETS
    )
    files = checkpoint(get_latest_files(staged).withColumn("run_ok", run_ok))

    def write_transformed(dataset: str) -> DataFrame:
        written = stage_csv(
            transform_files(files.filter("run_ok"), dataset, as_of),
            f"{folder}/{dataset}_transformed",
        )
        return written.select(
            "run_id", lit(dataset).alias("dataset"), lit(1).alias("written")
        )

    results = run_in_parallel(
        staged.sparkSession,
        [partial(write_transformed, dataset) for dataset in FILE_SCHEMAS],
    )
    dfs = [staged.select("run_id"), files.drop("records"), *results]
    dataset_counts = [
        struct(
            lit(dataset).alias("dataset"),
            _sum_for_datasets("record_count", dataset).alias("records_in"),
            _sum_for_datasets("written", dataset).alias("records_out"),
        )
        for dataset in FILE_SCHEMAS
    ]
    runs = _union_by_name(dfs).groupBy("run_id")
    totals = runs.agg(
        array(*dataset_counts).alias("datasets"),
        (count_if("run_ok") > 0).alias("run_ok"),
    )
    return totals.select("run_id", inline("datasets"), "run_ok")


def read_transformed(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Read a dataset written by :func:`transform_staged_runs`, using its transform's output schema."""
    empty_df = create_literal_df(
        spark, [], "run_id string, dataset string, records array<string>"
    )
    schema = transform_files(empty_df, dataset, datetime.fromtimestamp(0, UTC)).schema
    return read_csv(spark, f"{folder}/{dataset}_transformed", schema)


def format_symbol_list(symbols: Column) -> Column:
    """Format an array of symbols as a sorted, comma-separated string, or "N/A" if there are none."""
    return when(
        array_size(symbols) > 0, array_join(sort_array(symbols), ", ")
    ).otherwise("N/A")


def summarise_runs(staged: DataFrame) -> DataFrame:
    """Return each run's start time, duration, record count per extract and symbols covered."""
    counts = get_latest_files(staged).drop("records")
    symbols = parse_file_records(get_latest_files(staged, "stock"), "stock").select(
        "run_id", "symbol"
    )
    dfs = [staged.select("run_id", "scheduled_at", "written_at"), counts, symbols]
    summary_aggs = [
        second_text(F.min("scheduled_at")).alias("execution_date"),
        seconds_between(F.min("scheduled_at"), F.max("written_at")).alias(
            "duration_seconds"
        ),
        *(
            _sum_for_datasets("record_count", dataset).alias(f"{dataset}_count")
            for dataset in FILE_SCHEMAS
        ),
        _sum_for_datasets("record_count", *FILE_SCHEMAS).alias("total_extracted"),
        # A run's symbols all come from one file, which bounds the size of the collected set.
        format_symbol_list(collect_set("symbol")).alias("symbols"),
    ]
    return _union_by_name(dfs).groupBy("run_id").agg(*summary_aggs)


def save_run_summaries(staged: DataFrame, folder: str) -> DataFrame:
    """Write the run summaries to a new report folder as JSON Lines and return them."""
    summaries = summarise_runs(staged)
    summaries.write.json(folder)
    return staged.sparkSession.read.schema(summaries.schema).json(folder)


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _sum_for_datasets(column: str, *datasets: str) -> Column:
    return coalesce(F.sum(when(col("dataset").isin(*datasets), col(column))), lit(0))
