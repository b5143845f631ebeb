"""Read and write folders of CSV files so that values round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which would drop any NUL that precedes a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable across tasks, so keep them small.
_RECORDS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, folder: str, run_column: str | None = None) -> None:
    """Write CSV files with headers, nulls as empty fields, empty strings as ``""`` and timestamps in UTC.

    With ``run_column``, the output is partitioned by run, and a retry overwrites only that run's partition.
    Without it, the folder must not exist yet.
    """
    writer = rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE)
    if run_column:
        writer = (
            writer.partitionBy(run_column)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
    writer.csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by :func:`write_csv`."""
    # By default Spark also reads a quoted empty field as null. Use a null marker that cannot
    # match any field so only unquoted empty fields become null.
    options = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex}
    return spark.read.schema(schema).options(**options).csv(folder)


def stage_csv(rows: DataFrame, folder: str, run_column: str | None = None) -> DataFrame:
    """Write ``rows`` as CSV and read them back for the next pipeline stage."""
    write_csv(rows, folder, run_column)
    return read_csv(rows.sparkSession, folder, rows.schema).select(*rows.columns)
