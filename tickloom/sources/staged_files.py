"""Parse CSV extracts staged in a table with one whole file per row.

Each file has its own header and column order, and ``from_csv`` supports neither headers nor multiple
records. The content is therefore split into records and fields with regular expressions, inside the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    desc,
    get,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tickloom.functions import as_column
from tickloom.functions.dates import parse_iso_date, parse_utc_timestamp
from tickloom.functions.numbers import parse_number, parse_whole_number
from tickloom.functions.text import empty_as_null
from tickloom.operators.picking import top_per_key

# Column names and types for each dataset's file, DATASET_data.csv.
FILE_SCHEMAS = {
    "stock": {
        "date": "date",
        "open": "double",
        "high": "double",
        "low": "double",
        "close": "double",
        "volume": "double",
        "symbol": "string",
        "extraction_timestamp": "timestamp",
    },
    "crypto": {
        "crypto_id": "string",
        "price_usd": "double",
        "market_cap": "double",
        "volume_24h": "double",
        "change_24h": "double",
        "timestamp": "timestamp",
    },
    "news": {
        "symbol": "string",
        "title": "string",
        "url": "string",
        "source": "string",
        "scraped_at": "timestamp",
    },
    "portfolio": {
        "user_id": "bigint",
        "symbol": "string",
        "quantity": "double",
        "purchase_price": "double",
        "purchase_date": "date",
        "asset_type": "string",
        "created_at": "timestamp",
        "extraction_timestamp": "timestamp",
    },
}

_PARSERS_BY_TYPE = {
    "string": as_column,
    "double": parse_number,
    "bigint": parse_whole_number,
    "date": parse_iso_date,
    "timestamp": parse_utc_timestamp,
}

# Quotes are special only at the start of a field. Possessive quantifiers avoid stack overflows on long fields.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?![ \t\r]*+(?:\n|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def get_latest_files(staged_files: DataFrame, *datasets: str) -> DataFrame:
    """Return the latest file for each run and dataset (all four by default), split into ``records``.

    The first record is the header, and blank lines are skipped. ``record_count`` excludes both.
    """
    file_names = [f"{dataset}_data.csv" for dataset in datasets or FILE_SCHEMAS]
    latest = top_per_key(
        staged_files.filter(col("file_name").isin(file_names)),
        ["run_id", "file_name"],
        [desc("file_id")],
    )
    records = regexp_extract_all(coalesce("content", lit("")), lit(_RECORD_PATTERN), 0)
    files = latest.select(
        "run_id",
        substring_index("file_name", "_", 1).alias("dataset"),
        records.alias("records"),
    )
    return files.withColumn(
        "record_count", greatest(size("records") - 1, lit(0)).cast("long")
    )


def parse_file_records(files: DataFrame, dataset: str) -> DataFrame:
    """Parse one dataset's files into typed rows, with ``run_id`` and the record index in ``line``.

    Columns are matched by header name. Empty fields, missing columns and unparseable values become null.
    Strings such as ``NA`` are preserved.
    """
    schema = FILE_SCHEMAS[dataset]
    positions = struct(
        *(array_position("header", name).cast("int").alias(name) for name in schema)
    )
    # Split records before exploding, or each downstream filter on a field would split them again.
    data_rows = transform(F.slice("records", 2, size("records")), _split_fields)
    records = (
        files.filter(col("dataset") == dataset)
        .withColumn("header", _split_fields(get("records", 0)))
        .withColumn("positions", positions)
        .select("run_id", "positions", posexplode(data_rows).alias("line", "fields"))
        .withColumns(
            {
                name: empty_as_null(get("fields", col("positions")[name] - 1))
                for name in schema
            }
        )
    )
    return records.select(
        "run_id",
        "line",
        *(_PARSERS_BY_TYPE[dtype](name).alias(name) for name, dtype in schema.items()),
    )


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_replace(field, rf'^"({_QUOTED_PATTERN})"?', "$1"),
            lit('""'),
            lit('"'),
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )
