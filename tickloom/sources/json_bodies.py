"""Strict JSON parsing for the ``body`` of landed API responses."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def is_http_ok() -> Column:
    """Check whether the response status is HTTP 200."""
    return col("http_status").eqNullSafe(200)


def with_parsed_document(payloads: DataFrame, schema: str) -> DataFrame:
    """Parse the body into ``document`` if the request succeeded and it is a single JSON value matching ``schema``.

    ``from_json`` ignores trailing content, so the body is wrapped in an envelope with exactly two random keys.
    This detects any body that closes the envelope early or injects extra keys.
    """
    body_key = uuid.uuid4().hex
    sentinel_key = uuid.uuid4().hex
    prefix = lit(f'{{"_parts":{{"{body_key}":[')
    suffix = lit(f'],"{sentinel_key}":[]}}}}')
    envelope = concat(prefix, when(is_http_ok(), col("body")), suffix)
    parsed = from_json(
        envelope,
        f"_parts map<string, array<{schema}>>, _corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    values = col("_parts")[body_key]
    is_valid = (
        (map_keys("_parts") == lit([body_key, sentinel_key]))
        & col("_corrupt").isNull()
        & (size(values) == 1)
    )
    # The generator stops the optimizer from duplicating the parse in every filter and column that uses its result.
    unpacked = payloads.select("*", inline(array(parsed)))
    return unpacked.select(
        *payloads.columns, when(is_valid, get(values, 0)).alias("document")
    )


def quote_json_numbers(body: Column) -> Column:
    """Quote the body's numbers if any field has a fraction or exponent, which Spark would round and reformat."""
    prefix_pattern = r"""(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+"""
    number_pattern = r"-?+(?>0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
    quoted = regexp_replace(
        body, rf"\G({prefix_pattern})({number_pattern})(?!\s*:)", '$1"$2"'
    )
    return when(body.rlike(r":\s*+-?\d++[.eE]"), quoted).otherwise(body)


def deduplicated_entries(json_object: Column) -> Column:
    """Return the entries of a JSON object parsed as a map, keeping the last occurrence of each key."""
    keys = map_keys(json_object)
    entries = map_entries(json_object)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_unique_keys = size(array_distinct(keys)) == size(keys)
    return when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def rejection_reason(parsed_column: str) -> Column:
    """Return the rejection reason for an HTTP error or a null ``parsed_column`` array, or null if accepted."""
    return when(~is_http_ok(), "http_error").when(
        col(parsed_column).isNull(), "bad_body"
    )
