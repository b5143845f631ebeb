"""Parse daily-bar API responses, which contain either one symbol's bars keyed by date or an error message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    exists,
    forall,
    from_json,
    get,
    inline,
    lit,
    map_contains_key,
    map_values,
    octet_length,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
)

from tickloom.functions.dates import parse_iso_date
from tickloom.functions.numbers import DECIMAL_PATTERN, is_finite, parse_whole_number
from tickloom.sources.json_bodies import (
    is_http_ok,
    deduplicated_entries,
    quote_json_numbers,
    with_parsed_document,
)

# JSON keys for the time series and for messages explaining its absence, plus the fallback message.
SERIES_KEY = "Time Series (Daily)"
MESSAGE_KEYS = ("Note", "Error Message")
DEFAULT_ERROR_MESSAGE = "Unknown error"

# Bar values are read by position, not by key: these four prices, then the volume.
PRICE_FIELDS = ("open", "high", "low", "close")

# Scientific notation is rejected in both quoted and unquoted values.
_OHLCV_PATTERN = rf"^{DECIMAL_PATTERN}(?:,{DECIMAL_PATTERN}){{4}}\z"
# Numeric strings up to this length cannot overflow a double.
_MAX_SAFE_NUMERAL_LENGTH = 308


def parse_stock_payloads(payloads: DataFrame) -> DataFrame:
    """Return one row per payload with a parsed ``bars`` array, which is null if any part is malformed.

    Bodies are parsed before deduplication so the shuffle carries typed bars. Only rejected
    payloads keep their body, which :func:`stock_rejects` uses to determine the rejection reason.
    """
    quoted_payloads = payloads.withColumns(
        {"body": quote_json_numbers(col("body")), "sent": col("body")}
    )
    documents = with_parsed_document(
        quoted_payloads, f"struct<`{SERIES_KEY}`: map<string, map<string, string>>>"
    )
    days = col("days")
    is_valid = (size(days) > 0) & forall(days, _is_valid_bar)
    return (
        documents.withColumn("days", deduplicated_entries(col("document")[SERIES_KEY]))
        .withColumn("bars", when(is_valid, transform(days, _parse_bar)))
        .withColumn("body", when(col("bars").isNull(), col("sent")))
        .drop("document", "days", "sent")
        .dropDuplicates(["payload_id"])
    )


def payload_bars(parsed: DataFrame) -> DataFrame:
    """Explode valid payloads into raw bars, one row per payload and date."""
    fetched_at = col("fetched_at").alias("extraction_timestamp")
    bars = parsed.select("payload_id", "run_date", "symbol", fetched_at, inline("bars"))
    return bars.select(
        "payload_id",
        "run_date",
        "date",
        "symbol",
        *PRICE_FIELDS,
        "volume",
        "extraction_timestamp",
    )


def stock_rejects(parsed: DataFrame) -> DataFrame:
    """Return rejected payloads with the rejection ``reason`` and the API's error ``message``, if any."""
    rejected = with_parsed_document(
        parsed.filter(col("bars").isNull()), "map<string, string>"
    )
    reason = (
        when(~is_http_ok(), "http_error")
        .when(col("document").isNull(), "bad_json")
        .when(~map_contains_key("document", SERIES_KEY), "no_series")
        .otherwise("bad_series")
    )
    message = coalesce(
        *map(_get_string_field, MESSAGE_KEYS), lit(DEFAULT_ERROR_MESSAGE)
    )
    return (
        rejected.withColumn("reason", reason)
        .withColumn("message", when(col("reason") == "no_series", message))
        .select("payload_id", "run_date", "symbol", "http_status", "reason", "message")
    )


def _is_valid_bar(day: Column) -> Column:
    values = map_values(day["value"])
    volume = get(values, len(PRICE_FIELDS))
    return (
        parse_iso_date(day["key"]).isNotNull()
        & (size(values) == len(PRICE_FIELDS) + 1)
        & array_join(values, ",", null_replacement="0").rlike(_OHLCV_PATTERN)
        & ~exists(values, _overflows).eqNullSafe(True)
        & (volume.isNull() | parse_whole_number(volume).isNotNull())
    )


def _overflows(numeral: Column) -> Column:
    return (octet_length(numeral) > _MAX_SAFE_NUMERAL_LENGTH) & ~is_finite(
        numeral.try_cast("double")
    )


def _parse_bar(day: Column) -> Column:
    values = map_values(day["value"])
    prices = [
        get(values, position).try_cast("double").alias(name)
        for position, name in enumerate(PRICE_FIELDS)
    ]
    volume = parse_whole_number(get(values, len(PRICE_FIELDS)))
    return struct(
        day["key"].try_cast("date").alias("date"), *prices, volume.alias("volume")
    )


def _get_string_field(name: str) -> Column:
    value = from_json("body", f"`{name}` variant")[name]
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
