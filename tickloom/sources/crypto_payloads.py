"""Parse crypto API responses: current quotes for multiple coins and price history for a single coin."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    forall,
    get,
    inline,
    map_contains_key,
    map_entries,
    posexplode,
    reverse,
    size,
    struct,
    timestamp_millis,
    transform,
    unix_micros,
    when,
)

from tickloom.functions.dates import SECONDS_PER_DAY
from tickloom.functions.numbers import finite, parse_number
from tickloom.sources.json_bodies import (
    deduplicated_entries,
    rejection_reason,
    with_parsed_document,
)

# Maps each quote column to its source field in the API response.
QUOTE_FIELDS = {
    "price_usd": "usd",
    "market_cap": "usd_market_cap",
    "volume_24h": "usd_24h_vol",
    "change_24h": "usd_24h_change",
}

# Supported timestamp range (years 1 to 9999) in epoch milliseconds.
_TIMESTAMP_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def parse_quote_payloads(payloads: DataFrame) -> DataFrame:
    """Return one row per payload with a parsed ``quotes`` array or a rejection ``reason``.

    A valid body is a JSON object that maps each coin to an object.
    """
    coins = col("coins")
    is_valid = forall(coins, lambda coin: coin["value"].isNotNull())
    return (
        with_parsed_document(payloads, "map<string, map<string, string>>")
        .withColumn("coins", deduplicated_entries(col("document")))
        .withColumn("quotes", when(is_valid, transform(coins, _extract_quote_strings)))
        .drop("body", "document", "coins")
        .dropDuplicates(["payload_id"])
        .withColumn("reason", rejection_reason("quotes"))
    )


def payload_quotes(parsed: DataFrame) -> DataFrame:
    """Explode valid payloads into raw quotes, one row per payload and coin.

    Missing fields default to 0, and non-numeric values become null.
    """
    raw_quotes = parsed.select(
        "payload_id", "run_date", col("fetched_at").alias("timestamp"), inline("quotes")
    )
    return raw_quotes.withColumns(
        {column: parse_number(column) for column in QUOTE_FIELDS}
    )


def parse_history_payloads(payloads: DataFrame) -> DataFrame:
    """Return one row per payload with a parsed ``points`` array or a rejection ``reason``.

    A body is valid if every ``prices`` entry is a pair of integer epoch milliseconds and a number or null.
    """
    prices = col("document.prices")
    is_valid = forall(prices, lambda pair: (size(pair) == 2) & (get(pair, 0) % 1 == 0))
    return (
        with_parsed_document(payloads, "struct<prices: array<array<double>>>")
        .withColumn("points", when(is_valid, prices))
        .drop("body", "document")
        .dropDuplicates(["payload_id"])
        .withColumn("reason", rejection_reason("points"))
    )


def extract_history_points(parsed: DataFrame, days: int | None = None) -> DataFrame:
    """Return one row per price point, optionally limited to a lookback of ``days`` ending at the fetch time."""
    points = parsed.select("*", posexplode("points").alias("point_index", "pair"))
    epoch_millis = get("pair", 0)
    if days is None:
        in_range = epoch_millis.between(*_TIMESTAMP_RANGE)
    else:
        age_micros = unix_micros("fetched_at") - epoch_millis * 1000
        in_range = age_micros.between(0, days * SECONDS_PER_DAY * 1_000_000)
    return points.filter(in_range).select(
        "payload_id",
        "point_index",
        "crypto_id",
        timestamp_millis(epoch_millis.cast("long")).alias("timestamp"),
        finite(get("pair", 1)).alias("price"),
    )


def crypto_rejects(parsed: DataFrame) -> DataFrame:
    """Return rejected quote or history payloads with their rejection reason."""
    return parsed.filter(col("reason").isNotNull()).drop("quotes", "points")


def _extract_quote_strings(coin: Column) -> Column:
    # Reverse the entries so lookups find the last occurrence of a duplicate key.
    fields = reverse(map_entries(coin["value"]))

    def get_field_value(name: str) -> Column:
        position = array_position(fields["key"], name).cast("int")
        return when(
            map_contains_key(coin["value"], name), get(fields, position - 1)["value"]
        ).otherwise("0")

    quote_cols = [
        get_field_value(name).alias(column) for column, name in QUOTE_FIELDS.items()
    ]
    return struct(coin["key"].alias("crypto_id"), *quote_cols)
