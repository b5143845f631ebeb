"""Edge-case tests for column expressions. The malformed values are synthetic test data."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support.comparing import collect_sorted_values
from tickloom.functions import dates, display, labels, numbers, statistics, text
from tickloom.sources.tables import create_literal_df

LAST_MOMENT_OF_JUNE = datetime(2024, 6, 30, 23, 59, 59, 999_999, UTC)
BEFORE_THE_EPOCH = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)

# Each case is (function, input data type, [(input, expected), ...]).
CASES = [
    (
        numbers.finite,
        "double",
        [
            (0.0, 0.0),
            (-1e308, -1e308),
            (math.nan, None),
            (-math.inf, None),
            (None, None),
        ],
    ),
    (
        numbers.is_positive,
        "double",
        [(5e-324, True), (0.0, False), (math.nan, False), (math.inf, False)],
    ),
    (
        numbers.parse_number,
        "string",
        [("1", 1.0), (" 2.5 ", 2.5), ("1e3", 1000.0), ("-.5", -0.5), ("+3.", 3.0)],
    ),
    (
        numbers.parse_number,
        "string",
        [
            (invalid, None)
            for invalid in ("", "N/A", "nan", "inf", "1_000", "12d", "1e999")
        ],
    ),
    (
        numbers.parse_whole_number,
        "string",
        [(str(2**53 + 1), 2**53 + 1), ("7.0", 7), ("7.5", None), ("9" * 19, None)],
    ),
    (
        numbers.parse_whole_number,
        "string",
        [("1.5e3", 1500), ("-0.0", 0), ("1e-30", None), (f"5.{'0' * 40}1", None)],
    ),
    (
        dates.parse_iso_date,
        "string",
        [("2024-02-29", date(2024, 2, 29)), ("2023-02-29", None), ("2024-2-9", None)],
    ),
    (
        dates.parse_utc_timestamp,
        "string",
        [
            ("2024-06-30 23:59:59.999999", LAST_MOMENT_OF_JUNE),
            ("2024-07-01T01:59:59.999999+02:00", LAST_MOMENT_OF_JUNE),
            ("2024-07-01 06:30", datetime(2024, 7, 1, 6, 30, tzinfo=UTC)),
            ("2024-06-01", datetime(2024, 6, 1, tzinfo=UTC)),
            ("2024-07-01 25:00:00", None),
            ("now", None),
        ],
    ),
    (
        dates.utc_day,
        "timestamp",
        [
            (LAST_MOMENT_OF_JUNE, date(2024, 6, 30)),
            (BEFORE_THE_EPOCH, date(1969, 12, 31)),
        ],
    ),
    (dates.utc_month, "timestamp", [(LAST_MOMENT_OF_JUNE, date(2024, 6, 1))]),
    (
        dates.utc_hour,
        "timestamp",
        [(BEFORE_THE_EPOCH, datetime(1969, 12, 31, 23, tzinfo=UTC))],
    ),
    (
        dates.utc_midnight,
        "date",
        [(date(2099, 1, 1), datetime(2099, 1, 1, tzinfo=UTC))],
    ),
    (
        text.strip,
        "string",
        [
            ("\t a  b\xa0\n", "a  b"),
            ("\N{EM SPACE}", ""),
            ("\x1fa", "\x1fa"),
            (None, None),
        ],
    ),
    (
        labels.price_category,
        "double",
        [
            (-1, None),
            (0, None),
            (100, "low"),
            (100.01, "medium"),
            (10000, "high"),
            (10001, "very_high"),
        ],
    ),
    (
        display.money_text,
        "double",
        [(1234.5, "$1,234.50"), (0.125, "$0.12"), (2.675, "$2.67"), (-0.001, "$-0.00")],
    ),
    (
        display.money_text,
        "decimal(9,3)",
        [(Decimal("2.675"), "$2.68"), (Decimal("-12"), "$-12.00"), (None, None)],
    ),
    (display.percent_text, "double", [(1234.5, "1234.50%"), (0.375, "0.38%")]),
    (
        display.billions_text,
        "bigint",
        [(5_000_000, "0.00B"), (15_000_000, "0.02B"), (12345 * 10**8, "1234.50B")],
    ),
    (display.count_text, "bigint", [(1234567, "1,234,567"), (0, "0")]),
    (display.days_text, "double", [(1234.5, "1234 days"), (1.5, "2 days")]),
    (display.minute_text, "timestamp", [(LAST_MOMENT_OF_JUNE, "2024-06-30 23:59")]),
    (display.second_text, "timestamp", [(LAST_MOMENT_OF_JUNE, "2024-06-30 23:59:59")]),
    (
        statistics.median,
        "array<double>",
        [([3.0], 3.0), ([4.0, 1.0, 2.0], 2.0), ([4.0, 1.0, 2.0, 9.0], 3.0)],
    ),
    (
        statistics.median_absolute_deviation,
        "array<double>",
        [([3.0], 0.0), ([4.0, 1.0, 2.0, 9.0], 1.5)],
    ),
]


def evaluate(spark, function, dtype: str, inputs) -> list:
    rows = [{"n": n, "value": value} for n, value in enumerate(inputs)]
    result_df = create_literal_df(spark, rows, f"n int, value {dtype}").withColumn(
        "result", function(col("value"))
    )
    return [result for _, result in collect_sorted_values(result_df, "n", "result")]


@pytest.mark.parametrize(
    ("function", "kind", "pairs"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_function_handles_edge_cases(spark, function, kind, pairs):
    inputs, expected = zip(*pairs)
    assert evaluate(spark, function, kind, inputs) == list(expected)


def test_money_text_formats_large_doubles_exactly(spark):
    amounts = [
        2**47 + 0.09375,
        2**42 + 0.9990234375,
        2**48 + 0.125,
        *((-1.37) ** power for power in range(80, 250)),
    ]
    assert evaluate(spark, display.money_text, "double", amounts) == [
        f"${amount:,.2f}" for amount in amounts
    ]


@pytest.mark.parametrize(
    ("whole_words", "expected"),
    [(False, [True, True, False]), (True, [False, True, False])],
)
def test_keyword_flags_match_substrings_unless_whole_words_is_set(
    spark, whole_words, expected
):
    def has_loss(title):
        return labels.keyword_flags(title, whole_words=whole_words)["has_loss"]

    assert evaluate(spark, has_loss, "string", ["Glossy", "A LOSS.", None]) == expected


def test_absolute_url_resolves_relative_links_against_page_origin(spark):
    def resolve_url(href):
        return text.absolute_url(href, lit("https://news.example?page=/1"))

    urls = evaluate(spark, resolve_url, "string", ["/a", "http://other.example/b"])
    assert urls == ["https://news.example/a", "http://other.example/b"]
