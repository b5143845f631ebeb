"""Tests for readers and writers not fully covered by named queries. The edge-case strings are synthetic."""

from decimal import Decimal
from itertools import product
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from tests.support.comparing import assert_same_rows, collect_sorted_values
from tests.support.made_up import create_input_df
from tests.support.made_up_documents import (
    JSON_INJECTION_SUFFIXES,
    build_series_response,
)
from tickloom.plans import AS_OF
from tickloom.sources.crypto_payloads import (
    parse_history_payloads,
    parse_quote_payloads,
)
from tickloom.sources.csv_files import stage_csv, write_csv
from tickloom.sources.holdings import extract_holdings, read_database_table
from tickloom.sources.markup import Layout, Selector, extract_links_by_layout
from tickloom.sources.staged_files import get_latest_files, parse_file_records
from tickloom.sources.stock_payloads import parse_stock_payloads, payload_bars
from tickloom.sources.tables import create_literal_df
from tickloom.sources.watchlist import get_first_stock, build_watchlist


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product('",\\\n\r #é\0', repeat=length)
    ]
    texts += [None, "NA", "null", "a\0b", "\t", "x" * 100_000]
    rows = [{"first": text, "n": n, "last": text} for n, text in enumerate(texts)]
    assert_same_rows(
        stage_csv(
            create_literal_df(spark, rows, "first string, n int, last string"),
            f"{tmp_path}/csv",
        ),
        rows,
    )


def test_restaging_run_overwrites_only_its_partition(spark, tmp_path):
    def stage_and_collect(*pairs):
        df = create_literal_df(
            spark, [{"run": run, "n": n} for run, n in pairs], "run string, n int"
        )
        return collect_sorted_values(
            stage_csv(df, f"{tmp_path}/csv", "run"), "run", "n"
        )

    stage_and_collect(("a", 1), ("b", 2))
    assert stage_and_collect(("b", 3)) == [("a", 1), ("b", 3)]


def test_write_csv_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))


def test_long_staged_field_is_not_truncated(spark):
    title = 'say "hi",\n' * 50_000
    escaped_title = title.replace('"', '""')
    staged_file = {
        "file_id": 1,
        "run_id": "r",
        "file_name": "news_data.csv",
        "content": f'title,symbol\n"{escaped_title}",A',
    }
    records_df = parse_file_records(
        get_latest_files(create_input_df(spark, "staged_files", [staged_file])), "news"
    )
    assert collect_sorted_values(records_df, "symbol", "title", "url") == [
        ("A", title, None)
    ]


def test_extracts_link_at_end_of_deeply_nested_page():
    page = "<div>filler" * 20_000 + '<a href="/last">Last</a>'
    assert extract_links_by_layout(page, [Layout(Selector("a"))], 10) == [
        [("Last", "/last")]
    ]


@pytest.mark.parametrize(
    "rest",
    ["<![bogus[ x ]]>", "<a href='", "<!--", "&#x110000;&#", "</#page><b>", "\0<"],
)
def test_extracts_links_before_malformed_markup(rest):
    [links] = extract_links_by_layout(
        f'<a href="/first">First</a>{rest}', [Layout(Selector("a"))], 10
    )
    assert links[0] == ("First", "/first")


@pytest.mark.parametrize(
    "damage",
    [
        "<![bogus[ x ]]>",
        "<![ ]>",
        "<![if x>",
        f"&#{'9' * 5000};",
        f"<b x='&#{'0' * 5000}1'>",
    ],
    ids=len,
)
def test_extracts_links_after_malformed_markup(damage):
    assert extract_links_by_layout(
        f'{damage}<a href="/next">Next</a>', [Layout(Selector("a"))], 10
    ) == [[("Next", "/next")]]


def create_payloads_df(spark, table: str, bodies):
    return create_input_df(
        spark,
        table,
        [
            {"payload_id": n, "http_status": 200, "body": body}
            for n, body in enumerate(bodies)
        ],
    )


@pytest.mark.parametrize(
    ("parse", "table", "body"),
    [
        (parse_quote_payloads, "crypto_payloads", '{"coin": {"usd": 1}}'),
        (parse_history_payloads, "history_payloads", '{"prices": [[0, 1]]}'),
    ],
)
def test_rejects_trailing_content_after_json_body(spark, parse, table, body):
    parsed_df = parse(
        create_payloads_df(
            spark, table, [body + suffix for suffix in (" ", *JSON_INJECTION_SUFFIXES)]
        )
    )
    assert collect_sorted_values(parsed_df.filter("reason IS NULL"), "payload_id") == [
        0
    ]


def test_numeric_bar_fields_are_parsed_strictly(spark):
    accepted = {
        "1.5|9007199254740993.0": (1.5, 2**53 + 1),
        '0.00001|"5.000"': (1e-5, 5),
    }
    accepted[f"1{'0' * 308}|0.0"] = (1e308, 0)
    rejected = [
        '"1.5E3"|5',
        '"1.5e3"|5',
        "1.5E3|5",
        '1|"5.0000000000000000001"',
        "1|5.0000000000000000001",
    ]
    rejected += [f'"{"9" * 400}"|5', f"{'9' * 400}.5|5", "01.5|5", "1.|5", "1.5|1.5.5"]
    bodies = [
        build_series_response(("2024-06-03", f"1|2|1|{values}"))
        for values in (*accepted, *rejected)
    ]
    bars_df = payload_bars(
        parse_stock_payloads(create_payloads_df(spark, "stock_payloads", bodies))
    )
    assert collect_sorted_values(bars_df, "payload_id", "close", "volume") == [
        (n, *bar) for n, bar in enumerate(accepted.values())
    ]


def test_jdbc_read_is_partitioned_by_id_range(spark):
    """Check the JDBC arguments and result types. The database is mocked, so no real connection is tested."""
    bounds_df = create_literal_df(
        spark, [{"lowest": 5, "highest": 9}], "lowest int, highest int"
    )
    source_df = create_literal_df(
        spark, [{"id": 5, "quantity": Decimal("1.5")}], "quantity decimal(9,1), id int"
    )
    session = Mock()
    session.read.jdbc.side_effect = [bounds_df, source_df]
    lots_df = read_database_table(session, "jdbc:made-up", "lots", connections=4)
    assert session.read.jdbc.call_args.args == ("jdbc:made-up", "lots", "id", 5, 10, 4)
    assert lots_df.dtypes == create_input_df(spark, "user_holdings", []).dtypes


def test_extract_holdings_filters_by_user_id(spark):
    holdings_df = create_input_df(
        spark, "user_holdings", [{"id": 1, "user_id": 1}, {"id": 2, "user_id": 2}]
    )
    assert collect_sorted_values(
        extract_holdings(holdings_df, AS_OF, [2]), "id", "extraction_timestamp"
    ) == [(2, AS_OF)]
    assert collect_sorted_values(extract_holdings(holdings_df, AS_OF, []), "id") == []


def test_watchlist_preserves_order(spark):
    assert get_first_stock(build_watchlist(spark, ["B", "A"], ["coin"])) == "B"
    assert get_first_stock(build_watchlist(spark, coins=["coin"])) is None
