"""Tests for removing per-site boilerplate lines while preserving the rest of each page."""

from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support.comparing import collect_rows, collect_sorted_values
from tickloom.llm.line_dedup import drop_boilerplate_lines, extract_host

PAGES_SCHEMA = "doc_id bigint, host string, text string"


def test_detects_boilerplate_by_page_frequency_per_host(spark, either_size):
    repeated_lines = [
        "\n menu\r" * (n < 6) + "\nhalf" * (n < 5) + "\nstutter" * 9 * (n == 0)
        for n in range(10)
    ]
    rows = [(n, "a", f"own {n}{lines}\n") for n, lines in enumerate(repeated_lines)]
    rows += [(n, "b", "menu" if n < 14 else f"own {n}") for n in range(10, 30)]
    rows += [
        (30, "tiny", "menu"),
        (31, "tiny", "menu"),
        *[(32, None, "menu\n\nmenu")] * 3,
    ]
    cleaned_df = drop_boilerplate_lines(
        table(spark, rows, PAGES_SCHEMA), "host", max_ratio=0.5, min_pages=3
    )
    expected = [
        (n, text.replace("\n menu\r", ""), int(n < 6)) if host else (n, "", 2)
        for n, host, text in rows
    ]
    assert (
        collect_sorted_values(cleaned_df, "doc_id", "text", "n_dropped_lines")
        == expected
    )


def test_preserves_edge_case_texts_and_extra_columns(spark):
    input_df = table(
        spark,
        [
            (None if text == "one" else n, "a", text)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        PAGES_SCHEMA,
    )
    cleaned_df = drop_boilerplate_lines(
        input_df.withColumnRenamed("key", "n_lines"), "host", min_pages=2
    )
    assert cleaned_df.columns == [
        *("n_lines" if name == "key" else name for name in input_df.columns),
        "n_dropped_lines",
    ]
    assert collect_sorted_values(
        cleaned_df, "doc_id", "text", "site", "page"
    ) == collect_sorted_values(input_df, "doc_id", "text", "site", "page")
    assert collect_sorted_values(cleaned_df, "n_lines") == sorted(
        0 if text is None else text.count("\n") + 1 for text in EDGE_CASE_TEXTS
    )


def test_handles_pages_with_many_boilerplate_lines(spark):
    boilerplate = "\n".join(map(str, range(60_000)))
    input_df = table(
        spark,
        [(n, f"https://Example.org/{n}", f"{boilerplate}\nown {n}") for n in range(2)],
        PAGES_SCHEMA,
    )
    assert collect_sorted_values(
        drop_boilerplate_lines(input_df, extract_host("host"), 0.5, 2), "text"
    ) == ["own 0", "own 1"]


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    cleaned_df = drop_boilerplate_lines(table(spark, [], PAGES_SCHEMA), "host")
    assert collect_rows(cleaned_df) == []
    assert "Python" not in cleaned_df._jdf.queryExecution().analyzed().toString()
