"""Compare each named query that has an exact result with a SQL or plain Python reference implementation."""

from functools import partial

import pytest

from tests.support import brute_force
from tests.support.comparing import assert_same_rows, run_duckdb_query
from tickloom.plans import equivalent_sql, named_queries

QUERIES = named_queries()

REFERENCE_IMPLEMENTATIONS = {
    "stock_extract": brute_force.stock_extract,
    "stock_payload_rejects": brute_force.stock_payload_rejects,
    "stock_daily_load": brute_force.stock_daily_load,
    "stream_stock_ingest": brute_force.stream_stock_ingest,
    "crypto_extract": brute_force.crypto_extract,
    "crypto_payload_rejects": brute_force.crypto_payload_rejects,
    "crypto_daily_load": brute_force.crypto_daily_load,
    "crypto_history_extract": brute_force.crypto_history_extract,
    "crypto_history_backfill": brute_force.crypto_history_backfill,
    "news_cascade_headlines": partial(brute_force.site_headlines, source="primary"),
    "news_link_headlines": partial(brute_force.site_headlines, source="secondary"),
    "news_table_headlines": partial(brute_force.site_headlines, source="tertiary"),
    "news_extract": brute_force.news_extract,
    "news_source_fallback": brute_force.news_source_fallback,
    "news_daily_load": brute_force.news_daily_load,
    "daily_run": brute_force.daily_run,
    "staged_daily_run": brute_force.staged_daily_run,
    "staged_files_load": brute_force.staged_files_load,
    "warehouse_compaction": brute_force.warehouse_compaction,
    "staged_stock_transform": brute_force.staged_stock_transform,
    "staged_news_transform": brute_force.staged_news_transform,
    "staged_files_transform": brute_force.staged_files_transform,
    "run_summary_report": brute_force.run_summary_report,
    "stock_return_outliers": brute_force.stock_return_outliers,
    "news_story_groups": brute_force.news_story_groups,
}

# These are checked against error bounds in test_estimates.py or per panel in test_dashboard.py.
CHECKED_ELSEWHERE = {
    "approx_distinct_tracked",
    "approx_return_quantiles",
    "news_sentiment_model",
    "stock_risk_clusters",
    "stock_volatility_forecast",
    "dashboard_refresh",
}


def parametrize_inputs(query_names):
    """Parametrize queries over edge-case, empty and sample tables, marking sample cases that write to a warehouse as slow."""

    def build_cases(name: str) -> list:
        writes_to_warehouse = QUERIES[name].__module__.endswith(
            ("loads", "merges", "streams")
        )
        return [
            ("odd", name),
            ("empty", name),
            pytest.param(
                "sample", name, marks=[pytest.mark.slow] * writes_to_warehouse
            ),
        ]

    return pytest.mark.parametrize(
        ("tables", "name"), sum(map(build_cases, query_names), []), indirect=["tables"]
    )


@parametrize_inputs(name for name in QUERIES if equivalent_sql(name))
def test_query_matches_sql_reference(spark, tables, name):
    assert_same_rows(QUERIES[name](spark, tables), run_duckdb_query(tables, name))


@parametrize_inputs(REFERENCE_IMPLEMENTATIONS)
def test_query_matches_python_reference(spark, tables, name):
    assert_same_rows(
        QUERIES[name](spark, tables), REFERENCE_IMPLEMENTATIONS[name](tables)
    )
