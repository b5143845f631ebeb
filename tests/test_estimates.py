"""Tests for sketch error bounds and model accuracy on held-out data."""

import math
import statistics
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, product
from operator import mul
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from tests.support import brute_force
from tests.support.comparing import (
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
)
from tests.support.made_up import (
    TIMESTAMPS,
    make_bar_series,
    create_input_df,
    write_tables,
)
from tickloom.analytics.monitoring import estimate_distinct_counts
from tickloom.models.risk_classes import assign_risk_classes
from tickloom.models.volatility import forecast_volatility
from tickloom.plans.monitoring import approx_distinct_tracked
from tickloom.plans.news import news_sentiment_model
from tickloom.plans.stocks import (
    approx_return_quantiles,
    stock_risk_clusters,
    stock_volatility_forecast,
)
from tickloom.sources.tables import read_table
from tickloom.transforms.stocks import clean_bars

JUNE = date(2024, 6, 1)


@pytest.fixture(params=["odd_tables", "large_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_rank_error_bounds(spark, folder):
    bars = [
        bar
        for series in brute_force.clean_series(folder).values()
        for bar in series[1:]
    ]
    by_month = brute_force.groups(
        ({**bar, "month": bar["date"].replace(day=1)} for bar in bars), "month"
    )
    estimates = collect_rows(approx_return_quantiles(spark, folder))
    assert {row["month"]: row["return_count"] for row in estimates} == {
        month: len(by_month[month]) for month in by_month
    }
    for row, percentile in product(estimates, (1, 25, 50, 75, 99)):
        returns = np.array([bar["daily_return"] for bar in by_month[row["month"]]])
        estimate = row[f"p{percentile:02}"]
        assert (returns < estimate).sum() <= (percentile / 100 + 0.002) * len(
            returns
        ) + 1
        assert (returns <= estimate).sum() >= (percentile / 100 - 0.002) * len(
            returns
        ) - 1


def test_distinct_counts_are_within_five_percent(spark, folder):
    feeds = {
        "stocks": ("stock_bars", "symbol", "date"),
        "coins": ("crypto_quotes", "crypto_id", "timestamp"),
        "titles": ("headlines", "title", "scraped_at"),
    }
    estimates = brute_force.groups(
        collect_rows(approx_distinct_tracked(spark, folder)), "feed"
    )
    assert estimates.keys() == feeds.keys()
    for feed, (table, value_col, time_col) in feeds.items():
        rows = [
            row
            for row in collect_rows(
                read_table(spark, folder, table).select(value_col, time_col)
            )
            if None not in row.values()
        ]
        periods = brute_force.groups(
            ({**row, "month": f"{row[time_col]:%Y-%m}"} for row in rows), "month"
        ) | {"all": rows}
        assert {row["period"]: row["row_count"] for row in estimates[feed]} == {
            p: len(periods[p]) for p in periods
        }
        for row in estimates[feed]:
            exact_count = len({record[value_col] for record in periods[row["period"]]})
            assert row["distinct_estimate"] == pytest.approx(exact_count, rel=0.05)


def test_duplicates_do_not_change_high_cardinality_estimate(spark):
    values_df = spark.range(300_000).select(
        col("id").cast("string"), date_add(lit(JUNE), F.hash("id") % 40)
    )
    estimates_df = estimate_distinct_counts(
        {"once": values_df, "twice": values_df.union(values_df.repartition(5))}
    )
    baseline_df, duplicated_df = (
        estimates_df.filter(col("feed") == feed) for feed in ("once", "twice")
    )
    by_period = collect_sorted_values(baseline_df, "period", "distinct_estimate")
    assert by_period == collect_sorted_values(
        duplicated_df, "period", "distinct_estimate"
    )
    assert dict(by_period)["all"] == pytest.approx(300_000, rel=0.05)


@pytest.mark.parametrize("size", ["sample_tables", "large_tables"])
def test_sentiment_model_outperforms_majority_class_baseline(spark, request, size):
    predictions = collect_rows(
        news_sentiment_model(spark, request.getfixturevalue(size))
    )
    held_out = [
        row for row in predictions if row["label"] in ("bullish", "bearish", "neutral")
    ]
    correct_count = sum(row["label"] == row["predicted"] for row in held_out)
    majority_count = max(Counter(row["label"] for row in held_out).values())
    assert correct_count - majority_count >= 0.25 * len(held_out) >= 25
    assert all(0 <= row["confidence"] <= 1 for row in predictions)


@pytest.mark.parametrize(
    ("taught", "predicted"),
    [
        ({}, "neutral"),
        ({"Shares sink": "bearish", "Shares soar": "Bullish"}, "bearish"),
        (
            {"Shares sink": "bearish", "Shares soar": "bullish", "123": "neutral"},
            "bullish",
        ),
    ],
)
def test_sentiment_depends_only_on_training_labels_and_tokens(
    spark, tmp_path, taught, predicted
):
    # The headlines are synthetic test data.
    rows = [
        {"title": title, "label": label, "scraped_at": TIMESTAMPS[0]}
        for title, label in taught.items()
    ]
    held_out = {"they soar": "bearish", "\xa0THEY SOAR ": None, " ": "neutral"}
    rows += [
        {"title": title, "label": label, "scraped_at": TIMESTAMPS[-1]}
        for title, label in held_out.items()
    ]
    input_dir = write_tables(
        tmp_path, headlines=[{"headline_id": i, **row} for i, row in enumerate(rows)]
    )
    first, second = collect_sorted_values(
        news_sentiment_model(spark, input_dir), "predicted", "confidence"
    )
    assert first == second and first[0] == predicted


@pytest.fixture
def wild_tables(tmp_path) -> str:
    """Write 420 stocks with 100 bars each through the end of June and daily volatility between 0.1 and 0.5."""
    rng, bars = Random(5), []
    for index in range(420):
        max_return = (0.1 + 0.4 * rng.random()) * math.sqrt(3)
        closes = accumulate(
            (1 + rng.uniform(-max_return, max_return) for _ in range(100)), mul
        )
        series = make_bar_series(f"S{index}", list(closes), first_id=100 * index)
        bars += [
            {**bar, "date": JUNE + timedelta(day - 70)}
            for day, bar in enumerate(series)
        ]
    return write_tables(tmp_path, stock_bars=bars)


@pytest.mark.parametrize(
    ("size", "allowed"),
    [("sample_tables", 0.9), ("large_tables", 0.7), ("wild_tables", 0.7)],
)
def test_forecasts_outperform_constant_baseline(spark, request, size, allowed):
    forecasts = collect_rows(
        stock_volatility_forecast(spark, request.getfixturevalue(size))
    )
    labeled = [row for row in forecasts if (row["actual_volatility"] or 0) > 1e-9]
    baseline = statistics.median(row["actual_volatility"] for row in labeled)
    error = statistics.median(
        abs(math.log(row["forecast"] / row["actual_volatility"])) for row in labeled
    )
    assert error <= allowed * statistics.median(
        abs(math.log(baseline / row["actual_volatility"])) for row in labeled
    )
    assert all(0 < row["forecast"] < math.inf for row in forecasts)


def test_forecasts_cover_eligible_stocks_without_data_leakage(spark, sample_tables):
    expected = []
    for symbol, bars in brute_force.clean_series(sample_tables).items():
        june_returns = [
            bar["daily_return"]
            for bar in bars[1:]
            if bar["date"].replace(day=1) == JUNE
        ]
        if sum(bar["date"] < JUNE for bar in bars[1:]) >= 30:
            expected.append(
                {
                    "symbol": symbol,
                    "actual_volatility": (
                        statistics.stdev(june_returns) if june_returns[9:] else None
                    ),
                }
            )
    forecasts = collect_rows(stock_volatility_forecast(spark, sample_tables))
    assert_same_rows(brute_force.without(forecasts, "forecast"), expected)
    history_df = clean_bars(read_table(spark, sample_tables, "stock_bars")).filter(
        col("date") < JUNE
    )
    assert_same_rows(
        forecast_volatility(history_df, JUNE),
        brute_force.without(forecasts, "actual_volatility"),
    )


def test_short_histories_are_included_in_training(spark):
    def forecast_with_peer(growth: float) -> float:
        stable_bars = make_bar_series("A", [1 + day % 2 / 50 for day in range(31)])
        peer_bars = make_bar_series(
            "B", [1 + day % 2 * growth**day / 100 for day in range(31)], first_id=100
        )
        forecasts_df = forecast_volatility(
            create_input_df(spark, "stock_bars", stable_bars + peer_bars), JUNE
        )
        return dict(collect_sorted_values(forecasts_df, "symbol", "forecast"))["A"]

    assert forecast_with_peer(1.1) > 1.1 * forecast_with_peer(0.9)


def test_forecast_is_positive_for_constant_prices(spark):
    [forecast] = collect_sorted_values(
        forecast_volatility(
            create_input_df(spark, "stock_bars", make_bar_series("A", [5] * 40)), JUNE
        ),
        "forecast",
    )
    assert 0 < forecast < 1e-4


def test_risk_classes_are_close_to_optimal_clustering(spark):
    rng, bars = Random(3), []
    for symbol in "ABCDEFGH":
        amplitude, volume = 10 ** rng.uniform(-3, -0.5), int(10 ** rng.uniform(0, 8))
        bars += make_bar_series(
            symbol, [1 + amplitude * rng.random() for _ in range(35)], volume=volume
        )
    stocks = collect_rows(
        assign_risk_classes(
            create_input_df(
                spark, "stock_bars", bars + make_bar_series("SHORT", range(1, 31))
            )
        )
    )
    features = np.log(
        [(stock["volatility"] + 0.001, stock["mean_volume"] + 1) for stock in stocks]
    )
    features /= features.std(axis=0)

    def compute_inertia(assignments) -> float:
        cluster_points = [
            features[np.equal(assignments, cluster)] for cluster in set(assignments)
        ]
        return sum(
            ((points - points.mean(axis=0)) ** 2).sum() for points in cluster_points
        )

    by_cluster = brute_force.groups(stocks, "cluster")
    volatilities = [
        statistics.fmean(stock["volatility"] for stock in by_cluster[cluster])
        for cluster in range(3)
    ]
    assert compute_inertia([stock["cluster"] for stock in stocks]) <= 1.2 * min(
        map(compute_inertia, product(range(3), repeat=8))
    )
    assert volatilities == sorted(volatilities)


def test_identical_stocks_share_one_risk_class(spark):
    bars_df = create_input_df(
        spark,
        "stock_bars",
        make_bar_series("A", [5] * 31) + make_bar_series("B", [5] * 31),
    )
    assert collect_sorted_values(assign_risk_classes(bars_df), "cluster") == [0, 0]


@pytest.mark.parametrize(
    "query",
    [
        approx_distinct_tracked,
        approx_return_quantiles,
        news_sentiment_model,
        stock_risk_clusters,
        stock_volatility_forecast,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_tables, query):
    assert collect_rows(query(spark, empty_tables)) == []
