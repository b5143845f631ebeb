"""Compare generic operators with plain Python on skewed synthetic data, where one key has at least a third of the rows."""

import statistics
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, pairwise
from operator import itemgetter
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, coalesce, col, lit, spark_partition_id

from tests.support.brute_force import groups
from tests.support.comparing import (
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
)
from tickloom.functions.statistics import numpy_statistic
from tickloom.operators import indicators, ordered, picking, skew
from tickloom.operators.batches import split_at
from tickloom.operators.components import connected_components
from tickloom.operators.quality import split_required
from tickloom.session import default_settings
from tickloom.sources.tables import create_literal_df

SCHEMA = "id bigint, key string, at int, value double"


def generate_keyed_rows(seed: int, count: int = 300) -> list[dict]:
    rng = Random(seed)
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot"] * 6 + [None] * 3 + list("abcde")),
            "at": rng.choice([*range(-5, 40), None]),
            "value": rng.choice([float(rng.randrange(-9, 30)), 7.0, None]),
        }
        for row_id in range(count)
    ]


def create_closes_df(spark, closes: list[float]) -> DataFrame:
    rows = [
        {"symbol": "A", "date": date(2000, 1, 1) + timedelta(n), "close": c}
        for n, c in enumerate(closes)
    ]
    return create_literal_df(spark, rows, "symbol string, date date, close double")


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = Counter(
        row["task"] for row in collect_rows(df.withColumn("task", spark_partition_id()))
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


def test_running_totals_accumulate_across_partitions(spark, either_size):
    rows, expected = generate_keyed_rows(1), []
    for group_rows in groups(rows, "key").values():
        totals = accumulate(row["value"] or 0.0 for row in group_rows)
        expected += [{**row, "total": total} for row, total in zip(group_rows, totals)]
    amounts = {"total": coalesce("value", lit(0.0))}
    assert_same_rows(
        ordered.running_totals(
            create_literal_df(spark, rows, SCHEMA), ["key"], ["id"], amounts
        ),
        expected,
    )


def test_asof_join_returns_latest_non_null_value(spark, either_size):
    events = generate_keyed_rows(2, 100)
    states = generate_keyed_rows(3)

    def get_latest_value(event: dict) -> float | None:
        matching_states = [
            state
            for state in states
            if None not in state.values() and state["key"] == event["key"]
        ]
        prior_states = [
            state
            for state in matching_states
            if event["at"] is not None and state["at"] <= event["at"]
        ]
        return max(prior_states, key=itemgetter("at", "id"), default={}).get("value")

    left_df = create_literal_df(spark, events, SCHEMA).drop("value")
    right_df = create_literal_df(spark, states, SCHEMA).withColumnRenamed(
        "id", "version"
    )
    joined_df = ordered.asof_join(left_df, right_df, ["key"], "at", ["version"])
    assert_same_rows(
        joined_df, [{**event, "value": get_latest_value(event)} for event in events]
    )


def test_exact_median(spark, either_size):
    rows = generate_keyed_rows(4) + [
        {"id": -n, "key": "pair", "value": float(n)} for n in (1, 2)
    ]
    rows_by_key = groups(
        (row for row in rows if row["key"] and row["value"] is not None), "key"
    )
    expected = [
        {
            "key": key,
            "median": statistics.median(row["value"] for row in rows_by_key[key]),
        }
        for key in rows_by_key
    ]
    assert_same_rows(
        ordered.exact_median(
            create_literal_df(spark, rows, SCHEMA), ["key"], "value", "median"
        ),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    facts_df = create_literal_df(spark, generate_keyed_rows(5) * 2, SCHEMA)
    lookup_df = create_literal_df(
        spark,
        [{"key": key, "n": 1} for key in ("hot", "a", "unused", None)],
        "key string, n int",
    )
    assert_same_rows(
        skew.salted_join(facts_df, lookup_df, ["key"], how),
        collect_rows(facts_df.join(lookup_df, "key", how)),
    )


def test_salted_join_preserves_maps_variants_and_dotted_column_names(spark, as_if_huge):
    passthrough_exprs = (
        "map('a', id) AS tags",
        "struct(parse_json('[1]') AS body) AS page",
        "id AS `meta.id`",
    )
    facts_df = spark.range(40).selectExpr("0 AS key", *passthrough_exprs)
    joined_df = skew.salted_join(facts_df, spark.range(1).toDF("key"), ["key"], "inner")
    assert joined_df.dtypes == facts_df.dtypes
    assert collect_sorted_values(
        joined_df.selectExpr("tags.a + `meta.id` AS twice"), "twice"
    ) == list(range(0, 80, 2))


def test_skewed_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(200_000).withColumn("key", col("id") % 2 * col("id"))
    lookup_df = spark.range(200_000).toDF("key").hint("merge")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert max_partition_fraction(skewed_df.join(lookup_df, "key")) > 0.5
        assert (
            max_partition_fraction(
                skew.salted_join(skewed_df, lookup_df, ["key"], "inner")
            )
            < 0.25
        )
        assert (
            max_partition_fraction(
                ordered.rank_within(skewed_df, ["key"], ["id"], "place")
            )
            < 0.25
        )


def test_duplicates_and_tied_events_are_distributed_across_partitions(spark):
    constant_columns = {"key": lit("hot"), "at": lit(1)}
    events_df = spark.range(100_000, numPartitions=16).withColumns(constant_columns)
    duplicates_df = events_df.drop("id").withColumn("value", lit(7.0))
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = ordered.asof_join(events_df, duplicates_df.limit(1), ["key"], "at")
        assert set(collect_sorted_values(joined_df, "value")) == {7.0}
        assert max_partition_fraction(joined_df) < 0.25
        assert (
            max_partition_fraction(
                ordered.carry_forward(duplicates_df, ["key"], ["at"], ["value"])
            )
            < 0.25
        )


def test_uniformly_distributed_keys_are_not_split(spark):
    assert skew.tasks_per_key(spark.range(200_000), ["id"]) is None


def test_prefilter_retains_all_requested_keys(spark, either_size):
    df = create_literal_df(spark, generate_keyed_rows(6), SCHEMA)
    requested_df = df.filter(col("key").isNull() | (col("key") == "a"))
    assert set(
        collect_sorted_values(
            skew.prefilter_by_keys(df, requested_df, ["key"], 100), "id"
        )
    ) >= set(collect_sorted_values(requested_df, "id"))


def test_duplicate_allowlist_entries_do_not_duplicate_rows(spark, either_size):
    rows = generate_keyed_rows(7)
    allowlist_df = create_literal_df(
        spark, [{"name": name} for name in ("hot", "hot", "A", None)], "name string"
    )
    filtered_df = skew.filter_by_allowlist(
        create_literal_df(spark, rows, SCHEMA), "key", allowlist_df
    )
    assert_same_rows(filtered_df, [row for row in rows if row["key"] == "hot"])


def test_first_per_key_takes_all_values_from_one_row(spark):
    rows = generate_keyed_rows(8)
    first_rows_df = picking.first_per_key(
        create_literal_df(spark, rows[::-1] + rows[:9], SCHEMA), ["key"], "id"
    )
    assert_same_rows(
        first_rows_df, [group_rows[0] for group_rows in groups(rows, "key").values()]
    )


def test_top_overall_assigns_distinct_ranks_to_duplicates(spark):
    top_df = picking.top_overall(
        create_literal_df(spark, generate_keyed_rows(9) * 2, SCHEMA), ["id"], 3
    )
    assert collect_sorted_values(top_df, "place", "id") == [
        (1, 299),
        (2, 299),
        (3, 298),
    ]


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = Random(10).sample(range(-200, 200), 400)
    star = list(range(1000, 1200))
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star), (5000, 5000)]
    labels_df = connected_components(
        create_literal_df(
            spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
        )
    )
    components = [
        sorted(row["node"] for row in group_rows)
        for group_rows in groups(collect_rows(labels_df), "component").values()
    ]
    assert sorted(components) == [sorted(chain), star]


def test_split_at_assigns_each_row_to_exactly_one_batch(spark):
    batches = split_at(spark.range(6), "id", [2, 2, 5])
    assert [collect_sorted_values(batch_df, "id") for batch_df in batches] == [
        [0, 1],
        [],
        [2, 3, 4],
        [5],
    ]


def test_required_values_must_be_finite_but_may_be_empty(spark):
    rows = [{"id": 1, "key": "", "value": 0.0}, {"id": 2, "value": float("inf")}]
    complete_df, incomplete_df = split_required(
        create_literal_df(spark, rows, SCHEMA), ["value", "key"]
    )
    assert collect_sorted_values(complete_df, "id") == [1]
    assert collect_sorted_values(incomplete_df, "id", "missing_columns") == [
        (2, ["value", "key"])
    ]


def test_exponential_averages_are_numerically_stable_over_long_series(spark):
    rng = Random(11)
    closes = [
        rng.uniform(1, 2) * 10 ** rng.choice([-4, 0, 0, 0, 9]) for _ in range(8000)
    ]
    ema_df = indicators.with_exponential_averages(
        create_closes_df(spark, closes), spans=[2, 30, 2000]
    )
    for span in (2, 30, 2000):
        alpha = 2 / (span + 1)
        expected = accumulate(
            closes, lambda ema, close, a=alpha: a * close + (1 - a) * ema
        )
        actual = [
            value for _, value in collect_sorted_values(ema_df, "date", f"ema_{span}")
        ]
        assert actual == pytest.approx(list(expected), rel=1e-10)


def test_custom_rolling_statistics(spark):
    custom_stats = {"highest": array_max, "spread": numpy_statistic(np.ptp)}
    rolling_df = indicators.with_rolling_statistics(
        create_closes_df(spark, [3.0, 1.0, 2.0]),
        indicators.daily_window(),
        custom_stats,
        2,
    )
    assert [
        row[1:] for row in collect_sorted_values(rolling_df, "date", *custom_stats)
    ] == [(3.0, 0.0), (3.0, 2.0), (2.0, 1.0)]


def test_moving_averages_reject_zero_window_size(spark):
    with pytest.raises(ValueError, match="at least one row"):
        indicators.with_moving_averages(
            create_closes_df(spark, [1.0]), indicators.daily_window(), [0]
        )
