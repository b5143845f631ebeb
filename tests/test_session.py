"""Tests for the shared checkpoint directory, scoped Spark settings and parallel execution."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest

from tickloom.session import (
    checkpoint_and_count,
    default_settings,
    run_in_parallel,
    new_scratch_path,
    get_shared_folder,
)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpointed_df, row_count = checkpoint_and_count(spark.range(7))
    assert (row_count, checkpointed_df.count()) == (7, 7)
    assert any(Path(checkpoint_dir).glob("*/rdd-*"))
    assert Path(new_scratch_path(spark, "trial")).parent == Path(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "spark://made-up:7077"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_default_settings_respect_session_config_and_persist_until_last_context_exits(
    spark,
):
    settings = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    first_context = default_settings(spark, settings)
    second_context = default_settings(spark, settings)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert [spark.conf.get(name) for name in settings] == ["8", "5"]
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def test_run_in_parallel_waits_for_all_tasks_before_raising(spark):
    row_counts = []

    def count_rows(divisor: int) -> None:
        row_counts.append(spark.range(6 // divisor).count())

    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [partial(count_rows, divisor) for divisor in (0, 1, 2)])
    assert sorted(row_counts) == [3, 6]
