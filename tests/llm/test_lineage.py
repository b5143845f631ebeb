"""Tests for materializing and cleaning up intermediate tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tickloom.llm.lineage import ScratchStorage


def test_scratch_storage_cleans_up_only_its_own_tables_on_failure(spark):
    def list_scratch_paths() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("scratch-*"))

    with ScratchStorage(spark) as other_storage:
        other_df = other_storage.settle(spark.range(5))
        initial_paths = list_scratch_paths()
        with pytest.raises(PySparkException), ScratchStorage(spark) as storage:
            latest_df = storage.settle(storage.settle(spark.range(10)).filter("id < 3"))
            storage.keep_only(latest_df)
            assert (
                len(list_scratch_paths() - initial_paths) == 1
                and latest_df.count() == 3
            )
            storage.settle(latest_df.selectExpr("1 / (id - id) AS undefined"))
        assert list_scratch_paths() == initial_paths and other_df.count() == 5
