"""Shared fixtures for the Spark session and test input directories."""

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import made_up
from tickloom.operators import skew
from tickloom.session import build_session
from tickloom.warehouse import Table, Warehouse

pytest.register_assert_rewrite("tests.support.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a Spark session with a large UTC offset to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Tests write many small files; skipping the checksum sidecar files halves the write time.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def rows_written(monkeypatch) -> Counter[str]:
    """Track the number of rows written to each table, including unchanged rows."""
    row_counts = Counter()
    original_write = Table._write

    def write_and_count(table: Table, *args) -> int:
        row_count = original_write(table, *args)
        row_counts[table.spec.name] += row_count
        return row_count

    monkeypatch.setattr(Table, "_write", write_and_count)
    return row_counts


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), **made_up.odd_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(monkeypatch) -> None:
    """Force the large-input code path on small inputs: split skewed keys and disable lookup broadcasts."""
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", 1)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)


@pytest.fixture(params=["small", "huge"])
def either_size(request) -> None:
    """Run a test twice: once with the default thresholds and once with :func:`as_if_huge`."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def tables(request) -> str:
    """Return the requested input directory. The edge-case dataset (``odd``) also forces the large-input code path."""
    if request.param == "odd":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_tables")
