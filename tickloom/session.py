"""Helpers for Spark session setup, shared scratch storage, checkpointing, caching and concurrent jobs."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Window functions and parsing cost far more per byte than a scan, so small shuffles should still use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # A streaming sink runs the same few dozen plans every micro-batch, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Result = TypeVar("Result")

_settings_lock = threading.Lock()
# Number of active ``default_settings`` contexts that rely on each applied (session, setting) pair.
_settings_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The library also works in any other session."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, where all tasks see one disk, may fall back on a temporary folder, which goes at exit.
    """
    sc = spark.sparkContext
    with _settings_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="tickloom-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(rows.observe(observation, count("*").alias("rows")))
    return checkpointed, observation.get["rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not explicitly set on the session."""
    with _settings_lock:
        managed_keys = [
            key
            for key in settings
            if _settings_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _settings_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _settings_ref_counts[spark, key] -= 1
                if not _settings_ref_counts[spark, key]:
                    del _settings_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_in_parallel(
    spark: SparkSession, steps: Collection[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent steps concurrently so their Spark jobs use otherwise idle cores.

    Waits for all steps to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        # Each thread needs its own wrapper, which holds a copy of the caller's job group.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
