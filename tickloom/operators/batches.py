"""Split an archive into its original ingestion batches."""

from collections.abc import Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def split_at(df: DataFrame, column: str, boundaries: Sequence[Any]) -> list[DataFrame]:
    """Split ``df`` into ``[start, end)`` ranges of ``column`` at the ascending ``boundaries``.

    The first and last ranges are unbounded, so every row with a non-null ``column`` is in exactly one batch.
    """
    if not boundaries:
        return [df]
    value = col(column)
    middle_batches = [
        df.filter((value >= start) & (value < end))
        for start, end in pairwise(boundaries)
    ]
    return [
        df.filter(value < boundaries[0]),
        *middle_batches,
        df.filter(value >= boundaries[-1]),
    ]
