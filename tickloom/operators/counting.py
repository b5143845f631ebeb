"""Collect row counts as observed metrics during a write, to avoid rereading or recomputing the data."""

from collections import Counter
from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if


class RowCounts:
    """Count the rows matching each of ``conditions`` in a single write. Every condition is evaluated on every row."""

    def __init__(self, conditions: Mapping[Hashable, Column]) -> None:
        self._conditions = conditions
        self._seen = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation and return the DataFrame to write.

        Do not shuffle the result: a task retried upstream of a shuffle would count its rows twice.
        """
        counts = (
            count_if(condition).alias(str(key))
            for key, condition in self._conditions.items()
        )
        return df.observe(self._seen, *counts)

    def get(self) -> Counter:
        """Return the count for each condition key. Blocks until the write completes."""
        metrics = self._seen.get
        return Counter({key: metrics[str(key)] for key in self._conditions})
