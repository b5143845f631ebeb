"""Synthetic text generators and simple reference implementations for operator tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.tables import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key size count n row id hash site page lines kept found spans version block group start end tokens".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "naïve 東京 😀 a\xa0b \x00 \x1c",
    "x" * 70_000,
    "\n" * 500,
]


def generate_words(seed: int, length: int, vocabulary: int = 100_000) -> list[str]:
    """Generate ``length`` synthetic words from the given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(length)]


def apply_random_edits(words: Sequence[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy of ``words`` after ``n_edits`` random edits, each a substitution, deletion, insertion or no-op."""
    rng, result = random.Random(seed), list(words)
    for edit in range(n_edits):
        pos = rng.randrange(len(result) or 1)
        result[pos : pos + rng.randint(0, 1)] = [f"new{seed}.{edit}"] * rng.randint(
            0, 1
        )
    return result


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, clashing: bool = True
) -> DataFrame:
    """Create a DataFrame with up to three partitions, by default adding columns that collide with internal names."""
    columns = [field.split()[0] for field in schema.split(",")]
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if clashing and name not in columns
    ]
    records = [
        dict(zip(columns, row, strict=True)) | dict.fromkeys(extra_columns, "extra")
        for row in rows
    ]
    return create_literal_df(
        spark,
        records,
        ", ".join([schema, *(f"`{name}` string" for name in extra_columns)]),
    ).coalesce(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")
