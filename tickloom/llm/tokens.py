"""Tokenization for data mixing and sequence packing, by whitespace or with a model's vocabulary."""

import base64
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tickloom.llm.texts import (
    TextBuffer,
    WordSpans,
    map_texts,
    configure_arrow_batch_size,
)

# Pre-tokenization pattern for GPT-2 style byte-level BPE vocabularies.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Much longer runs of whitespace cause a stack overflow in the tokenizer's regex.
_LONG_WHITESPACE_PATTERN = re.compile(r"(\s{512})")


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return map_texts(
        text,
        lambda texts: {"words": WordSpans(TextBuffer(texts)).counts},
        "words bigint",
    )["words"]


def token_ids(
    text: Column | str, rank_file: str, split_pattern: str = BYTE_LEVEL_SPLIT
) -> Column:
    """Encode a text as byte-level BPE token IDs, returning an empty array for null.

    ``rank_file`` is a local file in tiktoken format whose contents are shipped to the executors. Special tokens
    are treated as ordinary text, and whitespace is encoded in runs of at most 512 characters.
    """
    return arrow_udf(_make_encoder(rank_file, split_pattern), "array<int>")(text)


def token_count(
    text: Column | str, rank_file: str, split_pattern: str = BYTE_LEVEL_SPLIT
) -> Column:
    """Count the tokens that :func:`token_ids` would return, without sending them back to the JVM."""
    encode = _make_encoder(rank_file, split_pattern)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pc.list_value_length(tokens).cast(pa.int64()) for tokens in encode(batches)
        )

    return arrow_udf(count, "bigint")(text)


def _make_encoder(
    rank_file: str, split_pattern: str
) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    configure_arrow_batch_size(SparkSession.active())
    lines = Path(rank_file).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding(
            rank_file, pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )

        def tokenize(text: str) -> np.ndarray:
            chunks = map(encoding.encode_ordinary, _LONG_WHITESPACE_PATTERN.split(text))
            return np.concatenate([np.array(chunk, np.int32) for chunk in chunks])

        for batch in batches:
            yield pa.array(
                [tokenize(value.as_py() or "") for value in batch], pa.list_(pa.int32())
            )

    return encode
