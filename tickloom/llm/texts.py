"""Vectorised word splitting and hashing with NumPy, over small Arrow batches of whole texts.

Throughout the package, a word is a run of characters other than ASCII whitespace, and null text is treated as empty.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    ranges,
    slice_by_weight,
    sum_segments,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Target bytes per slice, small enough for the working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19
_ROW_BYTES = 64
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


class TextBuffer:
    """A contiguous UTF-8 buffer of texts. A newline is appended to each, so no word or line spans two texts."""

    def __init__(self, texts: pa.Array, fold_case: bool = False) -> None:
        texts = texts.cast(pa.string()).fill_null("")
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if fold_case else texts, "", "\n"
        )
        self.offsets = np.frombuffer(
            terminated.buffers()[1], np.int32, len(terminated) + 1
        ).astype(np.int64)
        self.data = np.frombuffer(terminated.buffers()[2], np.uint8, self.offsets[-1])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes in each text that match any of ``byte_values``."""
        lookup = np.zeros(256, np.uint8)
        lookup[list(byte_values)] = 1
        matches = np.frombuffer(
            self.data.tobytes().translate(lookup.tobytes()), np.uint8
        )
        return np.add.reduceat(matches, self.offsets[:-1], dtype=np.int64) - int(
            b"\n" in byte_values
        )

    def code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets, both relative to the start of the buffer."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(self.data & 0xC0 == 0x80), byte_offsets
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given byte ranges removed."""
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[ranges(starts, ends - starts)] = keep_mask[self.offsets[1:] - 1] = (
            False
        )
        offsets = lengths_to_offsets(
            np.add.reduceat(keep_mask, self.offsets[:-1], dtype=np.int64)
        ).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(self), pa.py_buffer(offsets), pa.py_buffer(self.data[keep_mask])
        )

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        block_counts = (ends - starts + 7) >> 3
        block_indices = ranges(0, block_counts)
        block_starts = np.repeat(starts, block_counts) + 8 * block_indices
        excess_bits = 8 * np.maximum(
            block_starts + 8 - np.repeat(ends, block_counts), 0
        ).astype(np.uint64)
        block_hashes = mix64(
            uint64_view[block_starts] << excess_bits
            ^ block_indices.astype(np.uint64) * GOLDEN_GAMMA
        )
        return mix64(
            sum_segments(block_hashes, lengths_to_offsets(block_counts))
            + (ends - starts).astype(np.uint64)
        )


class WordSpans:
    """Byte ranges of the words in a text buffer. Text ``i`` contains words ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, texts: TextBuffer) -> None:
        is_whitespace = (texts.data == 0x20) | (
            texts.data - np.uint8(0x09) <= 0x0D - 0x09
        )
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.texts = texts
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return self.texts.hash_ranges(self.starts, self.ends)


def rolling_hashes(tokens: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``window_size`` tokens."""
    num_windows = max(len(tokens) - window_size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        hashes *= GOLDEN_GAMMA
        hashes += tokens[offset : offset + num_windows]
    return hashes


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty slices of about ``SLICE_BYTES``."""
    for batch in batches:
        row_sizes = np.full(len(batch), _ROW_BYTES)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                row_sizes += 8 * pc.list_value_length(column).fill_null(
                    0
                ).to_numpy().astype(np.int64)
        yield from (
            batch[row_slice] for row_slice in slice_by_weight(row_sizes, SLICE_BYTES)
        )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Tasks process small slices anyway, and a worker retains the memory allocated for its largest batch.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 8 * SLICE_BYTES)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to small Arrow batches of ``df`` and return its output columns as a DataFrame."""
    configure_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.RecordBatch.from_pydict(func(batch), output_schema)

    return df.mapInArrow(apply, schema)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """Apply ``func`` to small batches of a text column and return one struct of results per text."""
    configure_arrow_batch_size(SparkSession.active())
    output_schema = arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        batches = slice_batches(iter(pa.table({"text": texts}).to_batches()))
        results = [
            pa.RecordBatch.from_pydict(func(batch["text"]), output_schema)
            for batch in batches
        ]
        return pa.chunked_array(
            [result.to_struct_array() for result in results], pa.struct(output_schema)
        ).combine_chunks()

    return arrow_udf(apply, StructType.fromDDL(schema))(text)
