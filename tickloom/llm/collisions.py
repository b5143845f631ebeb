"""Find key collisions in a large index whose keys are mostly unique.

A text index has an entry for every few words, far too many to shuffle as individual rows. Entries are
instead packed into one row per hash bucket, and only colliding entries are expanded into rows. When a high
bucket count would make the packed rows too small, entries are first shuffled by bucket range and then repacked.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tickloom.llm.arrays import mix64, lengths_to_offsets, ranges, runs, hash_to_bucket
from tickloom.llm.texts import (
    Columns,
    arrow_schema,
    configure_arrow_batch_size,
    slice_batches,
)
from tickloom.operators.skew import get_shuffle_partitions

# Target number of entries in memory per task, both when packing and when reading a bucket.
ENTRIES_AT_ONCE = 200_000
# Maximum number of buckets that one batch of entries is distributed across.
FAN_OUT = 2048
# Maximum number of entries per key in a batch that are sent to the key's own bucket.
_WITNESSES = 16

Entries = dict[str, np.ndarray]


def find_collisions(
    rows: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Columns],
    schema: str,
    expected_entries: float,
    passive: str | None = None,
) -> DataFrame:
    """Return the index entries of ``rows`` that share their ``key`` with another entry.

    ``extract_entries`` converts a small batch of rows into the numeric and boolean columns of ``schema``. These
    must include ``key``, a 64-bit hash whose lowest bit gets cleared. ``expected_entries`` sets the bucket count.
    ``passive`` names a boolean column; a key's entries may be omitted if it is true for all of them.

    Hot keys do not cause skew: after the first few in a batch, a key's entries are flagged as known collisions
    and spread across other buckets.
    """
    configure_arrow_batch_size(rows.sparkSession)
    out_schema = arrow_schema(schema)
    dtypes = {
        field.name: np.dtype(field.type.to_pandas_dtype()) for field in out_schema
    } | {"_known": np.dtype(bool)}
    packed_schema = ", ".join(
        ["_bucket bigint", *(f"{name} binary" for name in dtypes)]
    )

    def build_entries(batch: pa.RecordBatch) -> Columns:
        entries = extract_entries(batch)
        return {**entries, "_known": np.zeros(len(entries["key"]), bool)}

    def unpack(packed: pa.RecordBatch | pa.Table) -> Entries:
        return {
            name: np.frombuffer(b"".join(packed[name].to_pylist()), dtype)
            for name, dtype in dtypes.items()
        }

    def pack(
        read_entries: Callable, buckets: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for entries in _rebatch_entries(
            map(read_entries, slice_batches(batches)), dtypes
        ):
            yield _pack_entries(entries, buckets, passive)

    def find_bucket_collisions(packed: pa.Table) -> pa.Table:
        entries = unpack(packed)
        order, starts, lengths = _group_by_key(entries, passive)
        has_collision = lengths > 1
        if passive:
            has_collision &= ~entries[passive][order[starts]]
        collision_indices = order[
            np.repeat(has_collision, lengths) | entries.pop("_known")[order]
        ]
        return pa.table(
            {name: values[collision_indices] for name, values in entries.items()},
            out_schema,
        )

    bucket_counts = [
        max(get_shuffle_partitions(rows), math.ceil(expected_entries / ENTRIES_AT_ONCE))
    ]
    while bucket_counts[0] > FAN_OUT:
        bucket_counts.insert(0, math.ceil(bucket_counts[0] / FAN_OUT))
    packed = rows.mapInArrow(
        partial(pack, build_entries, bucket_counts[0]), packed_schema
    )
    for buckets in bucket_counts[1:]:
        # Spread each bucket range across many tasks, and sort so that each task processes one range at a time.
        shuffled = packed.repartition(
            "_bucket", pmod(F.hash("key"), lit(FAN_OUT))
        ).sortWithinPartitions("_bucket")
        packed = shuffled.mapInArrow(partial(pack, unpack, buckets), packed_schema)
    return packed.groupBy("_bucket").applyInArrow(find_bucket_collisions, schema)


def _rebatch_entries(
    parts: Iterator[Columns], dtypes: dict[str, np.dtype]
) -> Iterator[Entries]:
    """Concatenate small batches into batches of about ``ENTRIES_AT_ONCE`` entries."""
    while True:
        buffer, count = [], 0
        for part in parts:
            buffer.append(
                {name: part[name].astype(dtype) for name, dtype in dtypes.items()}
            )
            count += len(part["key"])
            if count >= ENTRIES_AT_ONCE:
                break
        if not count:
            return
        yield {
            name: np.concatenate([part.pop(name) for part in buffer]) for name in dtypes
        }


def _group_by_key(
    entries: Entries, passive: str | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort entries by key (passive ones last), and each key's run start and length."""
    order = np.argsort(entries["key"] | entries[passive] if passive else entries["key"])
    return order, *runs(entries["key"][order])


def _pack_entries(
    entries: Entries, buckets: int, passive: str | None
) -> pa.RecordBatch:
    entries["key"] &= ~1
    candidates = np.flatnonzero(~entries["_known"])
    order, _, lengths = _group_by_key(
        {name: entries[name][candidates] for name in ("key", passive) if name}, passive
    )
    entries["_known"][candidates[order[ranges(0, lengths) >= _WITNESSES]]] = True
    known_collisions = np.flatnonzero(entries["_known"])
    bucket_ids = hash_to_bucket(entries["key"].view(np.uint64), buckets)
    salt = int(
        mix64(np.array([values.sum() for values in entries.values()])).sum() >> 32
    )
    bucket_ids[known_collisions] = (
        salt + np.arange(len(known_collisions)) % FAN_OUT
    ) % buckets

    # A stable sort preserves entry order within each bucket, so the other columns compress well.
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    starts, lengths = runs(bucket_ids[order])
    columns = {
        name: _to_binary_array(values[order], lengths)
        for name, values in entries.items()
    }
    return pa.record_batch({"_bucket": bucket_ids[order[starts]], **columns})


def _to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )
