"""Mix sources by temperature sampling: flatten their token shares, then sample documents to match the new weights.

A source with share ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An exponent of 1
leaves the distribution unchanged, and 0 weights all sources equally. Any number of sources is supported,
since only aggregates over them are collected to the driver.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    log,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from tickloom.llm.lineage import settle, materialize_with_metrics, settle_sized
from tickloom.operators.skew import ROW_OVERHEAD_BYTES, broadcast_or_salted_join

# Each pass over the sources evaluates every exponent that this many bisection steps could reach.
_BISECTIONS_PER_PASS = 6
_PASSES = 3
_TOLERANCE = 1e-12


def mix_sources(
    documents: DataFrame,
    target_entropy: float = 0.998,
    max_epochs: float = 4.0,
    budget: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample documents, given as ``doc_id``, ``source`` and ``n_tokens``, according to :func:`temperature_weights`.

    Returns the output of :func:`sample_to_quotas`, including the source's ``weight`` and the ``exponent``. Rows with
    a null source form one source. Rows with a null id or no tokens are never sampled. Rows are deduplicated
    by id, keeping the one with the most tokens. Other columns are ignored.
    """
    docs_with_id = documents.filter("doc_id IS NOT NULL")
    valid_docs = docs_with_id.groupBy("doc_id").agg(
        F.max(struct("n_tokens", "source")).alias("row")
    )
    valid_docs = settle(valid_docs.select("doc_id", "row.*").filter("n_tokens > 0"))
    return sample_to_quotas(
        valid_docs,
        temperature_weights(valid_docs, target_entropy, max_epochs, budget),
        seed,
    )


def temperature_weights(
    documents: DataFrame, target_entropy: float, max_epochs: float, budget: float
) -> DataFrame:
    """Compute ``documents``, ``tokens``, ``weight`` and ``quota`` per ``source``. Expects positive ``n_tokens``.

    The quotas sum to ``budget`` times the total token count. The ``exponent`` is lowered from 1 until the weights'
    entropy, as a fraction of the maximum, reaches ``target_entropy``, or until the smallest source would be read
    ``max_epochs`` times, whichever comes first. It stays 1 if the entropy already meets the target.
    """
    if not 0 < budget <= max_epochs or not 0 <= target_entropy <= 1:
        raise ValueError(
            "The budget must be above 0 and within max_epochs, and the target entropy from 0 to 1."
        )
    sources, metrics = materialize_with_metrics(
        documents.groupBy("source").agg(
            count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        ),
        sources=count("*"),
        tokens=F.sum("tokens"),
        fewest=F.min("tokens"),
    )
    share = col("tokens") / max(metrics["tokens"], 1)

    def exceeds_limits(exponent: float, normalizer: float, entropy: float) -> bool:
        epochs = (
            budget
            * (metrics["fewest"] / metrics["tokens"]) ** (exponent - 1)
            / normalizer
        )
        return (
            entropy > target_entropy * math.log(metrics["sources"]) + _TOLERANCE
            or epochs > max_epochs + _TOLERANCE
        )

    low, high, normalizer = 0.0, 1.0, 1.0
    for _ in range(_PASSES if metrics["sources"] > 1 else 0):
        stats_by_exponent = _compute_entropies(
            sources, share, np.linspace(low, high, 2**_BISECTIONS_PER_PASS + 1).tolist()
        )
        for _ in range(_BISECTIONS_PER_PASS):
            mid = (low + high) / 2
            low, high = (
                (mid, high)
                if exceeds_limits(mid, *stats_by_exponent[mid])
                else (low, mid)
            )
        normalizer = stats_by_exponent[high][0]

    weight = F.pow(share, high) / normalizer
    quota = F.round(weight * budget * metrics["tokens"]).cast("bigint")
    return sources.withColumns(
        {"exponent": lit(high), "weight": weight, "quota": quota}
    )


def sample_to_quotas(
    documents: DataFrame, quotas: DataFrame, seed: int = 0
) -> DataFrame:
    """Sample each source in a seeded order, for as many epochs as needed to fill its token ``quota``.

    The n documents of a source are hashed into about sqrt(n) blocks, and each epoch reads the blocks in a different
    permutation. This limits every running total to about sqrt(n) rows per epoch, however large the source is. A
    document is sampled if at least half of it fits, so each quota is met to within half a document.

    Returns one row per sampled copy: ``doc_id``, ``source``, ``n_tokens``, a zero-based ``epoch``, and ``progress``,
    the fraction of the quota consumed before it. Reading in ``progress`` order preserves the weights throughout.
    """
    # Use a hash of the source as the join key because, unlike the name, it is never null.
    source_key = xxhash64("source").alias("key")
    n_blocks = ceil(sqrt("documents")).alias("blocks")
    source_quotas, size_bytes = settle_sized(
        quotas.select(source_key, n_blocks, "tokens", "quota", "weight", "exponent"),
        ROW_OVERHEAD_BYTES,
    )
    docs_with_quota = broadcast_or_salted_join(
        documents.select(source_key, "doc_id", "source", "n_tokens"),
        source_quotas,
        ["key"],
        "inner",
        size_bytes,
    )
    doc_hash = xxhash64("doc_id", lit(seed))
    docs_with_quota = docs_with_quota.withColumn("block", pmod(doc_hash, col("blocks")))

    block_totals = docs_with_quota.groupBy("key", "block", "tokens", "quota").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    block_epochs = block_totals.withColumn(
        "epoch", explode(sequence(lit(0), floor(col("quota") / col("tokens"))))
    )
    block_window = Window.partitionBy("key").orderBy(
        "epoch", xxhash64("key", "block", "epoch", lit(seed)), "block"
    )
    block_epochs = block_epochs.withColumn(
        "block_start", _tokens_before(block_window)
    ).filter("block_start < quota")

    docs_with_offset = docs_with_quota.withColumn(
        "in_block",
        _tokens_before(Window.partitionBy("key", "block").orderBy(doc_hash, "doc_id")),
    )
    copies = docs_with_offset.join(
        block_epochs.select("key", "block", "epoch", "block_start"), ["key", "block"]
    )
    token_offset = col("block_start") + col("in_block")
    sampled = copies.filter(2 * token_offset + col("n_tokens") <= 2 * col("quota"))
    progress = (token_offset / col("quota")).alias("progress")
    return sampled.select(
        "doc_id", "source", "n_tokens", "epoch", progress, "weight", "exponent"
    )


def _compute_entropies(
    sources: DataFrame, share: Column, exponents: list[float]
) -> dict[float, tuple[float, float]]:
    """Map each exponent to its normalizer, ``sum(share ** exponent)``, and the entropy of the resulting weights."""
    raw_weight = F.pow(share, col("exponent"))
    entropy = log(F.sum(raw_weight)) - F.sum(raw_weight * log(raw_weight)) / F.sum(
        raw_weight
    )
    stats = (
        sources.withColumn("exponent", explode(lit(exponents)))
        .groupBy("exponent")
        .agg(F.sum(raw_weight), entropy)
    )
    return {
        exponent: (normalizer, entropy)
        for exponent, normalizer, entropy in stats.collect()
    }


def _tokens_before(window: WindowSpec) -> Column:
    return F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("n_tokens")
