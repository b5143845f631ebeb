"""Train a document quality classifier on labelled examples using kernel ridge regression.

Each document is summarised by a few text statistics. Random Fourier features approximate a Gaussian kernel
over them (Rahimi and Recht, 2007), so training reduces to a linear system aggregated across partitions.
Isotonic regression then calibrates the ridge scores into probabilities. Training uses all labelled rows,
and only fixed-size arrays are collected to the driver.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, greatest, least, lit, stddev_pop

from tickloom.llm.arrays import lengths_to_segment_ids, runs
from tickloom.llm.lineage import materialize_with_metrics
from tickloom.llm.quality_rules import measure_repetition
from tickloom.llm.texts import (
    Columns,
    TextBuffer,
    WordSpans,
    map_batches,
    map_texts,
    slice_batches,
)

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
}
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "short_words",
    "distinct_words",
    "repeated_words",
    "line_coverage",
    "ngram_coverage_2",
    "ngram_coverage_8",
    "symbols",
    *_BYTE_CLASSES,
)
# Bin width for calibrating ridge scores, which fall roughly between 0 and 1.
_SCORE_STEP = 1 / 512
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose inner products approximate a Gaussian kernel over the standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, widths: np.ndarray, count: int, seed: int
    ) -> "FourierFeatures":
        """Sample ``count`` random features for a kernel with per-statistic bandwidths ``widths``."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(centre), count)) / widths[:, None]
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        """Return the feature matrix, with an intercept column of ones appended."""
        centred = (
            statistics.flatten().to_numpy().reshape(-1, len(self.centre)) - self.centre
        )
        features = np.sqrt(2 / len(self.phases)) * np.cos(
            centred @ self.frequencies + self.phases
        )
        return np.column_stack([features, np.ones(len(centred))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, with a monotonic calibration curve from scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Score each row of :func:`compute_document_statistics`.

        Returns ``doc_id``, the calibrated ``score`` in [0, 1] and the raw ``ridge_score``.
        """

        def score_batch(batch: pa.RecordBatch) -> Columns:
            ridge_score = self.features(batch["statistics"]) @ self.weights
            score = np.interp(ridge_score, self.knots, self.probabilities)
            return {
                "doc_id": batch["doc_id"],
                "score": score,
                "ridge_score": ridge_score,
            }

        inputs = statistics.select("doc_id", "statistics")
        return map_batches(
            inputs, score_batch, "doc_id bigint, score double, ridge_score double"
        )


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and an array of ``STATISTICS`` for each row. Null or blank ``text`` yields all zeros."""
    result = map_texts("text", _compute_batch_statistics, "statistics array<float>")
    return documents.select(
        col("doc_id").cast("bigint"), result["statistics"].alias("statistics")
    )


def fit_quality_model(
    examples: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on the ``statistics`` and ``label`` columns.

    ``bandwidth`` is the kernel width in standard deviations. Rows whose label is not 0 or 1 are ignored, and
    rows are not deduplicated. With no training examples, the model scores every document 0.5.
    """
    examples = examples.filter(col("label").isin(0, 1) & col("statistics").isNotNull())
    stat_columns = {
        name: col("statistics")[index] for index, name in enumerate(STATISTICS)
    }
    examples, metrics = materialize_with_metrics(
        examples.select("statistics", col("label").cast("double")),
        rows=F.count("*"),
        **{f"mean_{name}": avg(column) for name, column in stat_columns.items()},
        **{
            f"spread_{name}": stddev_pop(column)
            for name, column in stat_columns.items()
        },
    )
    means = np.array([metrics[f"mean_{name}"] for name in STATISTICS], float)
    stddevs = np.array([metrics[f"spread_{name}"] or 1 for name in STATISTICS], float)
    feature_map = FourierFeatures.draw(means, bandwidth * stddevs, n_features, seed)
    if not metrics["rows"]:
        return QualityModel(
            feature_map, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
        )

    # Each task emits a fixed-size matrix, so coalesce to amortise its shuffle cost over many examples.
    examples = examples.coalesce(metrics["rows"] // _EXAMPLES_PER_TASK + 1)
    equations = _compute_normal_equations(examples, feature_map)
    penalty = np.diag([ridge] * n_features + [1e-6])
    # Invert by eigendecomposition: OpenBLAS's threaded LU can deadlock once a process has forked, as PySpark's has.
    gram_inverse = np.linalg.pinv(equations[:, :-1] + penalty, hermitian=True)
    weights = gram_inverse @ equations[:, -1]
    return QualityModel(
        feature_map,
        weights,
        *_fit_calibration(examples, feature_map, weights, gram_inverse),
    )


def fit_isotonic_regression(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on bins in ascending score order; return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positives, counts = np.transpose(pools)
    return score_sums / counts, positives / counts


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> np.ndarray:
    """Compute the augmented matrix [Z'Z | Z'y] from per-partition partial sums, reduced by matrix row."""
    n_weights = len(feature_map.phases) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_weights, n_weights + 1))
        for batch in slice_batches(batches):
            features = feature_map(batch["statistics"])
            sums += features.T @ np.column_stack([features, batch["label"].to_numpy()])
        yield pa.record_batch({"row": np.arange(n_weights), "sums": list(sums)})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_weights, n_weights + 1))
        seen = np.zeros(n_weights, bool)
        for batch in batches:
            np.add.at(
                sums,
                batch["row"].to_numpy(),
                batch["sums"].flatten().to_numpy().reshape(-1, n_weights + 1),
            )
            seen[batch["row"].to_numpy()] = True
        if seen.any():
            yield pa.record_batch(
                {"row": np.flatnonzero(seen), "sums": list(sums[seen])}
            )

    schema = "row bigint, sums array<double>"
    totals = (
        examples.mapInArrow(compute_partial_sums, schema)
        .repartition("row")
        .mapInArrow(merge_partial_sums, schema)
    )
    return np.array([sums for _, sums in sorted(totals.collect())])


def _fit_calibration(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the calibration curve on leave-one-out scores, which have a closed form for ridge regression."""

    def score_leave_one_out(batch: pa.RecordBatch) -> Columns:
        features = feature_map(batch["statistics"])
        labels = batch["label"].to_numpy()
        leverage = np.sum(features @ gram_inverse * features, axis=1)
        return {
            "score": (features @ weights - leverage * labels) / (1 - leverage),
            "label": labels,
        }

    # Clamp outliers into the first and last bins to bound the number of bins.
    score_bin = floor(least(greatest("score", lit(-1.0)), lit(2.0)) / _SCORE_STEP)
    scored = map_batches(examples, score_leave_one_out, "score double, label double")
    bins = (
        scored.groupBy(score_bin)
        .agg(avg("score"), F.sum("label"), F.count("*"))
        .collect()
    )
    return fit_isotonic_regression(*np.array(sorted(bins))[:, 1:].T)


def _compute_batch_statistics(batch: pa.Array) -> Columns:
    texts = TextBuffer(batch)
    words = WordSpans(texts)
    hashes = words.hashes()
    text_ids = lengths_to_segment_ids(words.counts)
    metrics = measure_repetition(words, hashes, widths=(2, 8))
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(metrics["word_chars"], 1)
    word_keys = np.sort(text_ids << 40 | (hashes >> 24).astype(np.int64))
    metrics |= {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log(n_chars / n_words),
        "log_line_length": np.log1p(words.counts / (texts.count(b"\n") + 1)),
        "short_words": np.bincount(
            text_ids[words.ends - words.starts <= 3], minlength=len(texts)
        )
        / n_words,
        "distinct_words": np.bincount(
            word_keys[runs(word_keys)[0]] >> 40, minlength=len(texts)
        )
        / n_words,
        "repeated_words": metrics["n_repeat_words"] / n_words,
        "symbols": np.sqrt(metrics["n_symbols"] / n_chars),
        **{
            name: np.sqrt(texts.count(chars.encode()) / n_chars)
            for name, chars in _BYTE_CLASSES.items()
        },
    }
    return {
        "statistics": list(
            np.column_stack([metrics[name] for name in STATISTICS]).astype(np.float32)
        )
    }
