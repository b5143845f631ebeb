"""Filter out documents that are too short, symbol-heavy or highly repetitive.

Repetition is measured as coverage: the fraction of a text's word characters inside a line or word n-gram
that occurred earlier in the same text (following Rae et al., "Scaling language models", 2021). Rules are
evaluated map-side, without a shuffle. Lines and n-grams are compared by 64-bit hashes.
"""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    runs,
)
from tickloom.llm.texts import Columns, TextBuffer, WordSpans, map_texts

SYMBOLS = b"#*$%&|<>"
# The n-gram width used to count repeated words.
REPEAT_WINDOW = 3

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet. The defaults tolerate a refrain or footer that appears twice."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_line_coverage: float = 0.3
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.45, 5: 0.35, 7: 0.32, 10: 0.3}
    )


def build_quality_report(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id`` and the :func:`evaluate_quality` fields for every row, including duplicates and null ids."""
    return documents.select(
        "doc_id", evaluate_quality("text", rules).alias("found")
    ).select("doc_id", "found.*")


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows whose ``text`` passes the rules, with all columns unchanged."""
    return documents.filter(evaluate_quality("text", rules)["kept"])


def evaluate_quality(
    text: Column | str, rules: QualityRules = QualityRules()
) -> Column:
    """Return a struct column with the :func:`measure_repetition` metrics and two flags.

    ``base_failed`` is true if the text has too few words or too many repeated words, and ``kept`` if it passes
    all rules. Thresholds are inclusive. Null or blank text gets 0 for every metric and fails as too short.
    """
    widths = sorted(rules.max_ngram_coverage)

    def evaluate_batch(texts: pa.Array) -> Columns:
        words = WordSpans(TextBuffer(texts))
        metrics = measure_repetition(words, words.hashes(), widths)
        base_failed = words.counts < rules.min_words
        base_failed |= (
            100 * metrics["n_repeat_words"]
            > rules.max_repeat_word_percent * words.counts
        )
        passed = ~base_failed & (
            metrics["n_symbols"] <= rules.max_symbols_per_word * words.counts
        )
        passed &= metrics["line_coverage"] <= rules.max_line_coverage
        for width in widths:
            passed &= (
                metrics[f"ngram_coverage_{width}"] <= rules.max_ngram_coverage[width]
            )
        return {**metrics, "base_failed": base_failed, "kept": passed}

    fields = [f"{name} bigint" for name in _COUNT_COLUMNS] + [
        "base_failed boolean",
        "kept boolean",
        "line_coverage double",
    ]
    return map_texts(
        text,
        evaluate_batch,
        ", ".join(fields + [f"ngram_coverage_{width} double" for width in widths]),
    )


def measure_repetition(
    words: WordSpans, hashes: np.ndarray, widths: Collection[int]
) -> dict[str, np.ndarray]:
    """Compute size and repetition metrics for each text, given its word hashes.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and ``SYMBOLS`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words inside a repeated trigram, including its first occurrence.
    - ``line_coverage``, ``ngram_coverage_N``: fraction of ``word_chars`` inside lines, or n-grams of
      N >= 2 words, that occurred earlier.
    """
    if min(widths, default=2) < 2:
        raise ValueError("An n-gram has at least two words.")
    texts = words.texts
    text_ids = lengths_to_segment_ids(words.counts)
    char_offsets = lengths_to_offsets(_count_code_points(words))
    word_chars = np.diff(char_offsets[words.offsets])

    def sum_by_text(
        word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids[word_indices], weights, len(texts)).astype(np.int64)

    def compute_coverage(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return sum_by_text(
            starts, char_offsets[ends] - char_offsets[starts]
        ) / np.maximum(word_chars, 1)

    line_starts, line_ends = _find_repeated_lines(words, text_ids)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": sum_by_text(line_starts),
        "line_coverage": compute_coverage(line_starts, line_ends),
    }
    for width, all_starts, later_starts in _find_repeated_ngrams(
        words, hashes, text_ids, max([REPEAT_WINDOW, *widths])
    ):
        if width == REPEAT_WINDOW:
            metrics["n_repeat_words"] = sum_by_text(
                all_starts, _clip_window_ends(all_starts, width) - all_starts
            )
        if width in widths:
            metrics[f"ngram_coverage_{width}"] = compute_coverage(
                later_starts, _clip_window_ends(later_starts, width)
            )
    return metrics


def _count_code_points(words: WordSpans) -> np.ndarray:
    continuation_bytes = np.flatnonzero(words.texts.data & 0xC0 == 0x80)
    word_indices = np.searchsorted(words.ends, continuation_bytes, "right")
    return (
        words.ends - words.starts - np.bincount(word_indices, minlength=len(words.ends))
    )


def _find_repeated_lines(
    words: WordSpans, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index ranges of lines that duplicate an earlier line in the same text."""
    bounds = np.concatenate([[0], np.flatnonzero(words.texts.data == ord("\n")) + 1])
    first_word = np.searchsorted(words.starts, bounds)
    lines = np.flatnonzero(np.diff(first_word))
    _, seen_before = _flag_duplicate_keys(
        words.texts.hash_ranges(bounds[lines], bounds[lines + 1])
        + mix64(text_ids[first_word[lines]])
    )
    return first_word[lines[seen_before]], first_word[lines[seen_before] + 1]


def _find_repeated_ngrams(
    words: WordSpans, hashes: np.ndarray, text_ids: np.ndarray, max_width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Find the n-grams repeated within a text, for each width from 2 to ``max_width``.

    Yields the width, the start indices of all occurrences, and those of the occurrences after the first.
    A rolling hash extends each n-gram by one word for the next width. Only a repeated n-gram can be the prefix
    of a longer repeated one, so the candidate positions are pruned at each width.
    """
    starts = np.arange(len(hashes))
    ngram_hashes = hashes + np.repeat(mix64(np.arange(len(words.counts))), words.counts)
    text_ends = words.offsets[1:][text_ids]
    for width in range(2, max_width + 1):
        in_bounds = starts + width <= text_ends[starts]
        starts = starts[in_bounds]
        ngram_hashes = (
            ngram_hashes[in_bounds] * GOLDEN_GAMMA + hashes[starts + width - 1]
        )
        is_repeated, seen_before = _flag_duplicate_keys(ngram_hashes)
        yield width, starts[is_repeated], starts[seen_before]
        starts = starts[is_repeated]
        ngram_hashes = ngram_hashes[is_repeated]


def _flag_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks of duplicate keys: all occurrences, and all but the first occurrence."""
    order = np.argsort(keys)
    _, run_lengths = runs(keys[order])
    duplicate_indices = order[np.repeat(run_lengths > 1, run_lengths)]
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[duplicate_indices] = True
    seen_before = is_repeated.copy()
    seen_before[
        np.minimum.reduceat(
            duplicate_indices, lengths_to_offsets(run_lengths[run_lengths > 1])[:-1]
        )
    ] = False
    return is_repeated, seen_before


def _clip_window_ends(starts: np.ndarray, width: int) -> np.ndarray:
    """Return each window's end, clipped to the next start to avoid overlap. ``starts`` must be ascending."""
    ends = starts + width
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends
