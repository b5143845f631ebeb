"""Detect and mask credentials in text using an automaton that combines all rules.

A single reverse pass over each text marks every byte where a match of any rule starts. The cost of that pass
is independent of the number of rules. A second automaton then scans forward from only those candidate
positions to find where each match ends. Scanning runs map-side, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tickloom.llm.automaton import compile_automaton
from tickloom.llm.texts import Columns, TextBuffer, map_texts


@dataclass(frozen=True)
class SecretRule:
    """Detection rule that matches the prefix ``lead`` followed by a ``secret`` of at least ``min_bytes``.

    A match with a shorter secret is discarded, and scanning resumes after it. Using ``min_bytes`` instead of
    a counted quantifier in the pattern also keeps the automaton small.
    """

    kind: str
    secret: str
    min_bytes: int = 1
    lead: str = ""


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
BASE_RULES = (
    SecretRule("assign", r"[A-Za-z0-9+/_.=-]+", 6, lead=_ASSIGNMENT),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([\w+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"(gh[pousr]|github_pat)_\w+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza[\w-]+", 39),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 32),
    SecretRule("bearer", r"[\w.~+/=-]+", 24, lead=r"Bearer +"),
    SecretRule("url_password", r"[^\s:/@]+@", 4, lead=r"://[\w.%+-]+:"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Return each row's ``doc_id``, matched ``spans``, and ``text`` with every secret replaced by ``mask``.

    Spans are ordered by start, then by rule. Each has a ``kind`` and the code point offsets ``start``,
    ``secret_start`` and ``end`` (exclusive). Each rule yields non-overlapping, leftmost-longest matches. Matches of
    different rules may overlap, in which case overlapping secrets share a single mask.

    Null text has no spans and stays null. Duplicate rows and rows with a null id are preserved. Other
    columns are ignored.
    """
    schema = "spans array<struct<kind: string, start: int, secret_start: int, end: int>>, masked string"
    scanned = documents.select(
        "doc_id",
        "text",
        map_texts("text", _Scanner(rules, mask).scan, schema).alias("found"),
    )
    return scanned.select(
        "doc_id", "found.spans", coalesce("found.masked", "text").alias("text")
    )


class _Scanner:
    """Secret scanner backed by reverse and forward automata compiled from a set of rules."""

    def __init__(self, rules: Sequence[SecretRule], mask: str) -> None:
        self._rules, self._mask = tuple(rules), mask
        patterns = [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
        self._starts = compile_automaton(patterns, backwards=True, anywhere=True)
        if self._starts.accepts[0]:
            raise ValueError("A rule must not match the empty text.")
        forward_dfa = compile_automaton(patterns + [rule.lead for rule in rules])
        # For each state, compute a bitmask of the rules that can still match from it.
        reachable = forward_dfa.accepts
        while (
            (
                updated := reachable
                | np.bitwise_or.reduce(reachable[forward_dfa.transitions], axis=1)
            )
            != reachable
        ).any():
            reachable = updated
        self._classes = forward_dfa.classes.tolist()
        self._next = forward_dfa.transitions.tolist()
        self._accepts = forward_dfa.accepts.tolist()
        self._possible = reachable.tolist()

    def scan(self, batch: pa.Array) -> Columns:
        texts = TextBuffer(batch)
        matches = np.array(
            sorted(self._matches(texts), key=itemgetter(1, 0)), np.int64
        ).reshape(-1, 4)
        spans = [[] for _ in range(len(texts))]
        text_ids = np.searchsorted(texts.offsets, matches[:, 1], "right") - 1
        offsets = texts.code_points_before(
            np.column_stack([texts.offsets[text_ids], matches[:, 1:]])
        )
        for text_id, rule_index, bounds in zip(
            text_ids,
            matches[:, 0],
            (offsets[:, 1:] - offsets[:, :1]).tolist(),
            strict=True,
        ):
            spans[text_id].append((self._rules[rule_index].kind, *bounds))
        masked = [
            self._masked(batch[i], text_spans) if text_spans else None
            for i, text_spans in enumerate(spans)
        ]
        return {"spans": spans, "masked": masked}

    def _masked(self, value: pa.Scalar, spans: list[tuple]) -> str:
        text = value.as_buffer().to_pybytes().decode(errors="replace")
        parts = []
        cursor = 0
        for start, end in sorted(span[2:] for span in spans):
            if start >= cursor:
                parts += text[cursor:start], self._mask
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def _matches(self, texts: TextBuffer) -> Iterator[tuple[int, int, int, int]]:
        """Yield each match's rule index and byte offsets (start, secret start, end), grouped by rule.

        Nearly every byte of a long match can be a candidate start, so skip to the first candidate after the match.
        """
        states = self._starts.states_after(
            texts.data[::-1], len(texts.data) - texts.offsets[1:]
        )[::-1]
        candidates = np.flatnonzero((self._starts.accepts != 0)[states])
        states = states[candidates]
        data = memoryview(texts.data)
        for rule_index, rule in enumerate(self._rules):
            starts = candidates[
                (self._starts.accepts >> rule_index & 1).astype(bool)[states]
            ]
            cursor = 0
            while (index := starts.searchsorted(cursor)) < len(starts):
                start = int(starts[index])
                text_end = texts.offsets[texts.offsets.searchsorted(start, "right")] - 1
                prefix_length, length = self._longest(data[start:text_end], rule_index)
                cursor = start + length
                if length - prefix_length >= rule.min_bytes:
                    yield rule_index, start, start + prefix_length, cursor

    def _longest(self, data: memoryview, rule_index: int) -> tuple[int, int]:
        """Return the prefix length and total length of a rule's longest match at the start of ``data``."""
        match_bit = 1 << rule_index
        prefix_bit = 1 << (len(self._rules) + rule_index)
        state, prefix_length, longest = 0, 0, (0, 0)
        for length, byte in enumerate(data, 1):
            state = self._next[state][self._classes[byte]]
            if not self._possible[state] & match_bit:
                break
            if self._accepts[state] & match_bit:
                longest = prefix_length, length
            if self._accepts[state] & prefix_bit:
                prefix_length = length
        return longest
