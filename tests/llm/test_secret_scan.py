"""Test the secret scanner's automaton against Python's re module. All credentials here are fake."""

import hashlib
import itertools
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support.comparing import collect_rows, collect_sorted_values
from tickloom.llm.automaton import compile_automaton
from tickloom.llm.queries import secret_findings
from tickloom.llm.secret_scan import DEFAULT_RULES, SecretRule, _Scanner, scan_secrets

EXPRESSIONS = [
    "(a|b)*abb",
    "a{2,3}c?",
    "[^a]+b",
    "(?i:A)(bc|c)+",
    r"\w.c",
    "(a*b*)*c",
    "(ab|a){0,2}",
    "(a+b)?c",
]
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "passwd",
        "api_key",
        "APIKEY",
        "secret",
        "to\N{KELVIN SIGN}en",
        "ſecret",
    ),
    *("=", ":", " = ", '"', "'", " ", "\n", "x", "é😀", "-", ".", "@"),
    *(
        "AKIA",
        "EXAMPLE0",
        "0123456789ab",
        "abcdef",
        "eyJ",
        "eyJexample.",
        "Bearer ",
        "://user:",
    ),
    *(
        "ghp_",
        "xoxb-",
        "sk_test_",
        "AIza",
        "-----BEGIN RSA PRIVATE KEY-----",
        "-----END RSA PRIVATE KEY-----",
    ),
    *["0123456789ab", "EXAMPLE0EXAMPLE0", "token="] * 3,
]


def generate_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(120))) for _ in range(count)]


def find_reference_spans(text: str | None) -> list[tuple]:
    matches = [
        (
            match.start(),
            rule_index,
            (rule.kind, match.start(), match.start("secret"), match.end()),
        )
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(
            f"(?:{rule.lead})(?P<secret>{rule.secret})", text or "", re.ASCII
        )
        if len(match["secret"].encode()) >= rule.min_bytes
    ]
    return [span for _, _, span in sorted(matches)]


@pytest.mark.parametrize("backwards", [False, True])
def test_automaton_accepts_same_strings_as_regex(backwards):
    automaton = compile_automaton(EXPRESSIONS, backwards)
    for text in (
        "".join(chars)
        for length in range(7)
        for chars in itertools.product("abc", repeat=length)
    ):
        state = 0
        for byte in text.encode()[:: -1 if backwards else 1]:
            state = automaton.transitions[state, automaton.classes[byte]]
        matching_bits = (
            bit
            for bit, pattern in enumerate(EXPRESSIONS)
            if re.fullmatch(pattern, text)
        )
        assert automaton.accepts[state] == sum(1 << bit for bit in matching_bits)


def test_automaton_is_minimal():
    assert compile_automaton(["(a|b)*abb"]).transitions.shape == (5, 3)
    assert len(compile_automaton(["(a|b)*(a|b)*abb|abb|babb"]).transitions) == 5


def test_vectorized_states_match_sequential_scan():
    automaton = compile_automaton(["x(aa)*y", "ab"], anywhere=True)
    data = np.frombuffer(
        b"x" + b"a" * 1000 + b"yab" + b"x" + b"a" * 777 + b"y" + b"ab" * 300, np.uint8
    )
    state, expected = 0, []
    for offset, byte in enumerate(data):
        expected.append(
            state := (
                0
                if offset == 1500
                else automaton.transitions[state, automaton.classes[byte]]
            )
        )
    assert automaton.states_after(data, np.array([1500])).tolist() == expected


@pytest.mark.parametrize("secret", [r"(a)\1", r"\bword", "a+?", "a*"])
def test_rejects_unsupported_patterns(spark, secret):
    with pytest.raises(ValueError):
        scan_secrets(documents(spark, []), [SecretRule("bad", secret)])


def test_spans_match_regex_reference(spark):
    texts = [
        *generate_texts(1500),
        *EDGE_CASE_TEXTS,
        "é" * 400_000 + "token=" + "f" * 30_000,
    ]
    texts += [
        "token",
        "=abcdefgh",
        "token=token = abcdefgh",
        "eyJexample.eyJexample.made-up-signature",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    scanned = collect_rows(scan_secrets(documents(spark, rows)))
    assert len(scanned) == len(rows)
    for row in scanned:
        assert [tuple(span.values()) for span in row["spans"]] == find_reference_spans(
            texts[row["doc_id"] or 0]
        )
    assert len({span["kind"] for row in scanned for span in row["spans"]}) == len(
        DEFAULT_RULES
    )


def test_long_hex_dump_yields_single_span_with_bounded_memory():
    scanner = _Scanner(DEFAULT_RULES, "*")
    hex_dump = "0123456789abcdef" * 20_000
    tracemalloc.start()
    try:
        result = scanner.scan(pa.array([hex_dump]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result == {"spans": [[("hex", 0, 0, len(hex_dump))]], "masked": ["*"]}
    assert peak_bytes < 40 * len(hex_dump)


def test_state_propagates_efficiently_across_long_whitespace_runs():
    scanner = _Scanner(DEFAULT_RULES, "*")
    n_spaces = 1_000_000
    start_time = time.thread_time()
    result = scanner.scan(
        pa.array([" " * n_spaces + "x", "token" + " " * n_spaces + "=abcdefg"])
    )
    assert time.thread_time() - start_time < 3
    assert result["spans"] == [[], [("assign", 0, n_spaces + 6, n_spaces + 13)]]


def test_masks_secret_values_and_preserves_key_names(spark):
    texts = [f'é token = "{"ab" * 15}" and AKIA{"X" * 16}.', "nothing here", None]
    masked_df = scan_secrets(documents(spark, enumerate(texts)), mask="*")
    assert collect_sorted_values(masked_df, "doc_id", "text") == [
        (0, 'é token = "*" and *.'),
        (1, "nothing here"),
        (2, None),
    ]
    assert collect_rows(scan_secrets(documents(spark, []))) == []


def test_findings_count_and_hash_only_base_secret_kinds(spark, tmp_path):
    text = f"é passwd:{'a1' * 12} AKIA{'X' * 16} xoxb-{'z' * 15}"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    base_spans = "assign:2:33,hex:9:33,access:34:54"
    assert [
        tuple(row.values())
        for row in collect_rows(secret_findings(spark, str(tmp_path)).orderBy("doc_id"))
    ] == [
        (
            1,
            1,
            1,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},slack:55:75",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
