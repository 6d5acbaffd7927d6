"""Test secret scanning against Python regexes and a naive entropy calculation. All credentials are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import array_distinct, col

from spendmart.llm.corpus import read_documents
from spendmart.llm.secrets import (
    ENTROPY_WINDOW,
    max_window_entropy,
    redact_spans,
    scan_secrets,
)
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    numbered,
    with_conflicting_columns,
)

PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]+)", 16),
]
FAKE_API_KEY = "q8Zr2LxV0nTb7YcK4mWs9GhD"


def pattern_spans(text):
    spans = [
        (match.start(), rank, match.end(), kind, match.start(1))
        for rank, (kind, pattern, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans)


def find_high_entropy_values(spark, texts, **options):
    spans_per_doc = collect_by_doc_id(
        scan_secrets(numbered(spark, texts), **options), "secrets"
    )
    return [
        [text[s.start : s.end] for s in spans if s.kind == "entropy"]
        for text, spans in zip(texts, spans_per_doc)
    ]


def test_pattern_spans_match_python_regex(spark):
    rng = random.Random(4)
    fragments = [
        "Token",
        "api_key",
        "APIKEY",
        "passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
    ]
    fragments += ["AKIA", "1234567", "abcdef0", "Q"]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=60)) for _ in range(500)],
        "😀 0011223344556677" * 20_000,
    ]
    spans_per_doc = collect_by_doc_id(scan_secrets(numbered(spark, texts)), "secrets")
    assert [
        [span for span in spans if span.kind != "entropy"] for spans in spans_per_doc
    ] == list(map(pattern_spans, texts))


def test_incremental_entropy_matches_per_window_calculation(spark):
    def entropy(window):
        return -sum(
            count / ENTROPY_WINDOW * math.log2(count / ENTROPY_WINDOW)
            for count in Counter(window).values()
        )

    rng = random.Random(5)
    texts = [
        "".join(rng.choices(string.ascii_letters[:size], k=rng.randrange(20, 90)))
        for size in range(1, 53)
    ]
    entropy_df = numbered(spark, texts).withColumn(
        "peak", max_window_entropy(col("text"), string.ascii_letters)
    )
    expected = [
        max(
            entropy(text[i : i + ENTROPY_WINDOW])
            for i in range(len(text) - ENTROPY_WINDOW + 1)
        )
        for text in texts
    ]
    assert collect_by_doc_id(entropy_df, "peak") == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits,
    ],
)
def test_detects_random_keys_for_each_alphabet(spark, alphabet):
    rng = random.Random(6)
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(200)]
    detected = find_high_entropy_values(spark, [f"é {key}, then" for key in keys])
    assert sum(values == [key] for values, key in zip(detected, keys)) >= 196


def test_sliding_window_detects_key_inside_low_entropy_padding(spark):
    padded = "A" * 300 + FAKE_API_KEY + "A" * 300
    assert find_high_entropy_values(spark, [padded, "a1" * 100]) == [[padded], []]


def test_allow_list_suppresses_only_entropy_spans(spark):
    false_positives = [
        "QuickBrownFoxJumpsOverTheLazyDog",
        "7c9e6a13-f825-40db-9e4b-e07fc1f90ae7",
        "src/main/java8/org/project-2024/BuildWithMaven",
        f"{FAKE_API_KEY}EXAMPLE",
        "abcdefghijklmnop1q2r3s",
    ]
    assert find_high_entropy_values(spark, false_positives) == [[]] * len(
        false_positives
    )
    assert find_high_entropy_values(spark, false_positives, allow_list=[]) == [
        [text] for text in false_positives
    ]
    scanned_df = scan_secrets(
        numbered(spark, [f"token: {FAKE_API_KEY}"]), allow_list=["^q8Zr"]
    )
    assert collect_by_doc_id(scanned_df, "secrets.kind") == [["assign"]]


def test_prose_is_not_flagged_by_entropy_alone(spark, sample):
    kinds_df = (
        scan_secrets(read_documents(spark, sample))
        .select(array_distinct("secrets.kind"))
        .distinct()
    )
    assert ["entropy"] not in [kinds for (kinds,) in kinds_df.collect()]


def test_redaction_replaces_each_merged_span_once(spark):
    cases = {
        None: None,
        "": "",
        "clean 😀": "clean 😀",
        FAKE_API_KEY: "[SECRET]",
        '😀 token = "9f3a7c1e5b2d8046f1c3" é 00112233445566778': '😀 token = "[SECRET]" é [SECRET]',
        "secret=zz0011223344556677.0011223344556677zz end": "secret=[SECRET] end",
        "é 0011223344556677" * 30_000: "é [SECRET]" * 30_000,
    }
    scanned_df = scan_secrets(numbered(spark, list(cases)))
    redacted_df = scanned_df.withColumn(
        "text", redact_spans(col("text"), col("secrets"))
    )
    assert collect_by_doc_id(redacted_df, "text") == list(cases.values())


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(
    spark, capsys
):
    docs = with_conflicting_columns(
        documents(spark, [(None, FAKE_API_KEY)] * 2), "secrets", "start", "kind", "x"
    )
    assert [row.secrets for row in scan_secrets(docs).collect()] == [
        [(0, 3, len(FAKE_API_KEY), "entropy", 0)]
    ] * 2
    assert scan_secrets(numbered(spark, [])).collect() == []
    scan_secrets(docs).explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)
