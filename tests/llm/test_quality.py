"""Test suffix-array repeat detection and quality metrics against brute-force reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest

from spendmart.llm.quality import evaluate_quality, repeat_lengths
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    numbered,
    make_random_text,
    with_conflicting_columns,
    split_words,
)


def longest_repeat_lengths(words):
    def lcp_length(a, b):
        return next(
            (n for n, (x, y) in enumerate(zip(words[a:], words[b:])) if x != y),
            len(words) - max(a, b),
        )

    return [
        max((lcp_length(a, b) for b in range(len(words)) if b != a), default=0)
        for a in range(len(words))
    ]


def repeated_ngram_positions(words, size):
    ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    counts = Counter(ngrams)
    return {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(size)
    }


@pytest.mark.parametrize("symbols", [1, 2, 3, 20])
def test_batched_repeat_lengths_match_brute_force(symbols):
    rng = random.Random(symbols)
    texts = [
        [100 * n + rng.randrange(symbols) for _ in range(rng.randrange(50))]
        for n in range(40)
    ]
    suffix_lengths = [len(text) - i for text in texts for i in range(len(text))]
    actual = repeat_lengths(
        np.array([symbol for text in texts for symbol in text]),
        np.array(suffix_lengths),
    )
    assert actual.tolist() == [
        length for text in texts for length in longest_repeat_lengths(text)
    ]


def test_quality_metrics_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "#*$%&|<>! a|b",
        make_random_text(rng, 300_000, 60),
        *[make_random_text(rng, 150, size) for size in range(1, 30)],
    ]

    def expected_metrics(text):
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        word_chars = sum(map(len, words))
        n_repeat_words = len(repeated_ngram_positions(words, 3))
        covered_fraction = sum(
            len(words[i]) for i in repeated_ngram_positions(words, 10)
        ) / max(word_chars, 1)
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
        return (
            len(words),
            word_chars,
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeat_words,
            base_failed,
            covered_fraction,
        )

    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "covered_fraction",
    ]
    assert collect_by_doc_id(
        evaluate_quality(numbered(spark, texts)), *columns
    ) == list(map(expected_metrics, texts))


def test_each_threshold_rejects_documents_independently(spark):
    def make_text_with_repeat(passage_length, filler_length):
        words = [f"p{n:04}" for n in range(passage_length)]
        return " ".join([*words, *[f"f{n:04}" for n in range(filler_length)], *words])

    texts = [
        make_text_with_repeat(0, 49),
        make_text_with_repeat(0, 50),
        make_text_with_repeat(12, 30),
        make_text_with_repeat(30, 90),
        make_text_with_repeat(201, 2_000),
    ]
    assert collect_by_doc_id(
        evaluate_quality(numbered(spark, texts)),
        "base_failed",
        "kept",
        "n_passages",
        "longest_repeat",
    ) == [
        (True, False, 0, 0),
        (False, True, 0, 0),
        (False, True, 2, 12),
        (False, False, 2, 30),
        (False, False, 2, 201),
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "a b"), (None, "a b")]),
        "KEPT",
        "n_words",
        "passage_chars",
    )
    assert [
        (row.n_words, row.kept, row.passage_chars)
        for row in evaluate_quality(docs).collect()
    ] == [(2, False, "extra")] * 2


def test_handles_empty_input_and_null_text(spark):
    assert evaluate_quality(numbered(spark, [])).collect() == []
    assert collect_by_doc_id(
        evaluate_quality(numbered(spark, [None])), "n_words", "kept"
    ) == [(0, False)]


def test_filtering_on_kept_evaluates_udf_once(spark, capsys):
    evaluate_quality(numbered(spark, ["a"])).where("kept").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
