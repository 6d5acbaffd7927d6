"""Test substring deduplication against a brute-force lookup of every word window."""

import random

import pytest

from spendmart.llm.substrings import difference_cover, remove_repeated_passages
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    numbered,
    make_random_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_substring_dedup(rows, window_size):
    def sliding_windows(doc_id, text):
        words = split_words(text) if doc_id is not None else []
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in sliding_windows(doc_id, text):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for doc_id, text in rows:
        starts = [
            i
            for i, window in enumerate(sliding_windows(doc_id, text))
            if min_doc_ids[window] < doc_id
        ]
        removed, words = {
            i + offset for i in starts for offset in range(window_size)
        }, split_words(text)
        yield doc_id, text, len(words), len(removed), " ".join(
            w for i, w in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize("period, size", [(1, 1), (3, 2), (7, 3), (13, 4), (21, 5)])
def test_difference_cover_covers_every_difference_modulo_period(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    for difference in range(period):
        assert any(
            offset in cover and (offset + difference) % period in cover
            for offset in range(period)
        )


def test_detects_single_duplicate_window_at_every_alignment(spark):
    def make_text(passage_length, case_id, offset, filler_prefix):
        return " ".join(
            [f"{filler_prefix}{case_id}"] * offset
            + [f"p{case_id}.{i}" for i in range(passage_length)]
        )

    cases = [
        (length, first_offset, second_offset)
        for length in (12, 13)
        for first_offset in range(7)
        for second_offset in range(7)
    ]
    texts = [
        make_text(case[0], n, case[side], f"s{side}.")
        for n, case in enumerate(cases)
        for side in (1, 2)
    ]
    removed_counts = collect_by_doc_id(
        remove_repeated_passages(numbered(spark, texts)), "n_removed"
    )
    assert removed_counts == [0, 0] * 49 + [0, 13] * 49


@pytest.mark.parametrize("window, period", [(13, 7), (13, 13), (4, 3), (50, 21)])
def test_passage_removal_matches_brute_force(spark, window, period):
    rng = random.Random(window)
    shared_words = split_words(make_random_text(rng, 600))
    long_text = make_random_text(rng, 30_000)

    def make_excerpt():
        start = rng.randrange(len(shared_words))
        return (
            make_random_text(rng, rng.randrange(9), 2)
            + " ".join(shared_words[start : start + rng.randrange(90)])
            + " "
        )

    texts = [
        *[make_excerpt() + make_excerpt() for _ in range(150)],
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text[1_000:],
        " ".join(shared_words).upper(),
    ]
    rows = list(zip(rng.sample(range(-300, 300), len(texts)), texts))
    rows += [rows[0]] * 60 + [
        (rows[1][0], make_excerpt()),
        (None, " ".join(shared_words)),
        (2**63 - 1, " ".join(shared_words)),
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, rows), window, period)
    actual = to_tuples(
        deduplicated_df.select("doc_id", "text", "n_words", "n_removed", "kept_text")
    )
    assert_same_rows(actual, list(brute_force_substring_dedup(rows, window)))


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        numbered(spark, ["a  b"]), "bucket", "no_text", "keys", "N_WORDS"
    )
    (row,) = remove_repeated_passages(docs).collect()
    assert row == (
        0,
        "a  b",
        None,
        None,
        None,
        {1: 2},
        "extra",
        "extra",
        "extra",
        2,
        0,
        "a b",
    )
    assert remove_repeated_passages(numbered(spark, [])).collect() == []
