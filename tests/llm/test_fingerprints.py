"""Test winnowing fingerprints against the algorithm's definition and detection guarantee."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from spendmart.llm.fingerprints import (
    KGRAM_SIZE,
    WINDOW_SIZE,
    format_fingerprint,
    jaccard_similarity,
    window_minima,
    winnow,
    with_fingerprint,
)
from tests.building import make_df
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    numbered,
    make_random_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("window", [1, 2, 4, 7, 45, 500])
def test_selects_rightmost_minimum_of_each_window(window):
    rng = random.Random(window)
    values = [rng.randrange(6) for _ in range(200)]
    windows = [
        range(start, min(start + window, 200)) for start in range(max(201 - window, 1))
    ]
    expected = sorted(
        {min(indices, key=lambda i: (values[i], -i)) for indices in windows}
    )
    assert window_minima(np.array(values, np.uint64) << 32, window).tolist() == expected


def test_detects_and_locates_every_shared_passage(spark):
    rng = random.Random(2)
    passages = [
        "".join(rng.choices("abé😀 ", k=KGRAM_SIZE + WINDOW_SIZE - 1))
        for _ in range(100)
    ]
    texts = [
        make_random_text(rng, rng.randrange(40)) + passage + make_random_text(rng, 9)
        for passage in passages
        for _ in range(2)
    ]
    fingerprints = [
        dict(entries)
        for entries in collect_by_doc_id(
            with_fingerprint(numbered(spark, texts)), "fingerprint"
        )
    ]
    for i in range(0, len(texts), 2):
        shared_hashes = fingerprints[i].keys() & fingerprints[i + 1].keys()
        assert shared_hashes
        for hash_value in shared_hashes:
            assert (
                len(
                    {
                        texts[doc_id][fingerprints[doc_id][hash_value] :][:KGRAM_SIZE]
                        for doc_id in (i, i + 1)
                    }
                )
                == 1
            )


def test_fingerprints_cover_entire_text_at_any_length(spark):
    texts = [*EDGE_CASE_TEXTS, make_random_text(random.Random(0), 500_000)]
    for text, positions in zip(
        texts,
        collect_by_doc_id(
            with_fingerprint(numbered(spark, texts)), "fingerprint.position"
        ),
    ):
        assert bool(positions) == bool(text)
        if text:
            assert (
                0
                < min(
                    gaps := np.diff(
                        [-1, *positions, max(len(text) - KGRAM_SIZE, 0) + 1]
                    )
                )
                and max(gaps) <= WINDOW_SIZE
            )


def test_jaccard_similarity_reflects_text_overlap(spark):
    a, b, c = (make_random_text(random.Random(seed), 2_000) for seed in range(3))
    pairs = [(a, a), (a + b, a + c), (a, b), (None, ""), ("", a), ("short", "shorts")]
    hashes = [winnow(col(column)).hash for column in "ab"]
    similarities = [
        value
        for (value,) in make_df(spark, pairs, "a string, b string")
        .select(jaccard_similarity(*hashes))
        .collect()
    ]
    assert similarities == pytest.approx([1, 1 / 3, 0, 1, 0, 0], abs=0.03)


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "abc")] * 2), "fingerprint", "hash"
    )
    first, second = [
        text
        for (text,) in with_fingerprint(docs)
        .select(format_fingerprint(col("fingerprint")))
        .collect()
    ]
    assert first == second and first.endswith("@0")
    assert with_fingerprint(numbered(spark, [])).collect() == []
