"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from spendmart.llm import jaccard, overlaps
from spendmart.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    make_random_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_clusters(rows, shingle_size, threshold_percent):
    def get_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    def is_similar(left, right):
        return (
            right is not left
            and left
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        )

    shingle_sets = [get_shingles(text) for _, text in rows]
    neighbors = [
        [i for i, right in enumerate(shingle_sets) if is_similar(left, right)]
        for left in shingle_sets
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited = frontier = {i}
        while (
            frontier := {neighbor for node in frontier for neighbor in neighbors[node]}
            - visited
        ):
            visited = visited | frontier
        component_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        yield doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])


def make_near_duplicate_corpus(rng):
    def apply_random_edits(words):
        words = list(words)
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = rng.choice(
                ["x", "y", f"new{rng.random()}"]
            )
        return " ".join(words[rng.randrange(3) :])

    base_docs = [
        split_words(make_random_text(rng, length, 300))
        for length in (8, 20, 45, 90, 90)
    ]
    near_duplicates = [apply_random_edits(rng.choice(base_docs)) for _ in range(250)]
    long_doc = split_words(make_random_text(rng, 300))
    sliding_windows = [
        " ".join(long_doc[start : start + 60]) for start in range(0, 200, 5)
    ]
    templates = [
        f"{' '.join(long_doc[-length:])} filled{n}"
        for length in (11, 12, 30)
        for n in range(4)
    ]
    texts = [
        *near_duplicates,
        *sliding_windows,
        *templates,
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "A b  c\nd",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (rows[1][0], "the same id again"),
        (None, sliding_windows[3]),
        *[(None, "only without ids")] * 2,
    ]


@pytest.mark.parametrize("size, percent, stripe_rows", [(5, 80, 16), (2, 55, 30)])
def test_join_matches_brute_force(spark, monkeypatch, size, percent, stripe_rows):
    monkeypatch.setattr(jaccard, "STRIPE_ROWS", stripe_rows)
    rows = make_near_duplicate_corpus(random.Random(size))
    assert_same_rows(
        to_tuples(jaccard_join(documents(spark, rows), size, percent)),
        list(brute_force_clusters(rows, size, percent)),
    )


def test_large_near_duplicate_cluster_avoids_quadratic_self_join(spark, monkeypatch):
    rng = random.Random(0)
    captured_tiles = []
    original_tiles = jaccard._tiles
    base_words = split_words(make_random_text(rng, 300))

    def make_near_duplicate(doc_id):
        edit_positions = rng.sample(range(300), 3)
        return " ".join(
            f"edit{doc_id}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    def capture_tiles(*args):
        captured_tiles.append(original_tiles(*args))
        return captured_tiles[0]

    monkeypatch.setattr(jaccard, "STRIPE_ROWS", 50)
    monkeypatch.setattr(jaccard, "_tiles", capture_tiles)
    joined_df = jaccard_join(
        numbered(spark, list(map(make_near_duplicate, range(3_000))))
    )
    assert to_tuples(joined_df.select("component_id", "n_links").distinct()) == [
        (0, 2_999)
    ]
    assert captured_tiles[0].count() < 3_000


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(
    spark, as_if_large
):
    long_text = make_random_text(random.Random(0), 200_000)
    rows = [(5, long_text), (3, long_text + " end"), (None, long_text)]
    rows += [(7, "a b"), (7, "a b"), (7, "c"), (8, None), (9, ""), (None, "d")]
    docs = with_conflicting_columns(
        documents(spark, rows), "key", "bucket", "keeper", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        to_tuples(deduplicated_df.select("doc_id", "text")), [rows[1], *rows[4:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(numbered(spark, [])).collect() == []


@pytest.mark.parametrize("dense_share", [0, 0.01, 1])
def test_dense_and_sparse_paths_return_same_overlap_counts(monkeypatch, dense_share):
    monkeypatch.setattr(overlaps, "DENSE_SHARE", dense_share)
    monkeypatch.setattr(overlaps, "PANEL_COLUMNS", 16)
    rng = random.Random(1)
    sets = [
        {int(rng.paretovariate(0.4)) for _ in range(rng.randrange(40))}
        for _ in range(70)
    ]
    rows = [np.array(list(values), np.uint64) for values in sets]
    expected = [[len(left & right) for right in sets[30:]] for left in sets[:30]]
    assert overlaps.overlap_counts(rows[:30], rows[30:]).tolist() == expected
