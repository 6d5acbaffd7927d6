"""Test source mixing against a reference water-filling allocation, and check the schedule's invariants."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from spendmart.llm.mixing import cyclic_weights, mix_sources, named_weights
from tests.comparing import to_tuples
from tests.llm.building import (
    documents,
    numbered,
    make_random_text,
    with_conflicting_columns,
    split_words,
)

BLOCK_SIZE = 16


def reference_capped_allocation(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    sources = ["hot"] * 5 + ["B", "a", "é", "￿", "😀", "", None]
    rows = [
        (n, make_random_text(rng, rng.randrange(60)), None, rng.choice(sources))
        for n in range(400)
    ]
    edge_cases = [
        (None, "no id", None, "a"),
        (900, None, None, "a"),
        (901, " ", None, "blank"),
    ]
    return [*rows, *edge_cases, (902, "w " * 3_000, None, "B"), *rows[:1] * 3]


@pytest.fixture(scope="module")
def mixture(spark, rows):
    return mix_sources(
        documents(spark, rows), cyclic_weights([5, 2, 1]), block_words=BLOCK_SIZE
    )


def test_each_source_contributes_its_capped_allocation(rows, mixture):
    sizes = Counter()
    sampled_words = Counter()
    allocations = mixture.taken().collect()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_capped_allocation(sizes)
    assert Counter((row.doc_id, row.size) for row in allocations) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for row in allocations:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert 0 <= row.taken <= 2 * row.size
        assert (
            row.taken >= row.size
            if row.target >= row.source_size
            else row.taken <= row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_blocks_are_fixed_size_and_sources_are_interleaved_proportionally(mixture):
    words_by_slot, source_by_slot = Counter(), {}
    for segment in mixture.schedule.orderBy("slot", "block_offset").collect():
        assert (
            segment.block_offset == words_by_slot[segment.slot]
            and segment.first_word + segment.n_words <= segment.size
        )
        assert source_by_slot.setdefault(segment.slot, segment.source) == segment.source
        words_by_slot[segment.slot] += segment.n_words
    totals = Counter(source_by_slot.values())
    running_counts = Counter()
    assert max(words_by_slot.values()) == BLOCK_SIZE and sum(
        count < BLOCK_SIZE for count in words_by_slot.values()
    ) <= len(totals)
    for prefix_length, source in enumerate(source_by_slot.values(), start=1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - prefix_length * total / len(source_by_slot)) < 6
            for name, total in totals.items()
        )


def test_mixture_depends_on_seed_but_not_row_order(spark, rows, mixture, as_if_large):
    def collect_allocations(seed):
        reordered_df = documents(spark, rows[::-1]).repartition(3)
        return Counter(
            to_tuples(
                mix_sources(
                    reordered_df,
                    cyclic_weights([5, 2, 1]),
                    block_words=BLOCK_SIZE,
                    seed=seed,
                ).taken()
            )
        )

    assert (
        collect_allocations(0)
        == Counter(to_tuples(mixture.taken()))
        != collect_allocations(1)
    )


def test_documents_appear_once_per_time_sampled(spark):
    rows = [(n, "ten words " * 5, None, "abbbbbc"[n % 7]) for n in range(70)] + [
        (0, "ten words " * 5, None, "a")
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "key", "row", "origin", "weight"
    )
    mixed_df = mix_sources(docs, named_weights({"a": 9, "b": 1}), budget=1.0).documents(
        docs
    )
    assert mixed_df.columns == docs.columns
    repeat_counts = Counter(to_tuples(mixed_df.select("source", "doc_id")))
    repeat_histogram = Counter(
        (source, count) for (source, _), count in repeat_counts.items()
    )
    assert repeat_histogram == {("a", 4): 1, ("a", 2): 9, ("b", 1): 49}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_yields_empty_mixture(spark, texts):
    mixture = mix_sources(numbered(spark, texts), cyclic_weights([1]))
    assert [(row.target, row.taken) for row in mixture.taken().collect()] == [
        (0, 0)
    ] * len(texts)
