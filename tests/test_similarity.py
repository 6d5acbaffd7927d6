"""Check the edit-distance join against a brute-force all-pairs comparison. Names and misspellings are synthetic."""

import random

import pytest

from spendmart.operators.similarity import find_similar_pairs
from spendmart.plans.creditors import similar_creditor_names
from tests.building import make_df
from tests.comparing import assert_same_rows, run_sql, to_tuples


def is_within_edit_distance(a, b, max_edits):
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b:
        return len(a + b) <= max_edits
    return max_edits > 0 and any(
        is_within_edit_distance(*suffixes, max_edits - 1)
        for suffixes in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def brute_force_similar_pairs(texts):
    texts = sorted(set(texts) - {None})
    return [
        (a, b, 2 - is_within_edit_distance(a, b, 1))
        for i, a in enumerate(texts)
        for b in texts[i + 1 :]
        if is_within_edit_distance(a, b, 2)
    ]


def generate_mutated_strings(originals, count):
    rng = random.Random(11)

    def apply_random_edit(text):
        pos = rng.randint(0, len(text))
        return (
            text[:pos]
            + rng.choice(["", "a", "b", "ç", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )

    texts = list(originals)
    while len(texts) < count:
        texts.append(apply_random_edit(rng.choice(texts)))
    return texts


@pytest.mark.parametrize("crowded_bucket", [10_000, 12])
def test_finds_all_pairs_regardless_of_bucket_splitting(spark, crowded_bucket):
    texts = [
        *generate_mutated_strings(
            [
                "",
                "ab",
                "aaaaaaaaaaaa",
                "AÇÃO COMERCIAL DO VALE LTDA",
                "abababababababab",
            ],
            400,
        ),
        None,
    ]
    pairs_df = find_similar_pairs(
        make_df(spark, [(text,) for text in texts], "text string"), crowded_bucket
    )
    assert_same_rows(to_tuples(pairs_df), brute_force_similar_pairs(texts))


def test_finds_pairs_with_long_common_prefix(spark, as_if_large):
    rng = random.Random(2)
    texts = [
        "PREFEITURA MUNICIPAL DE " + "".join(rng.choices("ABCDEF", k=rng.randint(5, 7)))
        for _ in range(500)
    ]
    pairs_df = find_similar_pairs(
        make_df(spark, [(text,) for text in texts], "text string")
    )
    assert_same_rows(to_tuples(pairs_df), brute_force_similar_pairs(texts))


def test_similar_creditor_names(spark, sample):
    names = run_sql(
        sample, "SELECT nomecredor FROM empenhos WHERE length(nomecredor) >= 10"
    )["nomecredor"].to_pylist()
    assert_same_rows(
        to_tuples(similar_creditor_names(spark, sample)),
        brute_force_similar_pairs(names),
    )
