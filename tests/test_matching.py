"""Tests for fuzzy matching of product catalogue entries. All entries are synthetic."""

import random
from collections import defaultdict
from string import ascii_lowercase

from spendmart.operators import matching
from spendmart.operators.matching import match_products
from tests.building import make_df
from tests.comparing import to_tuples

# Each inner list is one expected match group, with a (name, description) pair per product ID.
EQUIVALENT_ITEM_GROUPS = [
    [("PILHA ALCALINA AA", None), ("pilha  aa, alcalina", "-")],
    [("PILHA ALCALINA AAA", None)],
    [("PILHA ALCALINA", None)],
    [("VITAMINA C 500MG", None), ("VITAMNA C 500 MG", "")],
    [("VITAMINA D 500MG", None)],
    [("CIMENTO PORTLAND CP II", None)],
    [("CIMENTO PORTLAND CP IV", None)],
    [
        ("MEDICAMENTO", "Dipirona sódica, solução oral"),
        ("DIPI. SOD.", "DIPIRONA SODICA - SOLUCAO ORAL"),
    ],
    [("MEDICAMENTO", "Insulina humana, solução injetável")],
    [("MEDICAMENTO", None)],
    [("MEDICAMENTO", None)],
    [
        ("PAPEL SULFITE", "Folhas brancas para impressora, 75 g"),
        ("RESMA A4", "Folhas brancas para impressora, 75 g"),
    ],
    [(None, "Cabo, de rede cat 6")],
    [(None, "Cabo, de vassoura em madeira")],
    [("LUVA P", "Luva cirúrgica estéril")],
    [("LUVA G", "Luva cirúrgica estéril")],
    [("LUVA", "Luva cirúrgica estéril")],
    [("LICENÇA DROZATUZ", "Licença especial drozatuz, máximo inclusa resistente")],
    [
        ("CESTA RUZHOQUIM", "Cesta ruzhoquim, conforme norma técnica"),
        ("ruzhoquim cesta", None),
    ],
    [("LICENÇA BROZATUZ", "Licença especial brozatuz, anexo turno garantia")],
    [("TUBO", "Tubo rígido soldável " + "conforme norma técnica, " * 300 + "10 mm")],
    [("TUBO", "Tubo rígido soldável " + "conforme norma técnica, " * 300 + "100 mm")],
    [(None, None)],
    [("", " ")],
]


def test_entries_are_grouped_by_full_text(spark, as_if_large):
    rows = [
        (100 * group_index + n, *texts)
        for group_index, entries in enumerate(EQUIVALENT_ITEM_GROUPS)
        for n, texts in enumerate(entries)
    ]
    actual_groups = defaultdict(list)
    group_by_product = dict(
        to_tuples(
            match_products(
                make_df(spark, rows * 2, "id int, name string, description string")
            )
        )
    )
    for product_id, *texts in rows:
        actual_groups[group_by_product[product_id]].append(tuple(texts))
    assert list(actual_groups.values()) == EQUIVALENT_ITEM_GROUPS


def test_similar_tokens_yield_few_candidates_without_missing_matches(
    spark, intermediates, monkeypatch
):
    # Each brand is within edit distance 1 of fifty others, and a third of the entries are repeated with a random typo.
    rng = random.Random(4)
    common_words = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(60)]
    brands = [
        f"marcado{first}{second}"
        for first in ascii_lowercase
        for second in ascii_lowercase
    ]
    texts = [
        " ".join([brand, *rng.sample(common_words, rng.randint(2, 14))])
        for brand in brands
    ]
    for text in texts[::3]:
        typo_index = rng.randrange(len(text))
        texts.append(
            text[:typo_index]
            + rng.choice(["", "q", "q" + text[typo_index]])
            + text[typo_index + 1 :]
        )
    rows = [
        (product_id, rng.choice([None] * 9 + ["XG"]), text)
        for product_id, text in enumerate(texts)
    ]
    match_products(make_df(spark, rows, "id int, name string, description string"))
    (entries,), (candidates,), (matches,) = map(
        intermediates, ("entries", "candidates", "fits")
    )
    assert 200 < matches.count() <= candidates.count() < len(rows)

    all_pairs = (
        entries.selectExpr("entry AS a")
        .crossJoin(entries.selectExpr("entry AS b"))
        .where("a <> b")
    )
    monkeypatch.setattr(
        matching, "_candidates", lambda *_: all_pairs.where("a % 4 = 0")
    )
    assert sorted(to_tuples(matches.where("a % 4 = 0"))) == sorted(
        to_tuples(matching._find_covering_pairs(entries))
    )
