"""Test language identification, including its accuracy on held-out documents."""

import random
import zlib

import pytest

from spendmart.llm import language
from spendmart.llm.corpus import read_documents
from spendmart.llm.language import fit_dictionaries, identify_language
from spendmart.llm.queries import document_languages
from tests.llm.building import (
    documents,
    collect_by_doc_id,
    numbered,
    with_conflicting_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki tu ro mi".split(),
    "el": "el an dor wen ith".split(),
    "zh": "жа по ни ст".split(),
}


def generate_text(lang, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (seed, generate_text(lang, 80, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 20)
    ]
    invalid_rows = [(None, None, "none"), (1, "123", "digits"), (2, "unlabelled", None)]
    return documents(spark, rows + invalid_rows + rows[:1] * 50)


@pytest.fixture(scope="module")
def dictionaries(training):
    return fit_dictionaries(training)


def test_classifies_held_out_documents_accurately(spark, sample):
    rows = (
        document_languages(spark, sample)
        .join(read_documents(spark, sample), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out)


def test_prediction_uses_full_text_and_is_case_insensitive(spark, dictionaries):
    texts = [
        generate_text("ka", 30),
        generate_text("zh", 30).upper(),
        generate_text("ka", 300) + " " + generate_text("el", 3_000),
    ]
    texts.append(generate_text("zh", 400_000))
    predictions = collect_by_doc_id(
        identify_language(numbered(spark, texts), dictionaries), "best_language"
    )
    assert predictions == ["ka", "zh", "el", "zh"]


def test_non_alphabetic_or_ambiguous_texts_are_undetermined(spark, dictionaries):
    predictions_df = identify_language(
        numbered(spark, [None, "", "12 + 3 😀", "漢字かな交じり文"]), dictionaries
    )
    assert collect_by_doc_id(predictions_df, "language", "best_language", "margin") == [
        ("und", "und", 0)
    ] * 3 + [("und", "el", 0)]


def test_model_is_size_bounded_and_ignores_duplicates_and_row_order(
    training, dictionaries, monkeypatch
):
    assert dictionaries.keys() == SYLLABLES.keys()
    assert fit_dictionaries(training.distinct().repartition(3)) == dictionaries
    assert {
        len(content)
        for content in fit_dictionaries(training, 2, dictionary_bytes=100).values()
    } == {100}
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_dictionaries(training)


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(
    spark, dictionaries
):
    docs = with_conflicting_columns(
        documents(spark, [(None, generate_text("ka", 20), "el")] * 2),
        "language",
        "margin",
        "draw",
    )
    assert [
        row.language for row in identify_language(docs, dictionaries).collect()
    ] == ["ka", "ka"]
    assert list(fit_dictionaries(docs)) == ["el"]
    assert fit_dictionaries(numbered(spark, [])) == {}
    assert [row.best_language for row in identify_language(docs, {}).collect()] == [
        "und",
        "und",
    ]
    assert identify_language(numbered(spark, []), dictionaries).collect() == []
