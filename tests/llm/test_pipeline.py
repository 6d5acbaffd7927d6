"""Test each stage of the corpus pipeline. The credential in the test data is fake."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spendmart.llm.bpe import ID_TYPE
from spendmart.llm.corpus import stage
from spendmart.llm.queries import TRAINING_VOCABULARY
from spendmart.llm.vocabulary import resolve_tokenizer_path
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    make_random_text,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(9)
    texts = [make_random_text(rng, 100) for _ in range(20)]
    texts += [texts[0], texts[1] + " more", "too short", "spam and eggs " * 40]
    texts.append(make_random_text(rng, 99) + "passwd=hunter2hunter2")
    docs = documents(
        spark, [(n, text, "en", "ab"[n % 2], len(text)) for n, text in enumerate(texts)]
    )
    stage_outputs = []
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.COLUMNS
        docs = stage(transform(spark, docs, ""), name)
        stage_outputs.append(sorted(docs.collect()))
    filtered, deduplicated, redacted, mixed, tokenized = stage_outputs

    assert [row.doc_id for row in filtered] == [*range(22), 24]
    assert [row.doc_id for row in deduplicated] == [*range(20), 24]
    assert redacted[:-1] == deduplicated[:-1]
    assert redacted[-1].text.endswith("passwd=[SECRET]") and redacted[
        -1
    ].n_chars == len(redacted[-1].text)
    assert Counter(row.source for row in mixed) == {"a": 22, "b": 10} and set(
        mixed
    ) <= set(redacted)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TRAINING_VOCABULARY))
    assert [np.frombuffer(row.token_ids, ID_TYPE).tolist() for row in tokenized] == [
        tokenizer.encode(row.text, add_special_tokens=False).ids for row in mixed
    ]


@pytest.mark.parametrize("number, kept", list(enumerate([3, 13, 15, 20, 15])))
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, number, kept):
    long_text = make_random_text(random.Random(0), 20_000)
    rows = [(n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(50, long_text), (50, long_text), (None, long_text), (None,)]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "key", "secrets", "size", "n_tokens"
    )
    result = corpus_pipeline.STAGES[number][1](spark, docs, "")
    assert (
        result.columns[:5] == corpus_pipeline.COLUMNS and len(result.collect()) == kept
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    numbered(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
