"""Test token counting, encoding and decoding against the tokenizers library."""

import json
import random
from functools import cache
from itertools import cycle, islice, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from spendmart.llm.batches import lazy_init_on_worker, sliced_udf
from spendmart.llm.bpe import (
    ID_TYPE,
    Decoder,
    Transducer,
    decode,
    encode,
    compute_lookahead,
)
from spendmart.llm.corpus import read_documents
from spendmart.llm.token_counts import count_merges, count_tokens
from spendmart.llm.vocabulary import (
    BoundedCache,
    Vocabulary,
    chunks,
    resolve_tokenizer_path,
)
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    numbered,
    with_conflicting_columns,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def vocabulary(name):
    return Vocabulary(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))


def reference_bpe_encode(word, merges):
    tokens = list(word)
    for pair in merges:
        i = 0
        while i < len(tokens) - 1:
            if (tokens[i], tokens[i + 1]) == pair:
                tokens[i : i + 2] = ["".join(pair)]
            i += 1
    return tokens


def make_random_merges(rng):
    tokens, merges = list("abc"), []
    while len(merges) < 8:
        pair = (rng.choice(tokens), rng.choice(tokens))
        if "".join(pair) not in tokens:
            tokens.append("".join(pair))
            merges.append(pair)
    return merges


@pytest.fixture(scope="module")
def texts(spark, sample):
    rng = random.Random(3)
    fragments = [
        *" " * 6,
        *"\n\t\x85\xa0 　\x1c'sStlé9İΣ́.!😀",
        "the",
        "'re",
        "<|endoftext|>",
        "<|",
        *"\n\n\r,:;?",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2_000)
    ]
    code_points = [[32], range(0xD800), range(0xE000, 0x20000)]
    random_unicode = "".join(
        chr(rng.choice(rng.choice(code_points))) for _ in range(9_999)
    )
    long_words = [
        "a" * 30_001,
        "=" * 5_000,
        " " * 3_000,
        "".join(rng.choices("etaoinshr", k=100_000)),
    ]
    sample_texts = [
        text for (text,) in read_documents(spark, sample).select("text").take(100)
    ]
    return [*EDGE_CASE_TEXTS, *random_texts, random_unicode, *long_words, *sample_texts]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_counts_ids_and_decoded_text_match_tokenizers_library(spark, texts, name):
    expected = [
        library(name).encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    docs = numbered(spark, texts).coalesce(2)
    tokenizer_path = resolve_tokenizer_path(name)
    assert collect_by_doc_id(count_tokens(docs, tokenizer_path), "n_tokens") == list(
        map(len, expected)
    )
    assert collect_by_doc_id(
        encode(docs, tokenizer_path, round_trip=True),
        "n_tokens",
        "token_ids",
        "decoded_text",
    ) == [
        (
            len(ids),
            np.array(ids, ID_TYPE).tobytes(),
            library(name).decode(ids, skip_special_tokens=False),
        )
        for ids in expected
    ]


def test_byte_level_encoding_round_trips(spark):
    tokenizer_path = resolve_tokenizer_path(BYTES)
    decoded_df = decode(
        encode(numbered(spark, EDGE_CASE_TEXTS).coalesce(1), tokenizer_path),
        tokenizer_path,
    )
    assert collect_by_doc_id(decoded_df, "decoded_text") == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("seed", range(200))
def test_transducer_and_merge_count_match_reference_bpe(seed):
    rng = random.Random(seed)
    merges = make_random_merges(rng)
    word = "".join(rng.choice([*"abc", *map("".join, merges)]) for _ in range(80))
    expected = reference_bpe_encode(word, merges)
    assert list(Transducer(merges).tokens(word)) == expected
    assert len(word) - count_merges(
        list(word), {pair: rank for rank, pair in enumerate(merges)}
    ) == len(expected)


def test_lookahead_follows_merge_chains_of_increasing_rank():
    right_to_left_merges = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert (
        compute_lookahead(right_to_left_merges),
        compute_lookahead(right_to_left_merges[::-1]),
    ) == (4, 1)
    with pytest.raises(ValueError, match="comes before"):
        compute_lookahead([("ab", "c"), ("a", "b")])


def test_transducer_streams_tokens_from_unbounded_input():
    transducer = Transducer(vocabulary(WORDS).merges, vocabulary(WORDS).word_end)
    expected = (
        library(WORDS)
        .encode("interesting" * 500, add_special_tokens=False)
        .tokens[:200]
    )
    assert list(islice(transducer.tokens(cycle("interesting")), 200)) == expected


def test_decoder_buffers_incomplete_utf8_sequences():
    ids = library(BYTES).encode("𝒜").ids
    decoder = Decoder(vocabulary(BYTES))
    assert [decoder.feed(np.array([token_id])) for token_id in ids] == [""] * (
        len(ids) - 1
    ) + ["𝒜"]
    rng = random.Random(0)
    for _ in range(300):
        random_ids = [
            rng.choice([rng.randrange(256), rng.randrange(60_000)]) for _ in range(12)
        ]
        assert decoder.feed(np.array(random_ids)) + decoder.finish() == library(
            BYTES
        ).decode(random_ids, False)


def test_readable_decoding_replaces_end_of_word_markers_with_spaces():
    ids = library(WORDS).encode("Olá,  Mundo", add_special_tokens=False).ids
    assert (
        Decoder(vocabulary(WORDS), readable=True).feed(np.array(ids)) == "olá , mundo "
    )


def test_chunking_does_not_split_trailing_spaces_before_next_text():
    text_chunks, offsets = chunks(pa.array(["", "a b  ", "c", " ", "d"]))
    assert (text_chunks.to_pylist(), offsets.tolist()) == (
        ["a", " b  ", "c", " ", "d"],
        [0, 0, 2, 3, 4, 5],
    )


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_chunking_preserves_pre_tokenization(name):
    rng = random.Random(11)
    pre_tokenize = vocabulary(name).words
    fragments = [
        *"   \n\n\n\r\t\x85\xa0'sStlé9İΣ́.,:;!?<",
        "the",
        "'re",
        "<|endoftext|>",
        "<|startoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    text_chunks, offsets = vocabulary(name).chunks(pa.array(texts))
    text_chunks = text_chunks.to_pylist()
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        assert [
            word for chunk in text_chunks[start:end] for word in pre_tokenize(chunk)
        ] == pre_tokenize(text)


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_pre_tokenization_of_simple_words_matches_tokenizers_library(name):
    rng, tokenizer = random.Random(12), library(name)
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    characters = [chr(code) for code in range(0x40, 0x260)]
    for _ in range(20_000):
        text = rng.choice(["", " ", "\n"]) + "".join(
            rng.choices(characters, k=rng.randrange(1, 7))
        )
        expected = [
            word
            for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalize(text))
        ]
        assert vocabulary(name).words(text) == expected


def test_chunk_granularity_depends_on_pre_tokenizer_pattern():
    texts = pa.array(["One, two.\nThree"])
    for name in (BYTES, WORDS):
        assert vocabulary(name).chunks(texts)[0].to_pylist() == [
            "One",
            ",",
            " two",
            ".",
            "\nThree",
        ]
    config = json.loads(Path(resolve_tokenizer_path(WORDS)).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {"Regex": r"\S+"}
    assert Vocabulary(json.dumps(config)).chunks(texts)[0].to_pylist() == [
        "One,",
        " two.\nThree",
    ]


def test_worker_reuses_initialized_function_across_tasks(spark):
    def build(prefix):
        instance_id = prefix + uuid4().hex
        return lambda texts: pa.array([instance_id] * len(texts))

    num_tasks = 8 * spark.sparkContext.defaultParallelism
    instance_id_udf = sliced_udf(lazy_init_on_worker(spark, "built-", build), "string")
    instance_ids = (
        spark.range(num_tasks, numPartitions=num_tasks)
        .select(instance_id_udf(col("id").cast("string")))
        .collect()
    )
    assert len(instance_ids) == num_tasks and len(set(instance_ids)) <= num_tasks / 2


def test_cache_stays_bounded_and_retains_oldest_entries():
    bounded_cache = BoundedCache(len, 3)
    assert [bounded_cache["x" * length] for length in (1, 2, 3, 4, 1_000)] == [
        1,
        2,
        3,
        4,
        1_000,
    ]
    assert list(bounded_cache) == ["x", "xxxx"]


@pytest.mark.parametrize(
    "part, change",
    [
        ("model", {"type": "Unigram"}),
        ("model", {"dropout": 0.1}),
        ("pre_tokenizer", {"use_regex": False}),
    ],
)
def test_rejects_unsupported_tokenizer_configs(part, change):
    config = json.loads(Path(resolve_tokenizer_path(BYTES)).read_text(encoding="utf-8"))
    with pytest.raises(ValueError):
        Vocabulary(json.dumps(config | {part: config[part] | change}))


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    tokenizer_path = resolve_tokenizer_path(BYTES)
    docs = with_conflicting_columns(
        documents(spark, [(None, "a b")] * 2).coalesce(1), "n_tokens", "token_ids"
    )
    for operator in (count_tokens, encode):
        assert [row.n_tokens for row in operator(docs, tokenizer_path).collect()] == [
            2,
            2,
        ]
        assert operator(numbered(spark, []), tokenizer_path).collect() == []
    null_token_ids_df = docs.withColumn("token_ids", lit(None).cast("binary"))
    assert [
        row.decoded_text for row in decode(null_token_ids_df, tokenizer_path).collect()
    ] == ["", ""]
