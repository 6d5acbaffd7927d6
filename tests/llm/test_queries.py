"""Test the corpus queries against their reference SQL or against digests computed in plain Python."""

import struct
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from spendmart.llm import queries
from spendmart.llm.vocabulary import resolve_tokenizer_path
from tests.comparing import assert_matches_statement
from tests.llm.building import EDGE_CASE_TEXTS, collect_by_doc_id, numbered

QUERIES_WITH_SQL = [
    queries.near_duplicate_classes,
    queries.repeated_passages,
    queries.archived_pages,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample, query):
    assert_matches_statement(query, query(spark, sample), sample)


def stored(spark, folder, texts):
    numbered(spark, texts).coalesce(1).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def test_over_limit_is_set_only_above_token_limit(spark, tmp_path):
    counts_df = queries.document_token_counts(
        spark, stored(spark, tmp_path, [None, "é", " a" * 512, " a" * 513])
    )
    expected = [(0, 0, False), (2, 1, False), (1_024, 512, False), (1_026, 513, True)]
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens", "over_limit") == expected


def test_round_trip_digests_match_tokenizers_library(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TRAINING_VOCABULARY))

    def expected_digests(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    result = queries.token_round_trip(spark, stored(spark, tmp_path, EDGE_CASE_TEXTS))
    assert collect_by_doc_id(
        result, "n_tokens", "ids_sha256", "decoded_sha256"
    ) == list(map(expected_digests, EDGE_CASE_TEXTS))


def test_secrets_digest_covers_only_pattern_spans(spark, tmp_path):
    # These credentials are fake test data.
    text = "😀 token=0000111100001111 AKIAAAAAAAAAAAAAAA q8Zr2LxV0nTb7YcK4mWs9GhD"
    pattern_spans = "assign:2:24,hex:8:24,access:25:43"
    result = queries.document_secrets(spark, stored(spark, tmp_path, [None, text]))
    assert collect_by_doc_id(
        result, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    ) == [
        (0, 0, 0, sha256(b"").hexdigest(), ""),
        (
            1,
            1,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},entropy:44:68",
        ),
    ]


def test_repeated_passages_reuses_shuffle_and_scans_input_once(spark, sample, capsys):
    deduplicated_df = queries.repeated_passages(spark, sample)
    deduplicated_df.collect()
    deduplicated_df.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        queries.document_token_counts,
        queries.document_secrets,
        queries.token_round_trip,
        queries.document_quality,
    ],
)
def test_row_wise_queries_prune_columns_and_avoid_shuffles(
    spark, sample, capsys, query
):
    query(spark, sample).explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )
