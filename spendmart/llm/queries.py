"""Queries that run each operator on a full corpus with production settings and return a summary row per document.

``folder`` contains ``documents.parquet`` and ``pages.parquet``. Large outputs, such as texts and token ids, are
reported as digests so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from spendmart.llm import (
    bpe,
    jaccard,
    language,
    mixing,
    quality,
    secrets,
    substrings,
    token_counts,
    warc,
)
from spendmart.llm.corpus import read_documents, read_pages
from spendmart.llm.vocabulary import resolve_tokenizer_path
from spendmart.sources.scratch import scratch_location

COUNTING_VOCABULARY = "byte_bpe_50k.json"
TRAINING_VOCABULARY = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 5-word shingle count, near-duplicate cluster (Jaccard threshold 0.8) and link count."""
    return jaccard.jaccard_join(read_documents(spark, folder).select("doc_id", "text"))


def document_token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 512
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    counts_df = token_counts.count_tokens(
        read_documents(spark, folder),
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizers),
    )
    return counts_df.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and a digest of the remaining text."""
    deduplicated_df = substrings.remove_repeated_passages(
        read_documents(spark, folder).select("doc_id", "text")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a mixture of 150% of the corpus, capped at two epochs."""
    return mixing.mix_sources(
        read_documents(spark, folder), mixing.cyclic_weights(SOURCE_WEIGHTS)
    ).taken()


def archived_pages(
    spark: SparkSession, folder: str, archive: str | None = None
) -> DataFrame:
    """Write the pages as WARC to the new directory ``archive`` (default: scratch), then read back and index them."""
    archive = archive or scratch_location(spark, "warc")
    warc.write_warc(read_pages(spark, folder), archive)
    return warc.build_payload_index(warc.read_warc(spark, archive)).drop("url")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's regex matches, plus all spans, including high-entropy ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    regex_kinds = ("assign", "access", "hex")
    return secrets.scan_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in regex_kinds
        ],
        sha2(secrets.format_spans(filter_by_kind(*regex_kinds)), 256).alias(
            "base_sha256"
        ),
        secrets.format_spans(col("secrets")).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_VOCABULARY, tokenizers)
    return bpe.encode(
        read_documents(spark, folder), tokenizer_path, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus; the rest is flagged ``held_out``.

    ``score`` is the margin over the runner-up, and ``rejected`` flags predictions whose margin is too low to trust.
    """
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_documents(spark, folder).withColumn("held_out", is_held_out)
    dictionaries = language.fit_dictionaries(
        docs.where(~col("held_out") & col("doc_id").isNotNull())
    )
    return language.identify_language(docs, dictionaries).select(
        "doc_id",
        "held_out",
        col("best_language").alias("lang_pred"),
        col("margin").alias("score"),
        (col("language") == language.UNDETERMINED).alias("rejected"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality filters."""
    return quality.evaluate_quality(
        read_documents(spark, folder).select("doc_id", "text")
    ).drop("text")
