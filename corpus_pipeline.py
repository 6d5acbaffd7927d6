"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes a Spark session, the output of the previous stage and the corpus directory.
All stages except the last return the ``documents`` schema.
"""

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from spendmart.llm import bpe, jaccard, mixing, quality, secrets
from spendmart.llm.corpus import read_documents, stage
from spendmart.llm.queries import SOURCE_WEIGHTS, TRAINING_VOCABULARY
from spendmart.llm.vocabulary import resolve_tokenizer_path
from spendmart.sources.scratch import set_local_scratch_dir

# For local runs only. On a cluster, set spark.checkpoint.dir to a shared directory.
set_local_scratch_dir(tempfile.gettempdir())

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the quality rules, dropping null, short and repetitive texts. Duplicate rows are retained."""
    return quality.evaluate_quality(docs.select(COLUMNS)).where("kept").select(COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Texts with no words are never duplicates."""
    return jaccard.drop_near_duplicates(docs.select(COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Documents without secrets are unchanged."""
    secret_spans = col("secrets")
    redacted_df = secrets.scan_secrets(docs.select(COLUMNS)).withColumn(
        "text", secrets.redact_spans(col("text"), secret_spans)
    )
    n_chars = when(size(secret_spans) > 0, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero, one or two times. Texts with no words are dropped."""
    docs = docs.select(COLUMNS)
    return mixing.mix_sources(docs, mixing.cyclic_weights(SOURCE_WEIGHTS)).documents(
        docs
    )


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, the token count and a SHA-256 hash of the decoded text. A null text has no token ids."""
    encoded_df = bpe.encode(
        docs.select(COLUMNS),
        resolve_tokenizer_path(TRAINING_VOCABULARY),
        round_trip=True,
    )
    return encoded_df.select(
        *COLUMNS,
        "n_tokens",
        "token_ids",
        sha2("decoded_text", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs
