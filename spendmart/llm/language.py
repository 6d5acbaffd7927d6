"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

import json
import string
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    asc,
    col,
    desc,
    explode,
    from_json,
    length,
    lit,
    row_number,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from spendmart.llm.batches import (
    ArrowFunction,
    lazy_init_on_worker,
    records,
    sliced_udf,
)
from spendmart.llm.corpus import stage, text_or_empty, with_struct_fields
from spendmart.operators.running import with_running_totals

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
COMPRESSION_LEVEL = 5
# A long text soon acts as its own dictionary, so compress in chunks to give every part of it equal weight.
CHUNK_BYTES = 4_096

_IGNORED_BYTES = (string.punctuation + string.digits).encode()
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_PREDICTION_SCHEMA = "language string, best_language string, margin double"


def fit_dictionaries(
    docs: DataFrame, sample_size: int = 1_000, dictionary_bytes: int = 65_536
) -> dict[str, bytes]:
    """Build a zstandard raw-content dictionary for each non-null ``lang`` with a ``text`` containing a letter.

    Each dictionary is built from at most ``sample_size`` distinct, untruncated texts, sampled by hash so that
    duplicates count once and results are deterministic. It contains the words with the highest document frequency,
    with the most frequent last, where matches are cheapest to encode. To bound the model size, raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled_df = docs.select("lang", text_or_empty().alias("text"))
    labelled_df = labelled_df.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    words_udf = sliced_udf(_distinct_words, "array<binary>")
    words_df = _sample_per_language(labelled_df, sample_size).select(
        "lang", explode(words_udf("text")).alias("word")
    )
    word_counts_df = stage(words_df.groupBy("lang", "word").count(), "sample-words")
    entry_bytes = length("word") + 1
    top_words_df = (
        with_running_totals(
            word_counts_df,
            ["lang"],
            [desc("count"), entry_bytes.asc(), asc("word")],
            bytes=entry_bytes,
        )
        .select(
            "lang",
            (col("bytes_so_far") - entry_bytes).alias("offset"),
            substring("word", 1, dictionary_bytes),
        )
        .where(col("offset") < dictionary_bytes)
    )
    words_by_language = defaultdict(list)
    for language, _, word in sorted(top_words_df.collect(), reverse=True):
        words_by_language[language].append(word + b" ")
    return {
        language: b"".join(words)[-dictionary_bytes:]
        for language, words in words_by_language.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict the language of each full ``text``, ignoring case, ASCII digits and punctuation. Requires no shuffle.

    - ``best_language``: the language with the smallest compressed size; ties are broken by name.
    - ``margin``: the relative size reduction over the runner-up, from 0 to 1. A no-dictionary baseline also
      counts as a runner-up, so a text in an unknown language gets a low margin too.
    - ``language``: ``best_language``, or ``und`` if the margin is below ``min_margin``.

    Both language columns are ``und``, with margin 0, if the text is null or has no letters, or if there are no
    dictionaries. Duplicate rows are classified independently. Other columns pass through unless they have one of
    these names.
    """
    predict = lazy_init_on_worker(
        docs.sparkSession,
        dict(dictionaries),
        lambda model: _build_classifier(model, min_margin),
    )
    return with_struct_fields(
        docs, sliced_udf(predict, _PREDICTION_SCHEMA)(text_or_empty())
    )


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` distinct texts with the lowest hashes for each language.

    Hashes are uniform, so an approximate distinct count per language gives a hash cutoff for the sample, with a
    wide safety margin. Only texts below the cutoff are shuffled, regardless of corpus size.
    """
    text_hash = shiftrightunsigned(xxhash64("text"), 1)
    distinct_counts = dict(
        labelled_df.groupBy("lang")
        .agg(approx_count_distinct(text_hash))
        .take(MAX_LANGUAGES + 1)
    )
    if len(distinct_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    distinct_count = from_json(lit(json.dumps(distinct_counts)), "map<string,bigint>")[
        col("lang")
    ]
    candidates_df = labelled_df.where(
        text_hash / 2.0**63 * distinct_count <= 2 * sample_size + 50
    ).distinct()
    row_num = row_number().over(Window.partitionBy("lang").orderBy(text_hash, "text"))
    return candidates_df.withColumn("place", row_num).where(col("place") <= sample_size)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    lowered = pc.utf8_lower(texts).cast(pa.large_binary())
    return [
        text.translate(_WHITESPACE_TO_SPACE, _IGNORED_BYTES)
        for text in lowered.to_pylist()
    ]


def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        [list(set(text.split())) for text in _normalize_texts(texts)],
        pa.list_(pa.binary()),
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Keep frame headers minimal, since their overhead would dilute the margins of short texts.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    chunk_starts = range(0, max(len(text), 1), CHUNK_BYTES)
    return sum(
        [
            len(compressor.compress(text[start : start + CHUNK_BYTES]))
            for start in chunk_starts
        ]
    )


def _build_classifier(
    dictionaries: Mapping[str, bytes], min_margin: float
) -> ArrowFunction:
    languages = sorted(dictionaries) or [UNDETERMINED]
    compressors = [
        _build_compressor(dictionaries.get(language, b"")) for language in languages
    ] + [_build_compressor(b"")]

    def predict(texts: pa.Array) -> pa.StructArray:
        normalized = _normalize_texts(texts)
        sizes = np.array(
            [
                [_compressed_size(compressor, text) for text in normalized]
                for compressor in compressors
            ]
        )
        best_indices = sizes[:-1].argmin(axis=0)
        text_indices = np.arange(len(texts))
        best_sizes = sizes[best_indices, text_indices]
        sizes[best_indices, text_indices] = np.iinfo(sizes.dtype).max
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        margins = np.maximum(1 - best_sizes / sizes.min(axis=0), 0) * has_letter
        best = np.where(
            has_letter, np.array(languages, object)[best_indices], UNDETERMINED
        )
        return records(
            language=np.where(margins >= min_margin, best, UNDETERMINED),
            best_language=best,
            margin=margins,
        )

    return predict
