"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson and Aiken, 2003)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    transform,
    try_divide,
)

from spendmart.llm.batches import (
    lengths_to_offsets,
    records,
    run_start_mask,
    sliced_udf,
)
from spendmart.llm.corpus import text_or_empty
from spendmart.llm.words import HASH_MULTIPLIERS, mix_hashes

KGRAM_SIZE = 20
WINDOW_SIZE = 45

_HASH_BASE = HASH_MULTIPLIERS[0]
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def with_fingerprint(
    docs: DataFrame, gram: int = KGRAM_SIZE, window: int = WINDOW_SIZE
) -> DataFrame:
    """Add or replace the ``fingerprint`` column by applying ``winnow`` to ``text``. Duplicate rows are kept."""
    return docs.withColumn("fingerprint", winnow(col("text"), gram, window))


def winnow(text: Column, gram: int = KGRAM_SIZE, window: int = WINDOW_SIZE) -> Column:
    """Compute the fingerprint of a full text as an array of ``(hash, position)`` entries ordered by position.

    Every k-gram of ``gram`` code points is hashed, and the minimum of every ``window`` consecutive hashes is
    selected, taking the rightmost on ties. Hashes are compared by their upper 32 bits, unsigned. Two texts with a
    common substring of ``gram + window - 1`` code points therefore share a selected hash within it, located by its
    positions (zero-based code point offsets). A text with less than a full window has one entry, which hashes the
    whole text if it is shorter than ``gram``. Null or empty text has no entries. Memory use is linear in text length.
    """
    if gram < 1 or window < 1:
        raise ValueError("The gram and the window must be at least 1.")
    fingerprint_fn = partial(_compute_fingerprints, gram=gram, window=window)
    return sliced_udf(fingerprint_fn, "array<struct<hash: bigint, position: int>>")(
        text_or_empty(text)
    )


def jaccard_similarity(hashes: Column, other_hashes: Column) -> Column:
    """Compute the Jaccard similarity of two arrays of fingerprint hashes. Return 1 if both are empty."""
    intersection = array_intersect(hashes, other_hashes)
    union = array_union(hashes, other_hashes)
    return coalesce(try_divide(F.size(intersection), F.size(union)), lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``hash@position`` entries, with hashes in base 36."""
    entries = transform(
        fingerprint,
        lambda entry: concat_ws("@", conv(entry.hash, 10, 36), entry.position),
    )
    return array_join(entries, ",")


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's rightmost minimum, in ascending order."""
    # Store the inverted position in the low 32 bits so that a plain minimum breaks ties to the right.
    minima = (hashes | _LOW_32_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
    width, window = 1, min(window, len(hashes))
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (~minima[run_start_mask(minima)] & _LOW_32_BITS_MASK).astype(np.int32)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _compute_fingerprints(texts: pa.Array, gram: int, window: int) -> pa.ListArray:
    code_points = [
        np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in texts.to_pylist()
    ]
    max_length = max(map(len, code_points))
    powers = _powers(_HASH_BASE, max_length)
    inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), max_length)
    hashes, positions = [], []
    for text in code_points:
        # A polynomial rolling hash adds one term and drops another, so it is a difference of two prefix sums.
        prefix_sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text + 1) * powers[: len(text)], out=prefix_sums[1:])
        size = max(min(gram, len(text)), 1)
        kgram_hashes = mix_hashes(
            (prefix_sums[size:] - prefix_sums[:-size])
            * inverse_powers[: len(prefix_sums) - size]
        )
        positions.append(window_minima(kgram_hashes, window))
        hashes.append(kgram_hashes[positions[-1]])
    entries = records(
        hash=np.concatenate(hashes).view(np.int64), position=np.concatenate(positions)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(doc_hashes) for doc_hashes in hashes]).astype(np.int32),
        entries,
    )
