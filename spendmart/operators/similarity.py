"""Similarity self-join that finds all string pairs within edit distance 2 without a cross join.

The shorter string of a pair is split into six segments. Two edits affect at most two of them, so the other four
appear unchanged in the longer string, shifted by at most one position. Strings therefore share a blocking *bucket*
only if they match on everything outside two segments. An oversized bucket, such as one with many names that share
a long suffix, is split recursively on those two segments before pairs are generated. No matching pair is missed.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    col,
    concat,
    count,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    struct,
    when,
    xxhash64,
)

from spendmart.operators.joins import join_many_to_many, lookup_join
from spendmart.operators.rows import union_all
from spendmart.operators.sizing import repartition_if_small
from spendmart.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 6
BUCKET_SPLIT_THRESHOLD = 200

# (first segment that may differ, second segment that may differ, offset of the text between them)
_SEGMENT_SPLITS = [
    (first, second, shift)
    for first, second in combinations(range(NUM_SEGMENTS), 2)
    for shift in ((-1, 0, 1) if second - first > 1 else (0,))
]


def find_similar_pairs(
    texts: DataFrame, split_threshold: int = BUCKET_SPLIT_THRESHOLD
) -> DataFrame:
    """Return ``(a, b, distance)`` for value pairs of a single-column DataFrame at edit distance 1 or 2, with ``a < b``."""
    texts = materialize(texts.toDF("text").dropna().distinct(), "texts")
    # Emit each string once as the shorter side of a pair and once per possible length difference as the longer side.
    roles = [(True, 0)] + [
        (False, length_diff) for length_diff in range(MAX_EDIT_DISTANCE + 1)
    ]
    entries = repartition_if_small(texts, "text").select(
        "text",
        col("text").alias("rest"),
        lit(0).cast("bigint").alias("bucket"),
        inline(array(*[struct(*map(lit, role)) for role in roles])).alias(
            "is_shorter", "surplus"
        ),
    )

    candidates = []
    while True:
        entries = materialize(_split_buckets(entries), "buckets")
        bucket_stats = entries.groupBy("bucket").agg(
            count("*").alias("entries"),
            bool_or("is_shorter").alias("has_shorter"),
            (F.min(xxhash64("text")) < F.max(xxhash64("text"))).alias("has_two_texts"),
            F.min(F.length("rest")).alias("rest_length"),
        )
        needs_split = (col("entries") > split_threshold) & (
            col("rest_length") > MAX_EDIT_DISTANCE
        )
        shared_buckets = bucket_stats.where(
            col("has_shorter") & col("has_two_texts")
        ).select("bucket", needs_split.alias("crowded"))
        entries = materialize(
            lookup_join(
                entries, materialize(shared_buckets, "shared-buckets"), "bucket"
            ),
            "buckets",
        )
        candidates.append(_generate_candidate_pairs(entries.where(~col("crowded"))))
        entries = entries.where("crowded")
        if entries.isEmpty():
            break
        entries = repartition_if_small(entries, "text")

    return (
        union_all(candidates)
        .withColumn("distance", levenshtein("a", "b", MAX_EDIT_DISTANCE))
        .where(col("distance") > 0)
        .distinct()
    )


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Assign each entry to one sub-bucket per segment split, keeping the two segments that may differ in ``rest``."""
    remainder, length_diff, first, second, shift = map(
        col, ("rest", "surplus", "first", "second", "shift")
    )
    length = col("length")

    def segment_start(segment: Column) -> Column:
        return floor(segment * length / NUM_SEGMENTS).cast("int")

    def slice_remainder(start: Column, end: Column) -> Column:
        return remainder.substr(start + 1, end - start)

    offsets = [
        lit(0),
        segment_start(first),
        segment_start(first + 1) + shift,
        segment_start(second) + shift,
        segment_start(second + 1) + length_diff,
        length + length_diff,
    ]
    prefix, first_segment, middle, second_segment, suffix = map(
        slice_remainder, offsets, offsets[1:]
    )
    is_adjacent = second - first == 1
    is_valid_shift = when(col("is_shorter"), shift == 0).otherwise(
        is_adjacent | (F.abs(length_diff - shift) <= 1)
    )
    splits = arrays_zip(
        *[lit(list(values)) for values in zip(*_SEGMENT_SPLITS, strict=True)]
    )
    return (
        entries.withColumn("length", F.length(remainder) - length_diff)
        .select("*", inline(splits).alias("first", "second", "shift"))
        .where(is_valid_shift & (offsets[1] <= offsets[2]) & (offsets[3] <= offsets[4]))
        .select(
            "text",
            concat(first_segment, second_segment).alias("rest"),
            xxhash64("bucket", length, first, second, prefix, middle, suffix).alias(
                "bucket"
            ),
            "is_shorter",
            "surplus",
        )
    )


def _generate_candidate_pairs(entries: DataFrame) -> DataFrame:
    shorter = entries.where("is_shorter").select("bucket", col("text").alias("shorter"))
    longer = entries.where(~col("is_shorter")).select(
        "bucket", col("text").alias("longer")
    )
    pairs = join_many_to_many(longer, shorter, ["bucket"]).where(
        col("shorter") != col("longer")
    )
    return pairs.select(
        least("shorter", "longer").alias("a"), greatest("shorter", "longer").alias("b")
    )
