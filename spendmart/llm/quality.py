"""Quality filters that reject repetitive documents, using a word-level suffix array to measure repetition."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    greatest,
    lit,
    regexp_count,
    size,
    split,
    struct,
)

from spendmart.functions.columns import evaluate_once
from spendmart.llm.batches import (
    span_coverage_mask,
    records,
    run_start_mask,
    sliced_udf,
)
from spendmart.llm.corpus import WORD_PATTERN, text_or_empty, with_struct_fields
from spendmart.llm.words import TokenizedTexts

SYMBOL_PATTERN = "[#*$%&|<>]"
SHORT_REPEAT_WORDS = 3

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_repeat_words bigint, n_passages bigint, passage_chars bigint, "
    "longest_repeat bigint"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. A *passage* is a maximal repeat of at least ``passage_words`` words.

    Passage coverage of up to ``tolerated_chars`` is always allowed, so a short text isn't rejected just because its
    header is repeated as a footer.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    passage_words: int = 10
    max_covered_fraction: float = 0.35
    tolerated_chars: int = 250
    max_repeat_words: int = 200


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each row's full ``text``. Requires no shuffle.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, and ``n_dup_lines`` (lines that contain a
      word and duplicate an earlier line);
    - ``n_repeat_words``: words covered by a 3-gram that occurs more than once, including overlapping occurrences;
    - ``base_failed``: the text has too few words, or too high a percentage of repeated words;
    - ``n_passages`` (passage occurrences), ``covered_fraction`` (fraction of ``word_chars`` covered by any passage)
      and ``longest_repeat`` (in words);
    - ``kept``: ``base_failed`` is false, and passage coverage and ``longest_repeat`` are within their thresholds.

    Null, empty and blank texts get zero metrics and are rejected. Duplicate rows are evaluated independently. Other
    columns pass through unless they have one of these names. Texts are never truncated, and memory use is
    proportional to text length.
    """
    text = text_or_empty()
    metrics_udf = sliced_udf(
        partial(_compute_metrics, passage_words=thresholds.passage_words),
        _METRICS_SCHEMA,
    )
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def apply_thresholds(metrics: Column) -> Column:
        too_repetitive = (
            100 * metrics.n_repeat_words
            > thresholds.max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < thresholds.min_words) | too_repetitive
        coverage = metrics.passage_chars / greatest(metrics.word_chars, lit(1))
        coverage_ok = (coverage <= thresholds.max_covered_fraction) | (
            metrics.passage_chars <= thresholds.tolerated_chars
        )
        within_limits = coverage_ok & (
            metrics.longest_repeat <= thresholds.max_repeat_words
        )
        return struct(
            metrics.n_words.alias("n_words"),
            metrics.word_chars.alias("word_chars"),
            regexp_count(text, lit(SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
            evaluate_once(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            )
            .cast("bigint")
            .alias("n_dup_lines"),
            metrics.n_repeat_words.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & within_limits).alias("kept"),
            metrics.n_passages.alias("n_passages"),
            coverage.alias("covered_fraction"),
            metrics.longest_repeat.alias("longest_repeat"),
        )

    return with_struct_fields(docs, evaluate_once(metrics_udf(text), apply_thresholds))


def repeat_lengths(symbols: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Return, for each position, the length of the longest substring starting there that also occurs elsewhere.

    This is the depth of the innermost longest-common-prefix (LCP) interval containing the position's suffix.
    Multiple texts can be processed in one batch: they must use disjoint symbols, and ``suffix_lengths`` gives the
    length of each suffix within its own text.
    """
    suffixes, rank_levels = _build_suffix_array(symbols, suffix_lengths)
    lcp = _build_lcp_array(suffixes, rank_levels, suffix_lengths)
    lengths = np.zeros(len(symbols), np.int64)
    lengths[suffixes[1:]] = lcp
    lengths[suffixes[:-1]] = np.maximum(lengths[suffixes[:-1]], lcp)
    return lengths


def _build_suffix_array(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling, re-sorting only the tied suffixes in each round.

    Returns the sorted suffixes and their ranks by the first 1, 2, 4, ... symbols.
    """
    n_symbols = len(symbols)
    suffixes = np.arange(n_symbols)
    tied = np.arange(n_symbols)
    ranks = np.zeros(n_symbols, np.int32)
    rank_levels = []
    sort_keys = symbols
    while len(tied):
        order = np.argsort(sort_keys)
        tied_suffixes = suffixes[tied] = suffixes[tied][order]
        is_group_start = run_start_mask(sort_keys[order])
        ranks[tied_suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        rank_levels.append(ranks.copy())

        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        width = 1 << (len(rank_levels) - 1)
        next_ranks = np.where(
            suffix_lengths[tied_suffixes] > width,
            ranks.take(tied_suffixes + width, mode="clip") + 1,
            0,
        )
        sort_keys = ranks[tied_suffixes].astype(np.int64) * (n_symbols + 1) + next_ranks
    return suffixes, rank_levels


def _build_lcp_array(
    suffixes: np.ndarray, rank_levels: list[np.ndarray], suffix_lengths: np.ndarray
) -> np.ndarray:
    """Compute the longest-common-prefix length of each pair of adjacent sorted suffixes by binary lifting."""
    left, right = suffixes[:-1], suffixes[1:]
    lcp = np.zeros(len(left), np.int64)
    max_lcp = np.minimum(suffix_lengths[left], suffix_lengths[right])
    pairs_by_level, pairs = [], np.arange(len(left))
    for ranks in rank_levels:
        pairs = pairs[ranks[left[pairs]] == ranks[right[pairs]]]
        pairs_by_level.append(pairs)
    for level in reversed(range(len(rank_levels))):
        ranks = rank_levels[level]
        pairs = pairs_by_level[level]
        pairs = pairs[lcp[pairs] < max_lcp[pairs]]
        is_match = ranks[left[pairs] + lcp[pairs]] == ranks[right[pairs] + lcp[pairs]]
        lcp[pairs[is_match]] += 1 << level
    return lcp


def _compute_metrics(texts: pa.Array, passage_words: int) -> pa.StructArray:
    words = TokenizedTexts(texts)
    text_indices = words.per_word(np.arange(len(texts)))
    lengths = repeat_lengths(
        text_indices * len(words.vocabulary) + words.codes, words.remaining()
    )
    # A repeat is maximal unless it is a suffix of the repeat that starts one word earlier.
    is_passage = (lengths >= passage_words) & (np.diff(lengths, prepend=0) >= 0)
    char_counts = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices, lengths)
    return records(
        n_words=words.counts,
        word_chars=words.per_text(char_counts),
        n_repeat_words=words.per_text(
            span_coverage_mask(lengths * (lengths >= SHORT_REPEAT_WORDS))
        ),
        n_passages=words.per_text(is_passage),
        passage_chars=words.per_text(
            char_counts * span_coverage_mask(lengths * is_passage)
        ),
        longest_repeat=longest_repeat,
    )
