"""Secret detection using three regex patterns, plus sliding-window Shannon entropy for unknown formats.

All logic is implemented as row-level Spark SQL expressions. A *span* is ``(start, rank, end, kind, value_start)``,
with zero-based code point offsets and an exclusive end. ``rank`` is the index of the kind in ``SECRET_KINDS``, so
spans sort by start and then by kind. An assignment's span starts at its keyword, and the secret value starts at
``value_start``.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    element_at,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from spendmart.functions.columns import any_of, alias_columns, evaluate_once
from spendmart.llm.corpus import text_or_empty, with_struct_fields

ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = r"(AKIA[A-Z0-9]{14,})"
HEX_RUN_PATTERN = r"([0-9a-f]{16,})"
SECRET_KINDS = ("assign", "access", "hex", "entropy")

ENTROPY_WINDOW = 20
CANDIDATE_PATTERN = (
    rf"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{{{ENTROPY_WINDOW},}}+={{0,2}})"
)

# High-entropy false positives: words and identifiers without digits, numbers, UUIDs, names and paths made of
# short words and numbers, placeholders, and sequential characters.
ALLOW_LIST = (
    r"^[^0-9]*$",
    r"^[^A-Za-z]*$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^(?!.*(?:[A-Za-z][0-9]++[A-Za-z]|[0-9][A-Za-z]++[0-9]))",
    r"(?i)example|placeholder|changeme|dummy|x{6}",
    r"(?i)abcdefgh|01234567|qwertyui",
)

# Store entropy sums in fixed point (millionths of a bit) so rounding error doesn't accumulate over long strings.
_FIXED_POINT_SCALE = 1_000_000
_C_LOG_C = [
    round(count * math.log2(count) * _FIXED_POINT_SCALE) if count else 0
    for count in range(ENTROPY_WINDOW + 1)
]


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the minimum entropy, in bits per character, at which a window is considered random."""

    alphabet: str
    threshold: float


# Order matters: a candidate is assigned to the first class that contains all of its characters.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 3.0),
    CharacterClass(string.ascii_uppercase + string.digits + "=", 3.5),
    CharacterClass(string.ascii_letters + string.digits + "+/_-=", 3.7),
)


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Add or replace ``secrets``, the sorted spans detected in each full ``text``. Requires no shuffle.

    - ``assign``: a password, secret, token or API key assigned a value of at least 12 characters;
    - ``access``: ``AKIA`` followed by at least 14 uppercase letters or digits;
    - ``hex``: at least 16 lowercase hexadecimal digits;
    - ``entropy``: a run of base64 characters in which a 20-character window meets the threshold of its character
      class, unless the run matches a regex in ``allow_list``. The allow list applies only to this kind.

    Matches of the same kind are leftmost and non-overlapping, but matches of different kinds may overlap.
    Null and empty texts have no spans. Runtime is near-linear in the text length and the number of spans.
    Duplicate rows are scanned independently, and other columns pass through.
    """

    def is_high_entropy_secret(candidate: Column) -> Column:
        is_allowed = any_of([lit(False), *map(candidate.rlike, allow_list)])
        return when(is_allowed, False).otherwise(_meets_entropy_threshold(candidate))

    def find_spans(text: Column) -> Column:
        spans = concat(
            _matches(
                text,
                ASSIGNMENT_PATTERN,
                "assign",
                lambda value: length(value) >= MIN_ASSIGNED_LENGTH,
            ),
            _matches(text, ACCESS_KEY_PATTERN, "access"),
            _matches(text, HEX_RUN_PATTERN, "hex"),
            _matches(text, CANDIDATE_PATTERN, "entropy", is_high_entropy_secret),
        )
        return struct(sort_array(spans).alias("secrets"))

    return with_struct_fields(docs, evaluate_once(text_or_empty(), find_spans))


def redact_spans(text: Column, spans: Column, marker: str = "[SECRET]") -> Column:
    """Replace each contiguous range covered by the spans' values with ``marker``. Text with no spans is unchanged."""

    def build_redacted_text(parts: Column) -> Column:
        def build_segment(start: Column, index: Column) -> Column:
            gap_length = start - parts.reached[index]
            gap_text = array_join(
                F.slice(parts.characters, parts.reached[index] + 1, gap_length), ""
            )
            return when((gap_length > 0) | (index == 0), concat(gap_text, lit(marker)))

        trailing_chars = F.slice(
            parts.characters, element_at(parts.reached, -1) + 1, size(parts.characters)
        )
        return array_join(
            concat(transform(parts.starts, build_segment), trailing_chars), ""
        )

    value_ranges = sort_array(
        transform(spans, lambda span: struct(span.value_start, span.end))
    )
    fields = {
        "characters": split(text_or_empty(text), ""),
        "starts": value_ranges.value_start,
        "reached": array_prepend(_prefix_scan(value_ranges.end, greatest), 0),
    }
    return when(
        size(spans) > 0,
        evaluate_once(struct(*alias_columns(fields)), build_redacted_text),
    ).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def max_window_entropy(candidate: Column, alphabet: str) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any ``ENTROPY_WINDOW``-character window.

    For window size W and counts c of the characters in ``alphabet``, the entropy is log2(W) - sum(c log2 c) / W.
    Each step updates only the counts of the outgoing and incoming characters, and their two terms in the sum.
    Returns null for strings shorter than the window.
    """
    c_log_c = lit(_C_LOG_C)

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        count = state.counts[symbol]
        counts = transform(
            state.counts, lambda x, i: when(i == symbol, x + delta).otherwise(x)
        )
        return _window_state(
            counts, state.total + c_log_c[count + delta] - c_log_c[count], state.least
        )

    def compute_max_entropy(symbols: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            after_remove = when(
                index >= ENTROPY_WINDOW,
                update_count(state, symbols[index - ENTROPY_WINDOW], -1),
            ).otherwise(state)
            after_add = evaluate_once(
                after_remove, lambda s: update_count(s, symbols[index], 1)
            )
            is_full = index >= ENTROPY_WINDOW - 1
            return evaluate_once(
                after_add,
                lambda s: _window_state(
                    s.counts, s.total, least(s.least, when(is_full, s.total))
                ),
            )

        initial_state = _window_state(
            array_repeat(lit(0), len(alphabet)), lit(0), lit(None).cast("int")
        )
        min_total = aggregate(
            transform(symbols, lambda _, i: i), initial_state, slide_window
        ).least
        return math.log2(ENTROPY_WINDOW) - min_total / (
            ENTROPY_WINDOW * _FIXED_POINT_SCALE
        )

    return evaluate_once(
        transform(split(candidate, ""), lambda char: position(char, lit(alphabet)) - 1),
        compute_max_entropy,
    )


def _window_state(counts: Column, total: Column, min_total: Column) -> Column:
    return struct(
        *alias_columns({"counts": counts, "total": total, "least": min_total})
    )


def _meets_entropy_threshold(candidate: Column) -> Column:
    checks = []
    for char_class in CHARACTER_CLASSES:
        in_class = translate(candidate, char_class.alphabet, "") == ""
        checks.append(
            when(
                in_class,
                max_window_entropy(candidate, char_class.alphabet)
                >= char_class.threshold,
            )
        )
    return coalesce(*checks)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array in O(log n) passes.

    Appending the results one at a time would copy the array n times.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return evaluate_once(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr)).cast("int")), arr, scan_step
        ),
    )


def _matches(
    text: Column,
    pattern: str,
    kind: str,
    predicate: Callable[[Column], Column] = isnotnull,
) -> Column:
    """Return the spans of the matches of ``pattern`` whose value satisfies ``predicate``.

    The value is the pattern's only capture group, which must end where the match ends. Spark doesn't return match
    offsets, so they are computed as a prefix sum of the match and gap lengths, and only for texts with a match.
    """

    def build_span(match: Column, end: Column) -> Column:
        value = regexp_extract(match, pattern, 1)
        fields = {
            "start": end - length(match),
            "rank": lit(SECRET_KINDS.index(kind)),
            "end": end,
            "kind": lit(kind),
        }
        return when(
            predicate(value),
            struct(*alias_columns(fields), (end - length(value)).alias("value_start")),
        )

    def locate_matches(matches: Column) -> Column:
        segment_lengths = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        end_offsets = _prefix_scan(
            array_compact(segment_lengths), lambda acc, x: acc + x
        )
        return when(
            size(matches) > 0, array_compact(zip_with(matches, end_offsets, build_span))
        ).otherwise(array())

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)
