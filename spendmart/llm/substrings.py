"""Cross-document substring deduplication using difference-cover anchors.

A difference cover modulo v is a set of residues whose pairwise differences include every residue. For any two
occurrences of a passage, there is an offset below v at which both positions are in the cover (Burkhardt and
Kärkkäinen, 2003). It is therefore enough to hash the *anchors*, n-grams of ``window - v + 1`` words that start at a
cover position: both occurrences of a repeated window contain the same anchor at the same offset. Only anchors
shared by multiple documents are expanded to their enclosing windows, and only those windows are compared across
the corpus.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from spendmart.functions.columns import sql_name
from spendmart.llm.batches import (
    span_coverage_mask,
    distinct_per_segment,
    lengths_to_offsets,
)
from spendmart.llm.corpus import temp_column_name
from spendmart.llm.grid import (
    MessageCodec,
    Entries,
    Grid,
    holders,
    lookup_values,
    get_texts,
)
from spendmart.llm.words import TokenizedTexts

_WINDOWS_CODEC = MessageCodec("<u8", "<i8")
_NO_CANONICAL_ID = np.iinfo(np.int64).max
_OUTPUT_COLUMN_TYPES = {"n_words": "long", "n_removed": "long", "kept_text": "string"}


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, period: int = 7
) -> DataFrame:
    """Remove passages that occur in earlier documents, adding ``n_words``, ``n_removed`` and ``kept_text``.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document with a smaller
    ``doc_id``. Matching is case-sensitive and uses the original input. ``kept_text`` is the remaining words joined
    by single spaces. A larger ``period`` hashes fewer, shorter anchors without changing the result. Windows are
    compared by a 64-bit hash within a block selected by an independent hash.

    Repeats within a document or between rows with the same id are retained, so duplicate rows get identical results.
    Rows with a null id are left intact and never cause removals from other rows. Null and empty texts have no words,
    and nothing is removed from texts shorter than the window. Other columns pass through unless they have one of the
    three output names.
    """
    if not 1 <= period <= window:
        raise ValueError("The period must be from 1 to the window's length.")
    passthrough_names = [
        name for name in docs.columns if name.lower() not in _OUTPUT_COLUMN_TYPES
    ]
    temp_names = {
        name: temp_column_name()
        for name in passthrough_names
        if name not in ("doc_id", "text")
    }
    aliased_columns = [
        col(sql_name(name)).alias(alias) for name, alias in temp_names.items()
    ]
    grid = Grid.of(docs, col("text").isNull().alias("no_text"), *aliased_columns)
    search = _RepeatedPassageSearch(window, period, difference_cover(period), grid.size)

    shared_anchors = grid.shared(search.anchors_by_document)
    canonical_windows = grid.ask(
        shared_anchors, search.extended, _resolve_canonical_ids, _WINDOWS_CODEC
    )
    schema = StructType(list(grid.rows.schema))
    for name, data_type in _OUTPUT_COLUMN_TYPES.items():
        schema.add(name, data_type)
    deduplicated_df = grid.visit(
        canonical_windows,
        lambda documents, messages: search.trimmed(documents, messages),
        schema,
    )
    deduplicated_df = deduplicated_df.withColumn(
        "text", when(~col("no_text"), col("text"))
    )
    return deduplicated_df.select(
        *[col(temp_names.get(name, name)).alias(name) for name in passthrough_names],
        *_OUTPUT_COLUMN_TYPES
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Find a minimum-size difference cover modulo ``period`` by brute-force search."""
    candidates = (
        (0, *rest)
        for size in range(period)
        for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


@dataclass(frozen=True)
class _RepeatedPassageSearch:
    """The three passes over each bucket of documents: hash anchors, expand them to windows, and remove duplicates."""

    window: int
    period: int
    cover: tuple[int, ...]
    grid_size: int

    def anchors_by_document(self, texts: pa.Array) -> np.ndarray:
        """Return the anchor hashes, deduplicated within each document."""
        words = TokenizedTexts(texts)
        is_anchor, anchor_hashes = self._anchors(words, words.hashes())
        return distinct_per_segment(
            anchor_hashes, lengths_to_offsets(words.per_text(is_anchor))
        )[0]

    def extended(self, documents: pa.Table, shared_anchors: pa.Table) -> Entries:
        """Return the windows containing shared anchors, each with its minimum and maximum ``doc_id`` in the bucket."""
        words = TokenizedTexts(get_texts(documents))
        word_hashes = words.hashes()
        is_anchor, anchor_hashes = self._anchors(words, word_hashes)
        lookback = np.zeros(len(word_hashes), np.int64)
        lookback[is_anchor] = self.period * (
            holders(anchor_hashes, shared_anchors, self.grid_size) > 1
        )
        is_candidate = span_coverage_mask(lookback[::-1])[::-1] & self._starts_window(
            documents, words
        )

        keys = words.grams(word_hashes, self.window)[is_candidate]
        blocks = (
            words.grams(word_hashes, self.window, family=1)[is_candidate]
            % self.grid_size
        )
        ids = words.per_word(_get_doc_ids(documents))[is_candidate]
        id_order = np.argsort(ids, kind="stable")
        keys = keys[id_order]
        blocks = blocks[id_order]
        ids = ids[id_order]
        is_min_or_max = np.zeros(len(keys), bool)
        is_min_or_max[np.unique(keys, return_index=True)[1]] = True
        is_min_or_max[::-1][np.unique(keys[::-1], return_index=True)[1]] = True
        return blocks[is_min_or_max], keys[is_min_or_max], ids[is_min_or_max]

    def trimmed(self, documents: pa.Table, canonical_windows: pa.Table) -> pa.Table:
        """Remove windows whose canonical occurrence is in an earlier document, and append the output columns."""
        words = TokenizedTexts(get_texts(documents))
        _, keys, canonical_ids = _WINDOWS_CODEC.unpack(canonical_windows)
        window_canonical_ids = lookup_values(
            words.grams(words.hashes(), self.window),
            keys,
            canonical_ids,
            _NO_CANONICAL_ID,
        )
        is_duplicate = (
            window_canonical_ids < words.per_word(_get_doc_ids(documents))
        ) & self._starts_window(documents, words)
        is_removed = span_coverage_mask(self.window * is_duplicate)
        output_columns = [
            words.counts,
            words.per_text(is_removed),
            words.joined(~is_removed),
        ]
        return pa.table(
            [*documents.columns, *output_columns],
            names=[*documents.column_names, *_OUTPUT_COLUMN_TYPES],
        )

    def _anchors(
        self, words: TokenizedTexts, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        anchor_length = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), self.cover)[
            words.positions() % self.period
        ]
        is_anchor = in_cover & (words.remaining() >= anchor_length)
        return is_anchor, words.grams(word_hashes, anchor_length)[is_anchor]

    def _starts_window(self, documents: pa.Table, words: TokenizedTexts) -> np.ndarray:
        return (words.remaining() >= self.window) & words.per_word(
            documents["doc_id"].is_valid().to_numpy()
        )


def _get_doc_ids(documents: pa.Table) -> np.ndarray:
    return documents["doc_id"].fill_null(0).to_numpy()


def _resolve_canonical_ids(
    senders: np.ndarray, keys: np.ndarray, ids: np.ndarray
) -> Entries:
    """Return each window's canonical (minimum) ``doc_id``, addressed to the buckets that hold a later duplicate."""
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    min_ids = np.full(len(unique_keys), _NO_CANONICAL_ID)
    np.minimum.at(min_ids, key_indices, ids)
    is_duplicate = ids > min_ids[key_indices]
    return senders[is_duplicate], keys[is_duplicate], min_ids[key_indices[is_duplicate]]
