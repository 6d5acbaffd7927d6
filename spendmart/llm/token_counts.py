"""Count BPE tokens using a heap and a doubly linked list, without producing token ids."""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendmart.llm.batches import ArrowFunction, segment_sums, sliced_udf
from spendmart.llm.corpus import text_or_empty
from spendmart.llm.vocabulary import (
    CHUNK_CACHE_ENTRIES,
    WORD_CACHE_ENTRIES,
    BoundedCache,
    Vocabulary,
    with_vocabulary,
)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full ``text``, using the ``tokenizer.json`` at ``tokenizer``.

    No BOS or EOS token is added, and a special token inside a text counts as one token. Null or empty text
    counts as 0. A word of n bytes takes O(n log n) time, even if it is very long. Duplicate rows are counted
    independently and other columns pass through. There is no shuffle, and only the vocabulary is broadcast.
    """
    count_udf = sliced_udf(
        with_vocabulary(docs.sparkSession, tokenizer, _build_token_counter), "bigint"
    )
    return docs.withColumn("n_tokens", count_udf(text_or_empty()))


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges in a word. Each step merges the lowest-ranked adjacent pair, the leftmost on a tie."""
    get_rank, size = ranks.get, len(symbols)
    heap = [
        rank * size + pos
        for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # A single sentinel node, at index ``size`` and -1, terminates both ends of the linked list and never merges.
    symbols = [*symbols, None]
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 2))
    num_merges = 0
    while heap:
        rank, pos = divmod(heappop(heap), size)
        second_pos = next_pos[pos]
        if get_rank((symbols[pos], symbols[second_pos])) != rank:
            continue
        merged = symbols[pos] = symbols[pos] + symbols[second_pos]
        symbols[second_pos] = None
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        num_merges += 1
        if (rank := get_rank((symbols[left], merged))) is not None:
            heappush(heap, rank * size + left)
        if (rank := get_rank((merged, symbols[right]))) is not None:
            heappush(heap, rank * size + pos)
    return num_merges


def _build_token_counter(vocabulary: Vocabulary) -> ArrowFunction:
    ranks = {pair: rank for rank, pair in enumerate(vocabulary.merges)}

    def count_word(word: str) -> int:
        return len(word) - count_merges(
            [*word[:-1], word[-1] + vocabulary.word_end], ranks
        )

    def count_chunk(chunk: str) -> int:
        return sum(
            [
                1 if isinstance(word, int) else word_cache[word]
                for word in vocabulary.words(chunk)
            ]
        )

    word_cache = BoundedCache(count_word, WORD_CACHE_ENTRIES)
    chunk_cache = BoundedCache(count_chunk, CHUNK_CACHE_ENTRIES)

    def count_batch(texts: pa.Array) -> pa.Array:
        chunks, offsets = vocabulary.chunks(texts)
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(chunk_cache.__getitem__, unique_chunks), np.int64, len(unique_chunks)
        )
        return pa.array(segment_sums(counts[chunks.indices.to_numpy()], offsets))

    return count_batch
