"""Vectorized word tokenization and n-gram hashing over flat arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spendmart.llm.batches import lengths_to_offsets, segment_sums

# Odd multipliers with well-mixed bits, from the SplitMix64 generator.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values so that all output bits are equally well mixed."""
    mixed = (hashes ^ (hashes >> 30)) * HASH_MULTIPLIERS[1]
    mixed = (mixed ^ (mixed >> 27)) * HASH_MULTIPLIERS[2]
    return mixed ^ (mixed >> 31)


class TokenizedTexts:
    """An array of non-null texts, split on ASCII whitespace and flattened into one sequence of words.

    ``codes`` holds each word's index in ``vocabulary``, ``counts`` each text's word count, and
    ``offsets`` the index of each text's first word.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.values), 0)
        encoded = tokens.values.filter(is_word).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.counts = segment_sums(
            is_word.to_numpy(zero_copy_only=False), tokens.offsets.to_numpy()
        )
        self.offsets = lengths_to_offsets(self.counts)

    def per_word(self, text_values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once for each of its words."""
        return np.repeat(text_values, self.counts)

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the per-word values within each text."""
        return segment_sums(word_values, self.offsets)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position in its text."""
        return np.arange(len(self.codes)) - self.per_word(self.offsets[:-1])

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.per_word(self.offsets[1:]) - np.arange(len(self.codes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def grams(
        self, word_hashes: np.ndarray, ngram_size: int, family: int = 0
    ) -> np.ndarray:
        """Hash the n-gram of ``ngram_size`` words starting at each word, truncated at the end of its text.

        ``word_hashes`` holds the unigram hashes. ``family`` (0, 1 or 2) selects an independent hash function.
        """
        padded_indices = np.arange(len(word_hashes)) + self.per_word(
            np.arange(len(self.counts)) * ngram_size
        )
        padded_length = len(word_hashes) + len(self.counts) * ngram_size
        padded_hashes = np.zeros(padded_length + ngram_size, np.uint64)
        padded_hashes[padded_indices] = word_hashes
        ngram_hashes = np.zeros(padded_length, np.uint64)
        for shift in range(ngram_size):
            ngram_hashes *= HASH_MULTIPLIERS[family]
            ngram_hashes += padded_hashes[shift : shift + padded_length]
        return mix_hashes(ngram_hashes[padded_indices])

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join each text's words selected by ``mask`` with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(self.per_text(mask)),
            self.vocabulary.take(self.codes[mask]),
        )
        return pc.binary_join(word_lists, pa.scalar(" ", self.vocabulary.type))
