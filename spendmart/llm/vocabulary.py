"""Load a byte-level BPE vocabulary from a ``tokenizer.json`` and pre-tokenize texts into words.

Normalization and splitting are delegated to the components configured in the file, so the Unicode tables match
those the vocabulary was trained with. BPE merging is implemented in ``token_counts`` and ``bpe``.
"""

import json
import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spendmart.llm.batches import ArrowFunction, lazy_init_on_worker, lengths_to_offsets

CHUNK_CACHE_ENTRIES = 1_100_000
WORD_CACHE_ENTRIES = 100_000
MAX_CACHE_KEY_LENGTH = 64

# The leading UTF-8 bytes of all whitespace characters.
_MAY_START_SPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,:;!?"))
# Unicode normalization never composes these letters with each other, so each is encoded the same in any position.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_PROBE_TEXT = (
    "It's  12345 Words,\n\n or   so (é)!\t ok.\nNext?\n\nx \ny.z,a:b;c!d?e... f.1 "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def with_vocabulary(
    spark: SparkSession, path: str, factory: Callable[["Vocabulary"], ArrowFunction]
) -> ArrowFunction:
    """Return a function that each worker builds lazily from a ``tokenizer.json``. Fail fast on an unsupported file."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    Vocabulary(tokenizer_json)
    return lazy_init_on_worker(
        spark, tokenizer_json, lambda json_text: factory(Vocabulary(json_text))
    )


class Vocabulary:
    """A BPE vocabulary: token ``ids``, ``merges`` in rank order, and pre-tokenization rules."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError("Only byte-level BPE vocabularies are supported.")
        unsupported = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
        unsupported += [
            name
            for token in added_tokens
            for name in _UNSUPPORTED_TOKEN_OPTIONS
            if token[name]
        ]
        if unsupported:
            raise ValueError(
                f"The vocabulary uses unsupported options: {', '.join(sorted(set(unsupported)))}."
            )

        self.special = {token["content"]: token["id"] for token in added_tokens}
        self.ids = model["vocab"] | self.special
        self.merges = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in model["merges"]
        ]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.decoder = (config["decoder"] or {}).get("type")

        overrides = {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        preprocessor = Tokenizer.from_str(json.dumps(config | overrides))
        self._normalize = (
            preprocessor.normalizer.normalize_str
            if preprocessor.normalizer is not None
            else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(self.special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        self._spelling, self._openings = self._learn_plain_words()
        self._match_plain = re.compile(
            f"([ \n]?)([a{''.join(map(chr, self._spelling))}]+)"
        ).fullmatch

        if not self._survives_cuts(fine=False):
            raise ValueError("The vocabulary's words must not reach across a space.")
        self._fine = self._survives_cuts(fine=True)

    def chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into the finest-grained ``chunks`` that keep this vocabulary's words intact."""
        return chunks(texts, self.special, self._fine)

    def words(self, text: str) -> list[str | int]:
        """Pre-tokenize text into byte-level words (one character per byte), interleaved with special token ids."""
        if (match := self._match_plain(text)) and match[1] in self._openings:
            leading_words, word_prefix = self._openings[match[1]]
            return [*leading_words, word_prefix + match[2].translate(self._spelling)]
        return list(self._declared_words(text))

    def _declared_words(self, text: str) -> Iterator[str | int]:
        for index, part in enumerate(self._around_special(text)):
            if index % 2:
                yield self.special[part]
            else:
                for word, _ in self._split(self._normalize(part)):
                    yield word

    def _learn_plain_words(self) -> tuple[dict[int, str], dict[str, tuple[list, str]]]:
        """Build fast-path lookup tables for how the tokenizer encodes Latin letters and a leading space or newline.

        Most chunks are a single Latin word, and a lookup is several times faster than normalizing and pre-tokenizing.
        """
        probe_results = {
            ord(letter): list(self._declared_words(f"a{letter}a"))
            for letter in _LATIN_LETTERS
        }
        char_map = {
            letter: words[0][1:-1]
            for letter, words in probe_results.items()
            if len(words) == 1
        }
        letters = "".join(map(chr, char_map))
        prefix_map = {}
        for prefix in ("", " ", "\n"):
            *leading_words, last_word = self._declared_words(f"{prefix}a")
            if all(
                list(self._declared_words(prefix + word))
                == [*leading_words, last_word[:-1] + word.translate(char_map)]
                for word in (letters, *letters)
            ):
                prefix_map[prefix] = leading_words, last_word[:-1]
        return char_map, prefix_map

    def _survives_cuts(self, fine: bool) -> bool:
        probe = _PROBE_TEXT + "".join(self.special)
        probe_chunks, _ = chunks(pa.array([probe]), self.special, fine)
        return [
            word for chunk in probe_chunks.to_pylist() for word in self.words(chunk)
        ] == self.words(probe)


def chunks(
    texts: pa.Array, special_tokens: Iterable[str] = (), fine: bool = False
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded chunks and return them with the offset of each text's first chunk.

    Texts are split before each space that is not followed by whitespace or a special token. No word spans such a
    boundary, so chunks can be tokenized independently, and most of them are duplicates. ``fine`` also splits before
    newlines under the same rule, and between a letter and punctuation, which yields even more duplicates.
    """
    texts = pa.concat_arrays([texts])
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    buffer = texts.buffers()[2] or pa.py_buffer(b"")
    data = np.frombuffer(buffer, np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    may_start_special = np.isin(
        np.arange(256), [token.encode()[0] for token in special_tokens]
    )
    word_follows = ~(_MAY_START_SPACE | may_start_special)[data[1:]]
    is_boundary[:-2] = (data[:-1] == ord(" ")) & word_follows
    if fine:
        is_boundary[:-2] |= (data[:-1] == ord("\n")) & word_follows
        is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
    # The lookahead from a text's last byte reads into the next text, so it must not trigger a split.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunk_array = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), buffer
    )
    return chunk_array.dictionary_encode(), np.searchsorted(chunk_offsets, text_offsets)


class BoundedCache(dict):
    """Memoize ``func`` for up to ``max_entries`` keys. Long keys are not cached.

    When full, the cache evicts the newest half of its entries, since common words tend to be seen first.
    """

    def __init__(self, func: Callable[[str], object], max_entries: int):
        super().__init__()
        self._function, self._entries = func, max_entries

    def __missing__(self, key: str):
        result = self._function(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._entries:
                for _ in range((self._entries + 1) // 2):
                    self.popitem()
            self[key] = result
        return result
