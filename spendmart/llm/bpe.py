"""BPE encoding with a bounded-lookahead streaming transducer, and decoding with a byte-to-text state machine.

Berglund and van der Merwe ("Formalizing BPE Tokenization", 2023) show that a merge list has a finite lookahead
beyond which further input cannot change a token.
"""

import codecs
import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from spendmart.llm.batches import ArrowFunction, records, streaming_udf
from spendmart.llm.corpus import text_or_empty, with_struct_fields
from spendmart.llm.vocabulary import (
    CHUNK_CACHE_ENTRIES,
    WORD_CACHE_ENTRIES,
    BoundedCache,
    Vocabulary,
    with_vocabulary,
)

ID_TYPE = np.dtype("<u4")
DECODE_BATCH_SIZE = 4096

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {
    0x100 + index: byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


def encode(docs: DataFrame, tokenizer: str, *, round_trip: bool = False) -> DataFrame:
    """Tokenize the full ``text`` with the ``tokenizer.json`` at ``tokenizer``, adding ``token_ids`` and ``n_tokens``.

    The ids are packed into one binary value as little-endian uint32, ready for a training shard. No BOS or EOS
    token is added, and special token strings in the text are encoded as their tokens. ``round_trip`` also adds
    ``decoded_text`` as ``decode`` would, within the same task. Null or empty text produces no ids. Duplicate rows
    are encoded independently, and other columns pass through unless they share a name with an output column.
    There is no shuffle, and only the vocabulary is broadcast.
    """
    schema = "token_ids binary, n_tokens bigint" + (
        ", decoded_text string" if round_trip else ""
    )
    encoder = with_vocabulary(
        docs.sparkSession,
        tokenizer,
        lambda vocabulary: _build_encoder(vocabulary, round_trip),
    )
    return with_struct_fields(docs, streaming_udf(encoder, schema)(text_or_empty()))


def decode(docs: DataFrame, tokenizer: str, *, readable: bool = False) -> DataFrame:
    """Add or replace ``decoded_text`` by decoding ``token_ids`` with ``Decoder``. Null ids give an empty string."""
    decoder = with_vocabulary(
        docs.sparkSession,
        tokenizer,
        lambda vocabulary: Decoder(vocabulary, readable).texts,
    )
    return docs.withColumn(
        "decoded_text",
        streaming_udf(decoder, "string")(coalesce("token_ids", lit(b""))),
    )


def compute_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return the number of symbols that must follow a token before further input can no longer change it.

    Unread input makes the end of a buffer unstable. Merging ``left`` and ``right`` propagates that instability from
    ``right`` to ``left``, and only a higher-rank merge can propagate it further. A single pass in rank order
    therefore finds, for each token, how far from the end it can start and still be the first unstable token.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    lookaheads: dict[str, int] = {}
    for rank, (left, right) in enumerate(merges):
        if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) > rank:
            raise ValueError(
                f"The merge of {left!r} and {right!r} comes before one that makes its parts."
            )
        lookaheads[left] = max(
            lookaheads.get(left, 0), len(left) + lookaheads.get(right, 0)
        )
        lookaheads[left + right] = max(
            lookaheads.get(left + right, 0), lookaheads[left]
        )
    return max(lookaheads.values(), default=0)


class Transducer:
    """Streaming tokenizer that applies BPE merges to a word of any length using a fixed-size buffer."""

    def __init__(self, merges: Sequence[tuple[str, str]], word_end: str = ""):
        self.lookahead = compute_lookahead(merges)
        # Extra room for the longest token guarantees that a full buffer emits at least one token.
        self._capacity = 2 * self.lookahead + max(
            (len(left + right) for left, right in merges), default=1
        )
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._no_merge = len(merges)
        self._word_end = word_end

    def tokens(self, symbols: Iterable[str]) -> Iterator[str]:
        """Yield the word's tokens, emitting the stable ones whenever the buffer fills."""
        buffer: list[str] = []
        for symbol in symbols:
            if len(buffer) == self._capacity:
                for token in self._merged(buffer.copy()):
                    if len(buffer) - len(token) < self.lookahead:
                        break
                    del buffer[: len(token)]
                    yield token
            buffer.append(symbol)
        if buffer:
            buffer[-1] += self._word_end
            yield from self._merged(buffer)

    def _merged(self, tokens: list[str]) -> list[str]:
        get_rank = self._ranks.get
        no_merge = self._no_merge
        ranks = [get_rank(pair, no_merge) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) < no_merge:
            index = ranks.index(min_rank)
            merged = tokens[index] = tokens[index] + tokens.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], merged), no_merge)
            if index < len(ranks):
                ranks[index] = get_rank((merged, tokens[index + 1]), no_merge)
        return tokens


class Decoder:
    """Incremental decoder from token ids to text. Buffers the bytes of an incomplete character between calls.

    Behavior follows the vocabulary file: with a byte-level decoder, tokens are converted to their bytes; with no
    decoder, token strings are joined with spaces. ``readable`` forces byte-level decoding and replaces end-of-word
    suffixes with spaces. Special tokens are kept, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        if vocabulary.decoder not in (None, "ByteLevel") and not readable:
            raise ValueError(f"The decoder {vocabulary.decoder} is not supported.")
        is_byte_level = readable or vocabulary.decoder is not None
        self._separator = b"" if is_byte_level else b" "
        bytes_by_id = [b""] * (max(vocabulary.ids.values()) + 2)
        for token, token_id in vocabulary.ids.items():
            if not is_byte_level or token in vocabulary.special:
                bytes_by_id[token_id] = self._separator + token.encode()
            else:
                stem = token.removesuffix(vocabulary.word_end) if readable else token
                bytes_by_id[token_id] = stem.translate(_CODE_POINT_TO_BYTE).encode(
                    "latin-1"
                ) + (b"" if stem == token else b" ")
        self._spellings = np.array(bytes_by_id, object)
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._at_start = True

    def feed(self, ids: np.ndarray) -> str:
        """Decode ``ids`` and return the characters they complete."""
        data = b"".join(self._spellings.take(ids, mode="clip").tolist())
        if data and self._at_start:
            data, self._at_start = data.removeprefix(self._separator), False
        return self._characters.decode(data)

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        self._at_start = True
        return self._characters.decode(b"", final=True)

    def texts(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each binary value of packed ids into its full text."""
        return pa.array(
            [self._text(np.frombuffer(ids, ID_TYPE)) for ids in packed_ids.to_pylist()],
            pa.string(),
        )

    def _text(self, ids: np.ndarray) -> str:
        parts = [
            self.feed(ids[start : start + DECODE_BATCH_SIZE])
            for start in range(0, len(ids), DECODE_BATCH_SIZE)
        ]
        return "".join([*parts, self.finish()])


def _build_encoder(vocabulary: Vocabulary, round_trip: bool) -> ArrowFunction:
    transducer = Transducer(vocabulary.merges, vocabulary.word_end)
    decoder = Decoder(vocabulary) if round_trip else None
    pack = struct.Struct("<I").pack
    packed_id_by_token = {
        token: pack(token_id) for token, token_id in vocabulary.ids.items()
    }

    def encode_word(word: str) -> bytes:
        return b"".join(map(packed_id_by_token.__getitem__, transducer.tokens(word)))

    def encode_chunk(chunk: str) -> bytes:
        return b"".join(
            [
                pack(word) if isinstance(word, int) else word_cache[word]
                for word in vocabulary.words(chunk)
            ]
        )

    word_cache = BoundedCache(encode_word, WORD_CACHE_ENTRIES)
    chunk_cache = BoundedCache(encode_chunk, CHUNK_CACHE_ENTRIES)

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        chunks, offsets = vocabulary.chunks(texts)
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        encoded_chunks = pa.array(
            list(map(chunk_cache.__getitem__, distinct_chunks)), pa.binary()
        ).take(chunks.indices)
        ids = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, encoded_chunks), b""
        )
        token_counts = (
            pc.binary_length(ids).to_numpy().astype(np.int64) // ID_TYPE.itemsize
        )
        extra_fields = {"decoded_text": decoder.texts(ids)} if decoder else {}
        return records(token_ids=ids, n_tokens=token_counts, **extra_fields)

    return encode_batch
