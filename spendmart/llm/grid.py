"""Corpus-wide n-gram aggregation by message passing between document buckets and n-gram blocks.

The corpus is treated as a sparse document-by-n-gram matrix, partitioned along both axes into parts of bounded
size. Each *bucket* of rows sends its distinct keys to each *block* of columns, packed into one Spark row. The block
aggregates the requests from all buckets and responds to those that need the result. Keys are pre-aggregated before
the shuffle, so even an n-gram found in a third of the corpus costs one entry per bucket, and entries carry no
document reference.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, zeroifnull
from pyspark.sql.types import StructType

from spendmart.llm.batches import run_start_mask
from spendmart.llm.corpus import text_or_empty
from spendmart.operators.rows import row_salt
from spendmart.operators.sizing import get_shuffle_partitions

BUCKET_BYTES = 4 * 1024 * 1024
# Per-row overhead on top of the text, so that a corpus of empty texts is still split into buckets.
ROW_BYTES = 64

_MESSAGE_SCHEMA = "receiver int, sender int, keys binary, values binary"

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MessageCodec:
    """Wire format for ``(address, key, value)`` entries, with one row per sender and receiver pair."""

    key_type: str
    value_type: str

    def pack(
        self, sender: int, receivers: np.ndarray, keys: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        """Serialize the entries into one message per receiver, preserving their order."""
        order = np.argsort(
            receivers.astype(np.min_scalar_type(receivers.max(initial=0))),
            kind="stable",
        )
        starts = np.flatnonzero(run_start_mask(receivers[order]))

        def pack_column(column: np.ndarray, dtype: str) -> pa.Array:
            data = column[order].astype(dtype)
            offsets = (np.append(starts, len(data)) * data.itemsize).astype(np.int32)
            return pa.Array.from_buffers(
                pa.binary(),
                len(starts),
                [None, pa.py_buffer(offsets), pa.py_buffer(data)],
            )

        return pa.table(
            {
                "receiver": receivers[order[starts]].astype(np.int32),
                "sender": np.full(len(starts), sender, np.int32),
                "keys": pack_column(keys, self.key_type),
                "values": pack_column(values, self.value_type),
            }
        )

    def unpack(self, messages: pa.Table) -> Entries:
        """Deserialize messages into arrays of senders, keys and values, with one element per entry."""
        keys = np.frombuffer(b"".join(messages["keys"].to_pylist()), self.key_type)
        values = np.frombuffer(
            b"".join(messages["values"].to_pylist()), self.value_type
        )
        counts = pc.binary_length(messages["keys"]).to_numpy() // keys.itemsize
        return np.repeat(messages["sender"].to_numpy(), counts), keys, values


COUNTS_CODEC = MessageCodec("<u4", "<u4")


@dataclass(frozen=True)
class Grid:
    """Documents partitioned into ``size`` buckets, which exchange messages with the same number of blocks.

    The texts are shuffled only once per query, regardless of how many steps read them.
    """

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, docs: DataFrame, *extra_cols: Column) -> "Grid":
        """Distribute ``doc_id``, ``text`` and ``extra_cols`` evenly across buckets, duplicate rows included.

        The number of buckets scales with the size of the corpus.
        """
        total_bytes = docs.agg(
            zeroifnull(F.sum(zeroifnull(octet_length("text")) + ROW_BYTES))
        ).first()[0]
        size = max(total_bytes // BUCKET_BYTES + 1, get_shuffle_partitions(docs))
        bucket = pmod(row_salt(docs, "doc_id", "text"), size).cast("int")
        return cls(
            docs.select(
                bucket.alias("bucket"),
                "doc_id",
                text_or_empty().alias("text"),
                *extra_cols
            ),
            size,
        )

    def visit(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each bucket with the ``responses`` addressed to it and apply ``func(documents, messages)``."""
        return (
            self.rows.groupBy("bucket")
            .cogroup(responses.groupBy("receiver"))
            .applyInArrow(func, schema)
        )

    def ask(
        self,
        previous_responses: DataFrame,
        request_fn: Callable[[pa.Table, pa.Table], Entries],
        response_fn: Callable[..., Entries],
        codec: MessageCodec,
    ) -> DataFrame:
        """Send each bucket's ``request_fn`` entries to their blocks and return the blocks' ``response_fn`` entries."""

        def build_requests(documents: pa.Table, messages: pa.Table) -> pa.Table:
            return codec.pack(
                documents["bucket"][0].as_py(), *request_fn(documents, messages)
            )

        return _process_requests(
            self.visit(previous_responses, build_requests, _MESSAGE_SCHEMA),
            response_fn,
            codec,
        )

    def shared(self, hash_fn: Callable[[pa.Array], np.ndarray]) -> DataFrame:
        """Return messages with the corpus-wide count of each bucket's hashes that occur more than once.

        ``hash_fn`` maps a bucket's texts to 64-bit hashes, repeated once per occurrence to be counted. Only 32 bits
        are shuffled, since the block id stands in for the rest. Collisions inflate about one count in ten thousand,
        but counts are never too low. Use ``holders`` to look them up.
        """
        size = self.size

        def build_requests(documents: pa.Table) -> pa.Table:
            cells, counts = np.unique(
                _hash_to_cells(hash_fn(get_texts(documents)), size), return_counts=True
            )
            return COUNTS_CODEC.pack(
                documents["bucket"][0].as_py(), cells >> 32, cells, counts
            )

        return _process_requests(
            self.rows.groupBy("bucket").applyInArrow(build_requests, _MESSAGE_SCHEMA),
            _sum_shared_key_counts,
            COUNTS_CODEC,
        )


def get_texts(documents: pa.Table) -> pa.Array:
    """Return a bucket's texts as one contiguous array."""
    return documents["text"].combine_chunks()


def holders(hashes: np.ndarray, messages: pa.Table, grid_size: int) -> np.ndarray:
    """Look up the corpus-wide count of each hash in the messages from ``Grid.shared``, defaulting to 1."""
    blocks, keys, counts = COUNTS_CODEC.unpack(messages)
    return lookup_values(
        _hash_to_cells(hashes, grid_size),
        blocks.astype(np.uint64) << 32 | keys,
        counts,
        1,
    )


def lookup_values(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray, default: int
) -> np.ndarray:
    """Return the value for each query key, or ``default`` if it is not in ``keys``."""
    indices = pc.index_in(pa.array(query_keys), value_set=pa.array(keys)).fill_null(
        len(keys)
    )
    return np.append(values, values.dtype.type(default))[indices.to_numpy()]


def _hash_to_cells(hashes: np.ndarray, grid_size: int) -> np.ndarray:
    """Map hashes to cell ids: the block in the high 32 bits and the key within that block in the low 32 bits."""
    return (hashes >> 32) * grid_size >> 32 << 32 | hashes & 0xFFFFFFFF


def _sum_shared_key_counts(
    senders: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> Entries:
    _, group_ids = np.unique(keys, return_inverse=True)
    totals = np.minimum(np.bincount(group_ids, counts), np.iinfo(counts.dtype).max)[
        group_ids
    ]
    is_shared = totals > 1
    return senders[is_shared], keys[is_shared], totals[is_shared]


def _process_requests(
    requests: DataFrame, response_fn: Callable[..., Entries], codec: MessageCodec
) -> DataFrame:
    def build_responses(messages: pa.Table) -> pa.Table:
        return codec.pack(
            messages["receiver"][0].as_py(), *response_fn(*codec.unpack(messages))
        )

    return requests.groupBy("receiver").applyInArrow(build_responses, _MESSAGE_SCHEMA)
