"""Arrow UDF helpers that process text columns in slices, keeping task memory independent of the batch size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 * 1024 * 1024

ArrowFunction = Callable[[pa.Array], pa.Array]


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a string or binary array into consecutive slices of at most ``SLICE_BYTES`` plus one value."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return (
        values[start:end]
        for start, end in pairwise([0, *split_points.tolist(), len(values)])
    )


def sliced_udf(func: ArrowFunction, return_type: str) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to one slice at a time. The input must not contain nulls."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch_slice) for batch_slice in iter_slices(values)]
        )

    return arrow_udf(apply, return_type)


def streaming_udf(func: ArrowFunction, return_type: str) -> Callable[[Column], Column]:
    """Like ``sliced_udf``, but for large outputs: each slice's result is emitted before the next is computed."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(batch_slice)
            for values in batches
            for batch_slice in iter_slices(values)
        )

    return arrow_udf(apply, return_type)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment delimited by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], lengths_to_offsets(is_first)[offsets]


def span_coverage_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by a span, given the length of the span starting at each position."""
    positions = np.arange(len(lengths))
    return np.maximum.accumulate(positions + lengths) > positions


def lazy_init_on_worker(
    spark: SparkSession, model: Any, factory: Callable[[Any], ArrowFunction]
) -> ArrowFunction:
    """Broadcast ``model`` and return a function that each Python worker builds with ``factory(model)`` on first use.

    Workers cache broadcast values across tasks. The function is stored in that cached value, so its lookup tables
    and caches are reused by all of the worker's tasks, however small they are.
    """
    broadcast_state = spark.sparkContext.broadcast({"model": model})

    def apply(values: pa.Array) -> pa.Array:
        state = broadcast_state.value
        if "function" not in state:
            state["function"] = factory(state["model"])
        return state["function"](values)

    return apply
