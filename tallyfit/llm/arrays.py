"""Helpers for processing Arrow string and list batches as flat NumPy arrays, in chunks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tallyfit.functions.columns import ColumnOrName, as_column

CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 512


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indexes(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of all runs."""
    offsets = offsets_of(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split items into consecutive slices totaling at most ``max_weight``. An oversized item gets its own slice."""
    offsets = offsets_of(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield texts in order, in chunks of about ``chunk_bytes``. Texts are never split; nulls become empty strings."""
    texts = texts.fill_null("") if texts.null_count else texts
    for chunk in slice_by_weight(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, chunk_bytes
    ):
        yield texts[chunk]


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one run of ``items``."""
    byte_offsets = (offsets * items.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def int_lists(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one int32 list per run of ``items``."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(items, pa.int32())
    )


def map_texts(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the :func:`text_chunks` of ``text`` in an Arrow UDF. It must return one value per text.

    Invalid UTF-8 sequences are replaced with U+FFFD first.
    """

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, text_chunks(texts))
        # The Python worker outlives the task and would otherwise hold this memory during JVM-only stages.
        pa.default_memory_pool().release_unused()

    return arrow_udf(map_chunks, return_type)(make_valid_utf8(as_column(text)))
