"""Aggregation of fixed-size arrays, computed per Arrow batch with NumPy and summed with Spark."""

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfit.runtime import cached, count_partitions

_PACKED_BATCH_COL = "_packed_batch"
_MAX_UNSHUFFLED_VALUES = 500_000


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def pack(rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache rows as serialized Arrow batches, so repeated :func:`sum_over_batches` calls avoid per-row conversion."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({_PACKED_BATCH_COL: [sink.getvalue().to_pybytes()]})

    return cached(rows.mapInArrow(serialize, f"{_PACKED_BATCH_COL} binary"))


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialized in batch[_PACKED_BATCH_COL]:
            yield from pa.ipc.open_stream(serialized.as_buffer())


def sum_over_batches(
    rows: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``aggregate_batch(batch)``, an array of the given shape, over all batches of a regular or packed DataFrame.

    Each task accumulates one partial sum. Unless their combined size is known to be small, the partial sums are
    shuffled and aggregated by element index, so the driver collects a single array regardless of the task count.
    """
    is_packed = rows.columns == [_PACKED_BATCH_COL]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in _deserialize_batches(batches) if is_packed else batches:
            if batch.num_rows:
                partial_sum += aggregate_batch(batch)
        indexes = np.flatnonzero(partial_sum)
        yield pa.record_batch({"slot": indexes, "value": partial_sum.ravel()[indexes]})

    sums_df = rows.mapInArrow(sum_partition, "slot bigint, value double")
    if (
        not is_packed
        or count_partitions(rows) * math.prod(shape) > _MAX_UNSHUFFLED_VALUES
    ):
        sums_df = sums_df.groupBy("slot").sum("value")
    indexes, values = (column.to_numpy() for column in sums_df.toArrow().columns)
    return np.bincount(indexes, values, math.prod(shape)).astype(float).reshape(shape)
