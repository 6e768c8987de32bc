"""Expressions over dense vectors (``array<double>``) and sparse vectors (arrays of indices and values)."""

import math

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    arrow_udf,
    coalesce,
    lit,
    size,
)

from tallyfit.functions.columns import ColumnOrName, as_column

_SPARSE_VECTOR_TAG = 0


def all_finite(values: ColumnOrName) -> Column:
    """Return true if the array is non-null and contains no null, NaN or infinity. The result is never null."""
    # array_contains returns null for an array with a null element, and NaN sorts above infinity.
    is_bounded = ~array_contains(values, -math.inf) & (array_max(values) < math.inf)
    return coalesce((size(values) == 0) | is_bounded, lit(False))


def is_dense_vector(values: ColumnOrName, width: int) -> Column:
    """Return true for an array of exactly ``width`` finite numbers."""
    return (size(values) == width) & all_finite(values)


def sparse_vector(
    indices: ColumnOrName, values: ColumnOrName, known_indices: ArrayLike
) -> Column:
    """Build an MLlib sparse vector with one dimension per index in the ascending ``known_indices``; drop the rest."""
    known_indices = np.asarray(known_indices, np.int32)

    def build_vectors(index_lists: pa.Array, value_lists: pa.Array) -> pa.Array:
        flat_indices = index_lists.flatten().to_numpy()
        positions = np.searchsorted(known_indices, flat_indices).astype(np.int32)
        is_known = known_indices.take(positions, mode="clip") == flat_indices
        row_ends = np.cumsum(index_lists.value_lengths().fill_null(0).to_numpy())
        offsets = pa.array(
            np.append(0, np.cumsum(is_known))[np.append(0, row_ends)], pa.int32()
        )
        fields = {
            "type": np.full(len(row_ends), _SPARSE_VECTOR_TAG, np.int8),
            "size": np.full(len(row_ends), len(known_indices), np.int32),
            "indices": pa.ListArray.from_arrays(offsets, positions[is_known]),
            "values": pa.ListArray.from_arrays(
                offsets, value_lists.flatten().filter(is_known)
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return arrow_udf(build_vectors, VectorUDT())(indices, values)


def categorical(column: ColumnOrName, name: str, n_categories: int) -> Column:
    """Alias an index column as ``name`` with nominal metadata, so MLlib treats its values as unordered categories."""
    metadata = {"ml_attr": {"type": "nominal", "name": name, "num_vals": n_categories}}
    return as_column(column).cast("double").alias(name, metadata=metadata)
