"""Single-pass counts, means and covariances. Values are centred to avoid precision loss from large offsets."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, posexplode

from tallyfit.functions.numbers import is_finite
from tallyfit.operators.batches import as_matrix, sum_over_batches


@dataclass(frozen=True, eq=False)
class Moments:
    """Count, mean and population covariance of a non-empty set of vectors."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True, eq=False)
class ColumnMoments(Moments):
    """Moments of named columns, with the minimum and maximum of each."""

    columns: Sequence[str]
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def pooled(cls, groups: Sequence[Self]) -> Self:
        """Combine the moments of disjoint groups of rows into the moments of their union."""
        counts = [group.n for group in groups]
        mean = np.average([group.mean for group in groups], axis=0, weights=counts)
        second_moments = [
            group.covariance + np.outer(group.mean - mean, group.mean - mean)
            for group in groups
        ]
        return cls(
            n=sum(counts),
            mean=mean,
            covariance=np.average(second_moments, axis=0, weights=counts),
            columns=groups[0].columns,
            low=np.min([group.low for group in groups], axis=0),
            high=np.max([group.high for group in groups], axis=0),
        )


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group_key: Column
) -> dict[int, ColumnMoments]:
    """Compute per-group moments over the rows in which all ``columns`` are finite.

    Intended for low-cardinality groupings such as folds or batches.
    """
    upper_indices = np.triu_indices(len(columns))
    stats_df = (
        df.filter(is_finite(*columns))
        .groupBy(group_key)
        .agg(
            count("*"),
            array(*(avg(name) for name in columns)),
            array(*(covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices))),
            array(*(F.min(name) for name in columns)),
            array(*(F.max(name) for name in columns)),
        )
    )
    moments = {}
    for group_id, n, mean, upper_covariances, mins, maxs in sorted(stats_df.collect()):
        covariance = np.empty((len(columns), len(columns)))
        covariance[upper_indices] = covariance.T[upper_indices] = upper_covariances
        moments[group_id] = ColumnMoments(
            n, np.array(mean), covariance, columns, np.array(mins), np.array(maxs)
        )
    return moments


def compute_column_moments(
    df: DataFrame, columns: Sequence[str]
) -> ColumnMoments | None:
    """Return the moments of the rows in which all ``columns`` are finite, or None if there are no such rows."""
    return compute_moments_by_group(df, columns, lit(0).alias("all")).get(0)


def compute_vector_moments(df: DataFrame) -> Moments | None:
    """Return the moments of the ``vector`` column, or None if ``df`` is empty.

    The first vector is subtracted from every vector to keep the products small for numerical stability.
    """
    first_row = df.select("vector").first()
    if first_row is None:
        return None
    shift = np.array(first_row["vector"])

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [np.ones(batch.num_rows), as_matrix(batch["vector"]) - shift]
        )
        return augmented.T @ augmented

    gram_matrix = sum_over_batches(
        df.select("vector"), compute_gram_matrix, (len(shift) + 1, len(shift) + 1)
    )
    n = gram_matrix[0, 0]
    shifted_mean = gram_matrix[0, 1:] / n
    return Moments(
        int(n),
        shift + shifted_mean,
        gram_matrix[1:, 1:] / n - np.outer(shifted_mean, shifted_mean),
    )


def explode_vector(
    df: DataFrame, keep_cols: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Explode ``vector`` into one row per element, with ``keep_cols``, a 1-based ``dim`` and ``value_col``."""
    exploded_df = df.select(*keep_cols, posexplode("vector").alias("dim", value_col))
    return exploded_df.withColumn("dim", col("dim") + 1)


def describe_vectors(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the count, mean, min and max of ``vector`` per group and dimension, for any number of groups."""
    return (
        explode_vector(df, group_cols)
        .groupBy(*group_cols, "dim")
        .agg(
            count("*").alias("n_vectors"),
            avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
