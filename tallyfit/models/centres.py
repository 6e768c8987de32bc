"""Cluster assignment and statistics for a ``vector`` column. Distance ties are broken by the lowest cluster id."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)

from tallyfit.functions.columns import array_literal
from tallyfit.operators.batches import as_matrix, sum_over_batches
from tallyfit.operators.ordering import with_row_numbers
from tallyfit.runtime import get_broadcast_threshold, materialize
from tallyfit.sources import files

_ROUNDING_TOLERANCE = 1e-10
_MAX_DISTANCES_IN_MEMORY = 4_000_000


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest cluster id and squared distance, using bounded memory for any number of centres."""
    n_slices = math.ceil(len(points) * len(centres) / _MAX_DISTANCES_IN_MEMORY)
    cluster_ids, distances = zip(
        *(
            _nearest_in_slice(chunk, centres)
            for chunk in np.array_split(points, n_slices)
        )
    )
    return np.concatenate(cluster_ids), np.concatenate(distances)


def _nearest_in_slice(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # Prune centres that are clearly farther away with a matrix product. Compute the remaining distances by direct
    # subtraction, so that ties stay exact and identical points get identical distances.
    sq_norms = np.einsum("ij,ij->i", centres, centres)
    approx_scores = sq_norms[:, None] - 2 * (centres @ points.T)
    tolerance = _ROUNDING_TOLERANCE * (
        sq_norms.max() + np.einsum("ij,ij->i", points, points)
    )
    is_candidate = ~(approx_scores > approx_scores.min(axis=0) + tolerance)
    distances = np.full(approx_scores.shape, np.inf)
    for cluster_id in np.flatnonzero(is_candidate.any(axis=1)):
        diffs = points[is_candidate[cluster_id]] - centres[cluster_id]
        distances[cluster_id, is_candidate[cluster_id]] = np.einsum(
            "ij,ij->i", diffs, diffs
        )
    return distances.argmin(axis=0), distances.min(axis=0)


def count_and_sum(
    cluster_ids: np.ndarray, k: int, values: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return one row per cluster with its point count, sum of ``values`` and coordinate sums."""
    width = points.shape[1]
    flat_indices = (cluster_ids[:, None] * width + np.arange(width)).ravel()
    vector_sums = np.bincount(flat_indices, points.ravel(), k * width).reshape(k, width)
    return np.column_stack(
        [
            np.bincount(cluster_ids, minlength=k),
            np.bincount(cluster_ids, values, k),
            vector_sums,
        ]
    )


def update_centres(
    centres: np.ndarray, sizes: np.ndarray, vector_sums: np.ndarray
) -> np.ndarray:
    """Return the mean vector of each cluster. Empty clusters keep their current centre."""
    return np.divide(
        vector_sums, sizes[:, None], out=centres.astype(float), where=sizes[:, None] > 0
    )


@dataclass(frozen=True, eq=False)
class KMeansModel:
    """A k-means model with one centre per row, indexed by cluster id."""

    centres: np.ndarray

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest centre and the ``sq_distance`` to it."""
        centres = self.centres

        @arrow_udf("cluster_id int, sq_distance double")
        def find_nearest_centre(points: pa.Array) -> pa.Array:
            cluster_ids, distances = nearest(as_matrix(points), centres)
            return pa.StructArray.from_arrays(
                [cluster_ids.astype("int32"), distances], ["cluster_id", "sq_distance"]
            )

        return vectors.withColumn("nearest", find_nearest_centre("vector")).select(
            *vectors.columns, "nearest.*"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        files.write_json(spark, f"{path}/centres.json", self.centres.tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(np.array(files.read_json(spark, f"{path}/centres.json")))


@dataclass(frozen=True, eq=False)
class Clusters:
    """Per-cluster statistics: centre, vector count, sum of squared distances and vector sum."""

    centres: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    totals: np.ndarray

    @property
    def means(self) -> np.ndarray:
        """The cluster means, which become the centres in the next iteration."""
        return update_centres(self.centres, self.sizes, self.totals)

    @property
    def saving(self) -> float:
        """A lower bound on the total cost reduction from moving the centres to the means."""
        return self.sizes @ ((self.means - self.centres) ** 2).sum(axis=1)


def compute_cluster_stats(
    vectors: DataFrame, centre_sets: Sequence[np.ndarray]
) -> list[Clusters]:
    """Compute cluster statistics for each set of centres in a single pass over packed or unpacked vectors."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        points = as_matrix(batch["vector"])
        partial_stats = []
        for centres in centre_sets:
            cluster_ids, distances = nearest(points, centres)
            partial_stats.append(
                count_and_sum(cluster_ids, len(centres), distances, points)
            )
        return np.vstack(partial_stats)

    end_offsets = np.cumsum([len(centres) for centres in centre_sets])
    sums = sum_over_batches(
        vectors, aggregate_batch, (end_offsets[-1], 2 + centre_sets[0].shape[1])
    )
    return [
        Clusters(centres, stats[:, 0].astype(int), stats[:, 1], stats[:, 2:])
        for centres, stats in zip(centre_sets, np.split(sums, end_offsets[:-1]))
    ]


def mean_silhouettes(
    vectors: DataFrame, models: Sequence[Clusters]
) -> list[float | None]:
    """Compute each model's mean silhouette score in a single pass, using squared Euclidean distance.

    The score is None for models with fewer than two non-empty clusters. The mean squared distance to a cluster's
    vectors equals the squared distance to their mean plus their variance, so no pairwise comparisons are needed.
    """

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        return np.array(
            [
                _silhouettes(as_matrix(batch["vector"]), clusters).sum()
                for clusters in models
            ]
        )

    score_sums = sum_over_batches(
        vectors.select("vector"), aggregate_batch, (len(models),)
    )
    return [
        (
            float(score_sum / clusters.sizes.sum())
            if np.count_nonzero(clusters.sizes) > 1
            else None
        )
        for score_sum, clusters in zip(score_sums, models)
    ]


def _silhouettes(points: np.ndarray, stats: Clusters) -> np.ndarray:
    cluster_ids = nearest(points, stats.centres)[0]
    means = stats.means
    intra_dist = np.zeros(len(points))
    inter_dist = np.full(len(points), np.finfo(float).max)
    for cluster_id in np.flatnonzero(stats.sizes):
        size = stats.sizes[cluster_id]
        is_member = cluster_ids == cluster_id
        variance = max(
            stats.costs[cluster_id] / size
            - ((means[cluster_id] - stats.centres[cluster_id]) ** 2).sum(),
            0,
        )
        distances = ((points - means[cluster_id]) ** 2).sum(axis=1) + variance
        intra_dist[is_member] = distances[is_member] * size / max(size - 1, 1)
        np.minimum(inter_dist, distances, out=inter_dist, where=~is_member)
    denominator = np.maximum(intra_dist, inter_dist)
    is_defined = (stats.sizes[cluster_ids] > 1) & (denominator > 0)
    return np.divide(
        inter_dist - intra_dist,
        denominator,
        out=np.zeros(len(points)),
        where=is_defined,
    )


def assign_nearest_centres(
    vectors: DataFrame, centres_df: DataFrame, id_col: str, width: int
) -> DataFrame:
    """Return the integer id of each vector's nearest centre and the ``sq_distance`` to it.

    ``centres_df`` must be materialized. Centres are sent to the executors in batches that fit the broadcast threshold.
    With multiple batches, the vectors are given row ids and materialized once, and only the best match so far for
    each row id is carried between batches.
    """
    id_type = centres_df.schema[id_col].dataType.simpleString()
    batch_size = max(
        1,
        get_broadcast_threshold(vectors.sparkSession)
        // (np.dtype(float).itemsize * width),
    )

    def with_nearest_centre(df: DataFrame, batch_df: DataFrame) -> DataFrame:
        ids, coordinates = (
            batch_df.select(id_col, "vector").toArrow().sort_by(id_col).columns
        )
        if not len(ids):
            return df.withColumn(
                "best", lit(None).cast(f"struct<sq_distance: double, id: {id_type}>")
            )
        assigned_df = KMeansModel(as_matrix(coordinates.combine_chunks())).assign(df)
        nearest_id = array_literal(ids.to_numpy(), id_type)[col("cluster_id")]
        return assigned_df.withColumn(
            "best", struct("sq_distance", nearest_id.alias("id"))
        )

    n_centres = centres_df.count()
    if n_centres <= batch_size:
        best_df = with_nearest_centre(vectors.select("vector"), centres_df)
    else:
        indexed_df = materialize(
            vectors.select(monotonically_increasing_id().alias("row"), "vector")
        )
        numbered_centres_df = with_row_numbers(centres_df, [id_col])
        best_df = None
        for start in range(1, n_centres + 1, batch_size):
            batch_df = numbered_centres_df.filter(
                col("pos").between(start, start + batch_size - 1)
            )
            matches_df = with_nearest_centre(indexed_df, batch_df).select("row", "best")
            merged_df = (
                matches_df
                if best_df is None
                else matches_df.union(best_df)
                .groupBy("row")
                .agg(F.min("best").alias("best"))
            )
            best_df = materialize(merged_df)
    return best_df.select(col("best.id").alias(id_col), "best.sq_distance")
