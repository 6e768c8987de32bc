"""Fit Euclidean k-means on a ``vector`` column.

MLlib's k-means|| selects the initial centres. MLlib does not support warm starts, so Lloyd's iterations are
implemented here as passes that sum each cluster's vectors. This also allows fitting multiple values of k at once and
resuming an interrupted fit.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, desc, size

from tallyfit.functions.columns import array_literal
from tallyfit.models.centres import (
    Clusters,
    KMeansModel,
    count_and_sum,
    compute_cluster_stats,
    update_centres,
    nearest,
)
from tallyfit.models.training import (
    validate_cluster_count,
    estimate_required_partitions,
)
from tallyfit.operators.batches import as_matrix, pack, sum_over_batches
from tallyfit.runtime import DEFAULT_SEED, materialize
from tallyfit.sources.state import StateLog, claim_folder, fingerprint

MAX_ITERATIONS = 30
MIN_IMPROVEMENT = 1e-4
# Initialization reads each coordinate twice in the same task.
BYTES_PER_COORDINATE = 16


def fit_kmeans(
    vectors: DataFrame,
    k: int,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
    min_improvement: float = MIN_IMPROVEMENT,
) -> KMeansModel:
    """Fit ``k`` centres using :func:`fit_each_k`. The model has fewer only if there are fewer distinct vectors."""
    return KMeansModel(
        fit_each_k(vectors, [k], max_iterations, seed, min_improvement)[k].centres
    )


def fit_each_k(
    vectors: DataFrame,
    k_values: Sequence[int],
    max_iterations: int = MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
    min_improvement: float = MIN_IMPROVEMENT,
) -> dict[int, Clusters]:
    """Fit a model for each k, sharing every pass over the materialized vectors across all models.

    Only the largest k is initialized from the data; the others start from pairwise merges of its clusters. Each pass
    then updates the centres of all models whose relative cost reduction exceeds ``min_improvement``.
    """
    validate_cluster_count(min(k_values))
    vectors = vectors.select("vector")
    if n_partitions := estimate_required_partitions(
        vectors, BYTES_PER_COORDINATE * size("vector")
    ):
        vectors = materialize(vectors.repartition(n_partitions))
    fitted: dict[int, Clusters] = {}
    with pack(vectors) as packed_df:
        [initial_clusters] = compute_cluster_stats(
            packed_df, [_initialize_centres(vectors, max(k_values), seed)]
        )
        initial_centres = _merge_pairwise(initial_clusters)
        active = {
            k: initial_centres[min(k, len(initial_clusters.centres))] for k in k_values
        }
        for _ in range(max_iterations + 1):
            fitted.update(
                zip(active, compute_cluster_stats(packed_df, list(active.values())))
            )
            active = {
                k: fitted[k].means
                for k in active
                if fitted[k].saving > min_improvement * fitted[k].costs.sum()
            }
            if not active:
                break
    return fitted


def _initialize_centres(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """Select distinct initial centres with k-means||, adding the farthest vectors if it finds fewer than ``k``."""
    if vectors.isEmpty():
        return np.empty((0, 0))
    features_df = vectors.select(array_to_vector("vector").alias("features"))
    centres = np.unique(
        KMeans(k=max(k, 2), maxIter=0, seed=seed).fit(features_df).clusterCenters(),
        axis=0,
    )
    while len(centres) < k:
        farthest = (
            KMeansModel(centres)
            .assign(vectors)
            .orderBy(desc("sq_distance"), "vector")
            .first()
        )
        if not farthest["sq_distance"] > 0:
            break
        centres = np.vstack([centres, farthest["vector"]])
    return centres


def _merge_pairwise(clusters: Clusters) -> dict[int, np.ndarray]:
    """Return centres for every k up to the cluster count by repeatedly merging the cheapest pair (Ward linkage)."""
    centres = clusters.means
    sizes = np.maximum(clusters.sizes, 1.0)
    centres_by_k = {len(centres): centres}
    while len(centres) > 1:
        left, right = np.triu_indices(len(centres), 1)
        merge_costs = ((centres[left] - centres[right]) ** 2).sum(axis=1) / (
            1 / sizes[left] + 1 / sizes[right]
        )
        pair = [left[merge_costs.argmin()], right[merge_costs.argmin()]]
        centres = np.vstack(
            [
                np.delete(centres, pair, axis=0),
                np.average(centres[pair], 0, sizes[pair]),
            ]
        )
        sizes = np.append(np.delete(sizes, pair), sizes[pair].sum())
        centres_by_k[len(centres)] = centres
    return centres_by_k


def first_distinct_vectors(vectors: DataFrame, order_col: str, k: int) -> KMeansModel:
    """Select the first ``k`` distinct vectors by ``order_col`` as deterministic initial centres.

    Repeatedly taking the first rows not yet selected avoids a shuffle and usually needs only one pass.
    """
    centres: list[list[float]] = []
    while len(centres) < k:
        remaining_df = (
            vectors.filter(~array_contains(array_literal(centres), col("vector")))
            if centres
            else vectors
        )
        candidates = (
            remaining_df.orderBy(order_col).select("vector").take(k - len(centres))
        )
        if not candidates:
            break
        centres += map(list, dict.fromkeys(tuple(row["vector"]) for row in candidates))
    return KMeansModel(np.array(centres) if centres else np.empty((0, 0)))


def refine_centres(
    vectors: DataFrame,
    start: KMeansModel,
    checkpoint_dir: str,
    max_iterations: int = MAX_ITERATIONS,
) -> KMeansModel:
    """Run Lloyd's algorithm until no cluster assignment changes or ``max_iterations`` is reached.

    Every iteration is saved to ``checkpoint_dir``. If checkpoints exist, the fit resumes from the latest and gives the
    same result as an uninterrupted run. A directory created with different vectors or initial centres is rejected.
    """
    vectors = vectors.select("vector")
    claim_folder(
        vectors.sparkSession,
        checkpoint_dir,
        centres=start.centres.tolist(),
        vectors=fingerprint(vectors),
    )
    if not len(start.centres):
        return start
    state_log = StateLog(vectors.sparkSession, checkpoint_dir)
    state = state_log.latest or {
        "iteration": 0,
        "centres": start.centres.tolist(),
        "previous": [],
        "settled": False,
    }
    with pack(vectors) as packed_df:
        while state["iteration"] < max_iterations and not state["settled"]:
            centres, n_reassigned = _iterate(
                packed_df, np.array(state["centres"]), np.array(state["previous"])
            )
            state = {
                "iteration": state["iteration"] + 1,
                "centres": centres.tolist(),
                "previous": state["centres"],
                "settled": n_reassigned == 0,
            }
            state_log.append(state)
    return KMeansModel(np.array(state["centres"]))


def _iterate(
    vectors: DataFrame, centres: np.ndarray, previous: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the updated centres and the number of vectors reassigned since the ``previous`` centres."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        points = as_matrix(batch["vector"])
        cluster_ids = nearest(points, centres)[0]
        is_reassigned = cluster_ids != (
            nearest(points, previous)[0] if len(previous) else -1
        )
        return count_and_sum(cluster_ids, len(centres), is_reassigned, points)

    sums = sum_over_batches(
        vectors, aggregate_batch, (len(centres), 2 + centres.shape[1])
    )
    return update_centres(centres, sums[:, 0], sums[:, 2:]), int(sums[:, 1].sum())
