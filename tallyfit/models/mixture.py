"""Full-covariance Gaussian mixture models on a ``vector`` column, fitted with one Spark pass per iteration.

Membership probabilities are computed from log densities. MLlib's estimator adds a constant to every density
instead, which splits distant points evenly across components and fails to find any components when feature
magnitudes are large.

Each component is computed in its own standardized coordinates, and initialization is based on medians. As a result,
even an extreme outlier affects only the component it is assigned to.
"""

import math
from dataclasses import astuple, dataclass
from statistics import NormalDist
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, percentile_approx

from tallyfit.models.training import validate_cluster_count
from tallyfit.operators.batches import as_matrix, pack, sum_over_batches
from tallyfit.operators.moments import explode_vector
from tallyfit.sources import files

# A component is singular if a standard deviation relative to the data's robust scale, or an eigenvalue of its
# correlation matrix, falls below this threshold.
_SINGULARITY_TOLERANCE = 1e-10
_COLLAPSE_MARGIN = 1e4
# Sums centered on the previous mean can only resolve a standard deviation down to this fraction of the mean shift.
_RESOLUTION = 1e-6
# Initialization clips points to _START_RADIUS robust standard deviations. Each initial mixture has a component wide
# enough to cover all points within _START_REACH of its own standard deviations.
_START_RADIUS, _START_REACH = 100, 1e6
_MAX_OFFSET = 1e100
_MIN_MASS = 1e-12
_N_STARTS = 4
_TRIAL_ITERATIONS = 4
# Fraction of the variance along an initialization axis that is allocated to between-component variance.
_VARIANCE_BETWEEN_STARTS = 0.75


@dataclass(frozen=True, eq=False)
class Mixture:
    """A Gaussian mixture defined by per-component weights, means, standard deviations and correlation matrices."""

    weights: np.ndarray
    means: np.ndarray
    deviations: np.ndarray
    correlations: np.ndarray

    @property
    def covariances(self) -> np.ndarray:
        """The covariance matrix of each component."""
        return self.correlations * np.reshape(
            [np.outer(std, std) for std in self.deviations], self.correlations.shape
        )

    def assign(self, vectors_df: DataFrame) -> DataFrame:
        """Add each vector's ``log_density``, ``memberships`` and most likely ``component``."""
        parameters = astuple(self)

        @arrow_udf("component int, memberships array<double>, log_density double")
        def predict(points: pa.Array) -> pa.Array:
            memberships, log_density = _e_step(as_matrix(points), *parameters)
            offsets = np.arange(
                0, memberships.size + 1, len(memberships), dtype="int32"
            )
            columns = {
                "component": memberships.argmax(axis=0).astype("int32"),
                "memberships": pa.ListArray.from_arrays(offsets, memberships.T.ravel()),
                "log_density": log_density,
            }
            return pa.record_batch(columns).to_struct_array()

        return vectors_df.withColumn("located", predict("vector")).select(
            *vectors_df.columns, "located.*"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        files.write_json(
            spark,
            f"{path}/mixture.json",
            {name: param.tolist() for name, param in vars(self).items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(
            **{
                name: np.array(param)
                for name, param in files.read_json(
                    spark, f"{path}/mixture.json"
                ).items()
            }
        )


def fit_mixture(
    vectors_df: DataFrame,
    k: int = 2,
    tolerance: float = 0.01,
    max_iterations: int = 100,
) -> Mixture:
    """Fit ``k`` components to materialized vectors by expectation-maximization (EM), sorted by descending weight.

    Several initializations share the first few passes. The one with the highest likelihood then continues until the
    total log-likelihood changes by at most ``tolerance``. Initializations are derived from the data, so no seed is
    needed. Only singular components are regularized, just enough to make their covariance invertible. Empty input
    returns a mixture with no components.
    """
    validate_cluster_count(k)
    value = col("value")
    stats_df = (
        explode_vector(vectors_df, [])
        .groupBy("dim")
        .agg(
            F.min(value), F.max(value), percentile_approx(value, [0.1, 0.5, 0.9], 1000)
        )
    )
    stats = np.array(
        [
            (low, high, *quantiles)
            for _, low, high, quantiles in sorted(stats_df.collect())
        ]
    )
    if not len(stats):
        return Mixture(
            np.empty(0), np.empty((0, 0)), np.empty((0, 0)), np.empty((0, 0, 0))
        )
    low, high, p10, median, p90 = stats.T
    robust_stds = np.where(
        p90 > p10, (p90 / 2 - p10 / 2) / NormalDist().inv_cdf(0.9), 1.0
    )
    coverage_stds = np.maximum(
        high / _START_REACH - median / _START_REACH,
        median / _START_REACH - low / _START_REACH,
    )
    std_floor = _SINGULARITY_TOLERANCE * robust_stds

    with pack(vectors_df.select("vector")) as packed_df:
        mixtures, previous_likelihood = (
            _initialize_mixtures(packed_df, k, median, robust_stds, coverage_stds),
            -math.inf,
        )
        for iteration in range(1, max_iterations + 1):
            mixtures, likelihoods = _iterate(packed_df, mixtures, std_floor)
            if iteration >= min(_TRIAL_ITERATIONS, max_iterations):
                # A collapsed component has unbounded likelihood, so pick a degenerate fit only if all are degenerate.
                best, likelihood = max(
                    zip(mixtures, likelihoods),
                    key=lambda fit: (_is_non_degenerate(fit[0], std_floor), fit[1]),
                )
                if abs(likelihood - previous_likelihood) <= tolerance:
                    break
                mixtures, previous_likelihood = [best], likelihood
    order = np.argsort(-best.weights, kind="stable")
    return Mixture(*(param[order] for param in astuple(best)))


def _is_non_degenerate(mixture: Mixture, std_floor: np.ndarray) -> bool:
    """Return whether every component is well above the singularity threshold in all directions."""
    is_near_singular = (
        np.linalg.eigvalsh(mixture.correlations).min()
        < _COLLAPSE_MARGIN * _SINGULARITY_TOLERANCE
    )
    return not (
        is_near_singular or np.any(mixture.deviations < _COLLAPSE_MARGIN * std_floor)
    )


def _initialize_mixtures(
    vectors_df: DataFrame,
    k: int,
    median: np.ndarray,
    robust_stds: np.ndarray,
    coverage_stds: np.ndarray,
) -> list[Mixture]:
    """Build one initial mixture for each of the leading principal axes.

    Components have equal weights, are placed at normal quantiles along the axis, and jointly match the data's moments.
    """

    def sum_products(batch: pa.RecordBatch) -> np.ndarray:
        z_scores = _standardize(as_matrix(batch["vector"]), median, robust_stds).clip(
            -_START_RADIUS, _START_RADIUS
        )
        return _weighted_products(z_scores, 1.0)

    sums = sum_over_batches(
        vectors_df, sum_products, (len(median) + 1, len(median) + 1)
    )
    mean = sums[0, 1:] / sums[0, 0]
    covariance = sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)
    stds = np.sqrt(np.diag(covariance).clip(_SINGULARITY_TOLERANCE**2))
    original_units = np.minimum(
        robust_stds.max() / robust_stds, 1 / _SINGULARITY_TOLERANCE
    )
    positions = np.array([NormalDist().inv_cdf((i + 0.5) / k) for i in range(k)])
    positions *= math.sqrt(_VARIANCE_BETWEEN_STARTS) / (positions.std() or 1.0)

    initial_mixtures = []
    for axis in _principal_axes(covariance, original_units, 1) + _principal_axes(
        covariance, stds, _N_STARTS - 1
    ):
        component_covariances = np.stack(
            [covariance - positions.var() * np.outer(axis, axis)] * k
        )
        component_stds, correlations = _factorize(
            component_covariances, _SINGULARITY_TOLERANCE
        )
        component_stds *= robust_stds
        component_stds[-1] = np.maximum(component_stds[-1], coverage_stds)
        means = median + robust_stds * (mean + np.outer(positions, axis))
        initial_mixtures.append(
            Mixture(np.full(k, 1 / k), means, component_stds, correlations)
        )
    return initial_mixtures


def _principal_axes(
    covariance: np.ndarray, scales: np.ndarray, n_axes: int
) -> list[np.ndarray]:
    """Return the leading principal axes of the data divided by ``scales``, each one standard deviation long."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(scales, scales))
    return list((eigenvectors * np.sqrt(eigenvalues.clip(0))).T[-n_axes:] * scales)


def _factorize(
    covariances: np.ndarray, min_std: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Return standard deviations of at least ``min_std`` and correlation matrices, ridge-regularized if singular."""
    identity = np.eye(covariances.shape[1])
    stds = np.maximum(
        np.sqrt(np.diagonal(covariances, axis1=1, axis2=2).clip(0)), min_std
    )
    normalized = covariances / stds[:, :, None] / stds[:, None, :]
    correlations = np.where(
        identity, 1.0, ((normalized + normalized.mT) / 2).clip(-1, 1)
    )
    ridges = (
        _SINGULARITY_TOLERANCE - np.linalg.eigvalsh(correlations)[:, :1, None]
    ).clip(0)
    return stds, (correlations + ridges * identity) / (1 + ridges)


def _standardize(points: np.ndarray, mean: np.ndarray, stds: np.ndarray) -> np.ndarray:
    """Return z-scores with one row per dimension, clipped so that squaring them cannot overflow."""
    with np.errstate(over="ignore"):
        return ((points / 2 - mean / 2) / (stds / 2)).T.clip(-_MAX_OFFSET, _MAX_OFFSET)


def _weighted_products(z_scores: np.ndarray, weights: np.ndarray | float) -> np.ndarray:
    augmented = np.vstack([np.ones(z_scores.shape[1]), z_scores])
    return (augmented * weights) @ augmented.T


def _e_step(
    points: np.ndarray, *parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the membership probabilities (one row per component) and the mixture's log density at each point."""
    log_probs = np.empty((len(parameters[0]), len(points)))
    for log_prob, weight, mean, stds, correlation in zip(log_probs, *parameters):
        cholesky_factor = np.linalg.cholesky(correlation)
        whitened = np.linalg.inv(cholesky_factor) @ _standardize(points, mean, stds)
        log_normalizer = (
            np.log(stds).sum()
            + np.log(np.diag(cholesky_factor) * math.sqrt(math.tau)).sum()
        )
        log_prob[:] = (
            math.log(weight)
            - log_normalizer
            - np.einsum("in,in->n", whitened, whitened) / 2
        )
    max_log_prob = log_probs.max(axis=0)
    relative_probs = np.exp(log_probs - max_log_prob)
    total = relative_probs.sum(axis=0)
    return relative_probs / total, max_log_prob + np.log(total)


def _sufficient_statistics(points: np.ndarray, *parameters: np.ndarray) -> np.ndarray:
    """Return each component's membership-weighted cross-products of (1, z-scores), followed by the log-likelihood."""
    memberships, log_density = _e_step(points, *parameters)
    products = [
        _weighted_products(_standardize(points, mean, stds), membership)
        for membership, _, mean, stds, _ in zip(memberships, *parameters)
    ]
    return np.append(products, log_density.sum())


def _m_step(mixture: Mixture, products: np.ndarray, std_floor: np.ndarray) -> Mixture:
    masses = np.maximum(products[:, 0, 0], _MIN_MASS)
    shifts = products[:, 0, 1:] / masses[:, None]
    covariances = (
        products[:, 1:, 1:] / masses[:, None, None]
        - shifts[:, :, None] * shifts[:, None, :]
    )
    min_std = np.maximum(
        _RESOLUTION * np.abs(shifts), std_floor / mixture.deviations
    ).clip(1 / _MAX_OFFSET)
    scale_factors, correlations = _factorize(covariances, min_std)
    means = mixture.means + shifts * mixture.deviations
    return Mixture(
        masses / masses.sum(), means, scale_factors * mixture.deviations, correlations
    )


def _iterate(
    vectors_df: DataFrame, mixtures: list[Mixture], std_floor: np.ndarray
) -> tuple[list[Mixture], np.ndarray]:
    """Run one EM iteration in a single pass. Return the updated mixtures and their pre-update total log-likelihoods."""
    parameters = [astuple(mixture) for mixture in mixtures]
    k, n_dims = mixtures[0].means.shape

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        points = np.asfortranarray(as_matrix(batch["vector"]))
        return np.array(
            [_sufficient_statistics(points, *mixture) for mixture in parameters]
        )

    sums = sum_over_batches(
        vectors_df, compute_batch_stats, (len(mixtures), k * (n_dims + 1) ** 2 + 1)
    )
    products = sums[:, :-1].reshape(-1, k, n_dims + 1, n_dims + 1)
    return [
        _m_step(mixture, stats, std_floor) for mixture, stats in zip(mixtures, products)
    ], sums[:, -1]
