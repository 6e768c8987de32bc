"""Multiprobe cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt 2015).

Each hash function rotates a vector, using three rounds of random sign flips and a fast Hadamard transform, and
returns the nearest signed axis. A table's bucket key combines several hashes. In addition to its home bucket, a
vector probes the buckets reachable with the smallest perturbation.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

TABLE_BITS = 12
_MIN_WIDTH = 16
_BUCKETS_PER_VECTOR = 256
_TRIAL_PAIRS = 2000
_TRIAL_VALUES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hadamard_transform(matrix: np.ndarray) -> None:
    """Multiply each column by the Hadamard matrix, in place. The column length must be a power of two."""
    stride = 1
    while stride < len(matrix):
        upper, lower = matrix.reshape(-1, 2, stride * matrix.shape[1]).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
        stride *= 2


def padded_width(width: int) -> int:
    """Return the power of two to which vectors of this width are zero-padded."""
    return max(_MIN_WIDTH, 1 << (width - 1).bit_length())


@dataclass(frozen=True)
class CrossPolytopeTables:
    """Hash table parameters for vectors of one padded width. Tasks derive the rotations from the seed."""

    width: int
    n_hashes: int
    n_tables: int
    n_probes: int
    seed: int

    @classmethod
    def plan(
        cls,
        width: int,
        n_vectors: int,
        threshold: float,
        recall: float,
        n_probes: int,
        seed: int,
    ) -> Self:
        """Choose enough hashes to keep random collisions rare, and enough tables to reach ``recall`` at the threshold.

        Per-table recall is estimated on random pairs whose cosine similarity equals the threshold. The rotations
        are random, so the estimate holds for any data, and more similar pairs have higher recall.
        """
        n_hashes = math.ceil(math.log(_BUCKETS_PER_VECTOR * n_vectors, 2 * width))
        single_table = cls(width, n_hashes, 1, n_probes, seed)
        rng = np.random.default_rng(seed)
        batch_size = max(1, min(_TRIAL_PAIRS, _TRIAL_VALUES // width))
        collisions = [
            single_table._try_pairs(batch_size, threshold, rng)
            for _ in range(0, _TRIAL_PAIRS, batch_size)
        ]
        miss_rate = np.clip(
            1 - np.mean(collisions), 1 / _TRIAL_PAIRS, 1 - 0.1 / _TRIAL_PAIRS
        )
        n_tables = math.ceil(math.log(1 - recall) / math.log(miss_rate))
        if n_tables > 1 << TABLE_BITS:
            raise ValueError(
                f"a recall of {recall} at cosine {threshold} would take {n_tables} hash tables"
            )
        return replace(single_table, n_tables=n_tables)

    def probes(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return bucket keys for equal-width vectors, one row per probe, with the home buckets first.

        The low bits of each key hold ``table``. A vector's keys do not depend on the other vectors, and differ
        from those of vectors of any other width.
        """
        costs = np.zeros((len(vectors), 1))
        keys = np.full((len(vectors), 1), vectors.shape[1], np.uint64)
        for hash_index in range(self.n_hashes):
            axis_costs, axes = self._nearest_axes(
                vectors, np.random.default_rng([self.seed, table, hash_index])
            )
            costs = (costs[:, :, None] + axis_costs[:, None]).reshape(len(vectors), -1)
            keys = (
                (keys[:, :, None] * _HASH_MULTIPLIER + axes[:, None]) * _HASH_MULTIPLIER
            ).reshape(len(vectors), -1)
            top_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            costs = np.take_along_axis(costs, top_probes, 1)
            keys = np.take_along_axis(keys, top_probes, 1)
        return np.ascontiguousarray(
            (keys >> TABLE_BITS << TABLE_BITS | np.uint64(table)).view(np.int64).T
        )

    def _nearest_axes(
        self, vectors: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the costs (squared gaps to the top axis) and ids of each rotated vector's nearest signed axes."""
        rotated = np.zeros((self.width, len(vectors)))
        rotated[: vectors.shape[1]] = vectors.T
        for signs in rng.choice([-1.0, 1.0], (3, self.width, 1)):
            rotated *= signs
            hadamard_transform(rotated)
        top_axes = np.argsort(-np.abs(rotated.T), axis=1, kind="stable")[
            :, : self.n_probes
        ]
        values = np.take_along_axis(rotated.T, top_axes, 1)
        return (np.abs(values[:, :1]) - np.abs(values)) ** 2, (
            2 * top_axes + (values < 0)
        ).astype(np.uint64)

    def _try_pairs(
        self, n_pairs: int, cosine: float, rng: np.random.Generator
    ) -> np.ndarray:
        left, tangent = rng.standard_normal((2, n_pairs, self.width))
        left /= np.linalg.norm(left, axis=1, keepdims=True)
        tangent -= left * np.sum(left * tangent, axis=1, keepdims=True)
        right = cosine * left + math.sqrt(1 - cosine**2) * tangent / np.linalg.norm(
            tangent, axis=1, keepdims=True
        )
        left_probes = self.probes(left, 0)
        right_probes = self.probes(right, 0)
        return (left_probes == right_probes[0]).any(axis=0) | (
            right_probes == left_probes[0]
        ).any(axis=0)
