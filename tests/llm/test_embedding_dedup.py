"""Tests for embedding near-deduplication against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tallyfit.llm import embedding_dedup
from tallyfit.llm.buckets import bucket_tiles
from tallyfit.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from tallyfit.llm.embedding_dedup import group_similar_vectors
from tallyfit.llm.queries import embedding_groups
from tests.llm.corpus import (
    read_sample_rows,
    reference_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= unit(vectors) * np.sum(
        unit(vectors) * orthogonal, axis=1, keepdims=True
    )
    return cosine * unit(vectors) + math.sqrt(1 - cosine**2) * unit(orthogonal)


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency), strict=True)
    )
    return [
        (index, adjacency[index].sum(), root, root == index)
        for index, root in components.items()
    ]


def test_fast_transform_matches_hadamard_matrix():
    columns = np.eye(16)
    hadamard_transform(columns)
    assert columns.tolist() == [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]


@pytest.mark.parametrize("n_vectors", [10**3, 10**9])
def test_lsh_tables_reach_target_recall_on_sparse_vectors(n_vectors):
    rng = np.random.default_rng(3)
    first = (
        np.eye(64)[rng.integers(64, size=500)] + np.eye(64)[rng.integers(64, size=500)]
    )
    second = rotate_vectors(first, 0.95, rng)
    tables = CrossPolytopeTables.plan(64, n_vectors, 0.95, 0.99, 4, seed=1)
    collided = np.zeros(500, bool)
    for table in range(tables.n_tables):
        first_probes = tables.probes(first, table)
        second_probes = tables.probes(second, table)
        collided |= (first_probes == second_probes[0]).any(axis=0) | (
            second_probes == first_probes[0]
        ).any(axis=0)
    assert collided.mean() >= 0.97


def test_groups_match_brute_force_with_skewed_groups_and_borderline_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((150, 48))
    tight_cluster = rotate_vectors(np.tile(base[1], (150, 1)), 0.995, rng)
    loose_cluster = rotate_vectors(np.tile(base[2], (150, 1)), 0.975, rng)
    outliers = rotate_vectors(tight_cluster[:20], 0.955, rng)
    borderline = [
        rotate_vectors(base[10:60], 0.9501, rng),
        rotate_vectors(base[60:110], 0.9499, rng),
    ]
    duplicates = [np.tile(base[0], (200, 1)), tight_cluster[:9]]
    vectors = rng.permutation(
        np.vstack(
            [base, *duplicates, tight_cluster, loose_cluster, outliers, *borderline]
        )
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    assert sorted(
        map(tuple, group_similar_vectors(df, tile_size=32).collect())
    ) == brute_force_dedup(vectors)


def test_dense_cluster_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    rng = np.random.default_rng(7)
    comparison_counts = []

    def spy_bucket_tiles(*args):
        tiles = bucket_tiles(*args)
        comparison_counts.append(
            tiles.agg(F.sum(size("members") * size("homes"))).first()[0]
        )
        return tiles

    monkeypatch.setattr(embedding_dedup, "bucket_tiles", spy_bucket_tiles)
    base = rng.standard_normal((500, 64))
    vectors = np.vstack([rotate_vectors(np.tile(base[0], (3000, 1)), 0.993, rng), base])
    result = group_similar_vectors(
        spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    )
    assert dict(result.groupBy("n_links").count().collect()) == {3000: 3001, 0: 499}
    assert result.filter("kept").count() == 500 and comparison_counts[0] < 10 * len(
        vectors
    )


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]]
    rows = [
        *enumerate(invalid * 2),
        (20, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
        (None, [1.0, 2.0]),
    ]
    rows += [
        (22, [1.0, 2.0, 0.0]),
        (30, [5.0]),
        (30, [5.0]),
        (31, [-5.0]),
        (40, [1.0] * 300),
        (41, [2.0] * 300),
    ]
    result = group_similar_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    ).orderBy("vec_id")
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(12)]
    assert list(map(tuple, result.collect())) == [
        (None, 2, 20, False),
        *singletons,
        *[(20, 2, 20, True), (21, 2, 20, False), (22, 0, 22, True)],
        *[
            (30, 1, 30, True),
            (30, 1, 30, True),
            (31, 0, 31, True),
            (40, 1, 40, True),
            (41, 1, 40, False),
        ],
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sample_groups_match_brute_force(spark, sample):
    rows = sorted(read_sample_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    reference = brute_force_dedup(np.array([row["embedding"] for row in rows]))
    ids = [row["vec_id"] for row in rows]
    expected = [
        (ids[index], n_links, ids[root], kept)
        for index, n_links, root, kept in reference
    ]
    assert sorted(map(tuple, embedding_groups(spark, sample).collect())) == expected
