"""Tests for scratch tables, range partitioning, bucket tiling and connected components."""

import random
from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tallyfit.llm.arrays import slice_by_weight
from tallyfit.llm.buckets import block_masks, bucket_tiles
from tallyfit.llm.components import label_components, find_local_roots
from tallyfit.llm.ranges import range_index, compute_range_boundaries
from tallyfit.llm.scratch import ScratchDirectory, store
from tests.llm.corpus import reference_connected_components


def test_scratch_directory_removes_only_its_own_tables(spark):
    with ScratchDirectory(spark) as scratch:
        temporary_df = scratch.store(spark.range(3))
        persistent_df = store(spark.range(3))
        paths = [
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (temporary_df, persistent_df)
        ]
    assert [path.exists() for path in paths] == [False, True]


@settings(database=None)
@given(st.lists(st.integers(0, 20)), st.integers(1, 30))
def test_slices_cover_all_items_within_weight_limit(weights, limit):
    chunks = [
        weights[chunk_slice]
        for chunk_slice in slice_by_weight(np.array(weights, int), limit)
    ]
    assert sum(chunks, []) == weights
    assert all(len(chunk) == 1 or sum(chunk) <= limit for chunk in chunks)


def test_ranges_split_a_hot_key_evenly(spark):
    key = when(col("id") % 2 == 0, 7).when(col("id") > 5, col("id"))
    df = spark.range(1000).select(key.alias("key"), "id", lit(2).alias("weight"))
    boundaries = compute_range_boundaries(df, ["key", "id"], "weight", 200)
    sizes_df = df.groupBy(range_index(boundaries, col("key"), col("id"))).count()
    assert dict(sizes_df.collect()) == dict.fromkeys(range(10), 100)


@pytest.mark.parametrize(("n_blocks", "key_blocks"), [(3, 1), (4, 1), (5, 2), (6, 3)])
def test_at_least_one_mask_excludes_all_flipped_bits(n_blocks, key_blocks):
    masks = block_masks(n_blocks, key_blocks)
    for bits in combinations(range(64), n_blocks - key_blocks):
        flipped_bits = sum(1 << bit for bit in bits)
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_hot_bucket_tiles_are_bounded_and_cover_each_pair_once(spark):
    rows = [(1, node, node % 3 == 0) for node in range(200)] + [
        (2, 0, True),
        (2, 1, False),
        (3, 0, True),
    ]
    entries_df = spark.createDataFrame(
        rows, "bucket bigint, node bigint, is_home boolean"
    )
    with ScratchDirectory(spark) as scratch:
        tiles = bucket_tiles(entries_df, scratch, tile_size=16).collect()
    pair_counts = Counter(
        (tile.bucket, member.node, home.node)
        for tile in tiles
        for member in tile.members
        for home in tile.homes
    )
    expected_pairs = [
        (1, node, home) for node in range(200) for home in range(0, 200, 3)
    ] + [(2, 0, 0), (2, 1, 0)]
    assert pair_counts == Counter(expected_pairs)
    assert max(len(side) for tile in tiles for side in (tile.members, tile.homes)) <= 32


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_root_is_smallest_node_in_component(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(find_local_roots(30, left, right))
    ) == reference_connected_components(range(30), edges)


def test_labels_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    random_edges = [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    edges = [
        *pairwise(range(60)),
        *((500, leaf) for leaf in range(400, 500)),
        *random_edges,
        (-(2**63), 2**63 - 1),
    ]
    with ScratchDirectory(spark) as scratch:
        labels = dict(
            label_components(
                spark.createDataFrame(edges * 2, "a bigint, b bigint"), scratch
            ).collect()
        )
    nodes = list({node for edge in edges if edge[0] != edge[1] for node in edge})
    assert sorted(labels) == sorted(nodes)
    expected = reference_connected_components(
        nodes, [edge for edge in edges if edge[0] != edge[1]]
    )
    assert reference_connected_components(nodes, labels.items()) == expected
    assert len(set(labels.values())) == len(set(expected.values()))
