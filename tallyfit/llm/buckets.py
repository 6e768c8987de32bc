"""Candidate pair generation for nodes that share a hash bucket, using tiles of bounded size to handle skew."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallyfit.llm.arrays import offsets_of, run_indexes, slice_by_weight
from tallyfit.llm.scratch import ScratchDirectory

TILE_SIZE = 1024
_PAIRS_PER_BATCH = 1 << 20


def block_masks(n_blocks: int, key_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``key_blocks`` out of ``n_blocks`` near-equal bit blocks.

    Two values within Hamming distance ``n_blocks - key_blocks`` are equal under at least one mask.
    """
    if not 1 <= key_blocks <= n_blocks <= 64:
        raise ValueError(f"cannot choose {key_blocks} of {n_blocks} blocks of 64 bits")
    bounds = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def masked_buckets(signature: Column, masks: list[int]) -> Column:
    """Hash a 64-bit signature to one bucket per mask. A bucket id modulo the number of masks is its mask's index."""
    keys = (
        shiftrightunsigned(
            xxhash64(signature.bitwiseAND(mask)), len(masks).bit_length() + 1
        )
        for mask in masks
    )
    return array(
        *(key * len(masks) + mask_index for mask_index, key in enumerate(keys))
    )


def bucket_tiles(
    entries: DataFrame,
    scratch: ScratchDirectory,
    attributes: DataFrame | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``(bucket, members, homes)`` tiles that cover each member-home pair in a bucket exactly once.

    ``entries`` has distinct ``(bucket, node)`` rows. Each is both a member (left side of a pair) and a home (right
    side) unless an ``is_member`` or ``is_home`` column says otherwise. Both arrays hold structs of ``node`` and its
    columns from ``attributes``, which is only joined for buckets with pairs to compare. Large buckets are partitioned
    into a grid of tiles with about ``tile_size`` nodes per side, which are distributed across tasks.
    """
    is_member, is_home = (
        col(flag) if flag in entries.columns else lit(True)
        for flag in ("is_member", "is_home")
    )
    grids = entries.groupBy("bucket").agg(
        count("*").alias("size"),
        ceil(count_if(is_member) / tile_size).alias("height"),
        ceil(count_if(is_home) / tile_size).alias("width"),
    )
    candidates = entries.join(
        scratch.store(grids.filter("size > 1 AND height * width > 0").drop("size")),
        "bucket",
    )
    if attributes is not None:
        candidates = candidates.join(
            attributes.select("node", struct("*").alias("item")), "node"
        )
    else:
        candidates = candidates.withColumn("item", struct("node"))

    height = col("height")
    width = col("width")
    tile = col("tile")
    row_start = pmod(xxhash64("node"), height) * width
    col_index = pmod(xxhash64("node"), width)
    row_tiles = when(is_member, sequence(row_start, row_start + width - 1)).otherwise(
        array()
    )
    col_tiles = when(is_home, sequence(col_index, height * width - 1, width)).otherwise(
        array()
    )
    grouped = candidates.withColumn(
        "tile", explode(array_union(row_tiles, col_tiles))
    ).groupBy("bucket", "tile")
    return grouped.agg(
        collect_list(
            when(is_member & (tile - tile % width == row_start), col("item"))
        ).alias("members"),
        collect_list(when(is_home & (tile % width == col_index), col("item"))).alias(
            "homes"
        ),
    ).drop("tile")


@dataclass(frozen=True)
class Tiles:
    """A batch of :func:`bucket_tiles` rows, with members and homes stored as indices into the deduplicated ``items``.

    Items are sorted by ``node`` in ascending order.
    """

    buckets: np.ndarray
    items: pa.StructArray
    members: np.ndarray
    homes: np.ndarray
    n_members: np.ndarray
    n_homes: np.ndarray

    def field(self, name: str) -> np.ndarray:
        """Return a numeric field of all items as a NumPy array."""
        return self.items.field(name).to_numpy()

    def facing(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the member and home indices of every candidate pair in the tiles."""
        home_counts = np.repeat(self.n_homes, self.n_members)
        home_starts = np.repeat(offsets_of(self.n_homes)[:-1], self.n_members)
        return (
            np.repeat(self.members, home_counts),
            self.homes[run_indexes(home_starts, home_counts)],
        )


def read_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tiles]:
    """Convert Arrow batches of :func:`bucket_tiles` rows to :class:`Tiles` of about a million candidate pairs each."""
    for batch in batches:
        n_members, n_homes = (
            batch[side].value_lengths().to_numpy().astype(np.int64)
            for side in ("members", "homes")
        )
        for chunk in slice_by_weight(n_members * n_homes, _PAIRS_PER_BATCH):
            items = pa.concat_arrays(
                [batch[side][chunk].flatten() for side in ("members", "homes")]
            )
            _, first_index, inverse = np.unique(
                items.field("node").to_numpy(), return_index=True, return_inverse=True
            )
            members, homes = np.split(inverse, [n_members[chunk].sum()])
            buckets = batch["bucket"][chunk].to_numpy()
            yield Tiles(
                buckets,
                items.take(first_index),
                members,
                homes,
                n_members[chunk],
                n_homes[chunk],
            )
