"""Near-duplicate embedding detection: multiprobe cross-polytope LSH candidates, verified by exact cosine similarity.

Identical vectors are deduplicated into one node. Only bucket keys are shuffled for all nodes; vectors are joined in
only for buckets with a collision. Buckets are compared in bounded tiles, and each tile emits link counts and a
spanning forest instead of pairs. A pair that collides in several buckets is counted only in the first. Tight clusters
of near-duplicates skip pairwise comparison (see :mod:`tallyfit.llm.cliques`); loose clusters have quadratic cost,
distributed over many tasks.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    forall,
    length,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from tallyfit.llm.arrays import offsets_of, slice_by_weight
from tallyfit.llm.buckets import TILE_SIZE, Tiles, bucket_tiles, read_tiles
from tallyfit.llm.cliques import (
    find_cliques,
    largest_magnitude,
    prune_intra_clique_pairs,
)
from tallyfit.llm.components import (
    component_minimum,
    label_components,
    find_local_roots,
)
from tallyfit.llm.cross_polytope import TABLE_BITS, CrossPolytopeTables, padded_width
from tallyfit.llm.documents import join_classes
from tallyfit.llm.scratch import ScratchDirectory, store
from tallyfit.operators.batches import as_matrix
from tallyfit.runtime import DEFAULT_SEED

_VALUES_PER_BATCH = 1 << 17


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    recall: float = 0.9999,
    n_probes: int = 4,
    tile_size: int = TILE_SIZE,
    seed: int = DEFAULT_SEED,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. There are no false
    positives, and at any table size a pair exactly at the threshold is found with probability ``recall``.
    ``n_links`` is the number of other rows linked directly, ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true if that is the row's own id.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked, nor are vectors of
    different widths. Duplicate rows are linked to each other and get identical results. Rows with a null id are
    never kept. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            f"threshold and recall must lie between 0 and 1, got {threshold} and {recall}"
        )
    vector = col(vector_col)
    digest = when(
        _is_finite_nonzero(vector), struct(xxhash64(vector), xxhash64(lit(1), vector))
    )
    rows = vectors.select(
        col(id_col).alias("vec_id"), digest.alias("digest"), vector.alias("vector")
    )

    with ScratchDirectory(vectors.sparkSession) as scratch:
        distinct_vectors = (
            rows.dropna(subset="digest")
            .groupBy("digest")
            .agg(
                first("vector").alias("vector"),
                F.count("*").alias("n_rows"),
                F.min("vec_id").alias("first_id"),
            )
        )
        nodes = scratch.store(
            distinct_vectors.withColumn("node", monotonically_increasing_id())
        )
        tables = {
            width: CrossPolytopeTables.plan(
                width, count, threshold, recall, n_probes, seed
            )
            for width, count in _count_by_padded_width(nodes).items()
        }
        links = scratch.store(
            _find_links(nodes, _Search(tables, threshold), tile_size, scratch)
        )

        labels = label_components(links.select("node", "root"), scratch)
        link_stats = links.groupBy("node").agg(F.sum("n_linked").alias("n_linked"))
        link_stats = link_stats.join(
            component_minimum(nodes, labels, "first_id", scratch), "node"
        )
        results = nodes.join(link_stats, "node", "left").select(
            "digest",
            (col("n_rows") - 1 + coalesce("n_linked", lit(0))).alias("n_links"),
            coalesce("minimum", "first_id").alias("component_id"),
        )
        results = store(results.filter("n_links > 0"))

    component_id = coalesce("component_id", "vec_id")
    return join_classes(store(rows.drop("vector")), results, "digest").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _find_links(
    nodes: DataFrame, search: "_Search", tile_size: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return ``(node, root, n_linked)`` rows: node-to-root edges with partial link counts to be summed per node."""
    hashed = nodes.select("node", "vector").mapInArrow(
        search.hash, "bucket bigint, node bigint, is_home boolean"
    )
    entries = scratch.store(hashed)
    cliques = find_cliques(entries, nodes, search.threshold, tile_size // 2, scratch)
    node_attrs = nodes.select("node", "vector", "n_rows").join(cliques, "node", "left")
    tiles = bucket_tiles(
        prune_intra_clique_pairs(entries, cliques, scratch),
        scratch,
        node_attrs,
        tile_size,
    )
    verified = tiles.mapInArrow(
        search.verify, "node bigint, root bigint, n_linked bigint"
    )

    members = node_attrs.dropna(subset="clique")
    totals = scratch.store(
        members.groupBy("clique").agg(
            F.min("node").alias("root"), F.sum("n_rows").alias("total")
        )
    )
    return verified.union(
        members.join(totals, "clique").select(
            "node", "root", col("total") - col("n_rows")
        )
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity.
    max_abs = largest_magnitude(vector)
    return (
        (max_abs > 0)
        & (max_abs < float("inf"))
        & forall(vector, lambda value: value.isNotNull())
    )


def _count_by_padded_width(nodes: DataFrame) -> Counter:
    counts = Counter()
    for exponent, count in (
        nodes.groupBy(length(F.bin(size("vector") - 1))).count().collect()
    ):
        counts[padded_width(2**exponent)] += count
    return counts


def _scaled_matrices_by_width(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and a float64 matrix for each width. Rows are scaled by powers of two to avoid overflow."""
    widths = vectors.value_lengths().to_numpy()
    for width in np.unique(widths):
        matrix = as_matrix(vectors.filter(widths == width)).astype(float)
        yield widths == width, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


@dataclass(frozen=True)
class _Search:
    """The hashing and verification steps that run on the executors."""

    tables: dict[int, CrossPolytopeTables]
    threshold: float

    def hash(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_weight(
                batch["vector"].value_lengths().to_numpy(), _VALUES_PER_BATCH
            ):
                for mask, matrix in _scaled_matrices_by_width(batch["vector"][chunk]):
                    yield from self._entries(
                        batch["node"][chunk].to_numpy()[mask], matrix
                    )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in read_tiles(batches):
            for mask, matrix in _scaled_matrices_by_width(tiles.items.field("vector")):
                nodes = tiles.field("node")[mask]
                n_rows = tiles.field("n_rows")[mask]
                left, right = self._first_meetings(
                    matrix, *self._close_pairs(tiles, mask, matrix)
                )
                n_linked = np.bincount(left, n_rows[right], len(nodes)) + np.bincount(
                    right, n_rows[left], len(nodes)
                )
                roots = nodes[find_local_roots(len(nodes), left, right)]
                links = pa.record_batch(
                    {
                        "node": nodes,
                        "root": roots,
                        "n_linked": n_linked.astype(np.int64),
                    }
                )
                yield links.filter(n_linked > 0)

    def _entries(
        self, nodes: np.ndarray, matrix: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        tables = self.tables[padded_width(matrix.shape[1])]
        for table in range(tables.n_tables):
            probes = tables.probes(matrix, table)
            is_home = np.arange(probes.size) < len(nodes)
            yield pa.record_batch(
                {
                    "bucket": probes.ravel(),
                    "node": np.tile(nodes, len(probes)),
                    "is_home": is_home,
                }
            )

    def _close_pairs(
        self, tiles: Tiles, mask: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        """Return a 3 x N array of (member, home, table) for pairs meeting the threshold, except intra-clique pairs."""
        indices = np.cumsum(mask) - 1
        norms = np.linalg.norm(matrix, axis=1)
        member_spans = pairwise(offsets_of(tiles.n_members))
        home_spans = pairwise(offsets_of(tiles.n_homes))
        pairs = [np.zeros((3, 0), np.int32)]
        for bucket, member_span, home_span in zip(
            tiles.buckets, member_spans, home_spans, strict=True
        ):
            members = tiles.members[slice(*member_span)]
            homes = tiles.homes[slice(*home_span)]
            members = indices[members[mask[members]]]
            homes = indices[homes[mask[homes]]]
            cosines = (
                matrix[members]
                @ matrix[homes].T
                / (norms[members, None] * norms[homes])
            )
            left, right = np.nonzero(
                (cosines >= self.threshold) & (members[:, None] != homes)
            )
            if len(left):
                table = np.full(len(left), bucket % (1 << TABLE_BITS))
                pairs.append(np.array([members[left], homes[right], table], np.int32))
        matches = np.concatenate(pairs, axis=1)
        cliques = tiles.items.field("clique").filter(mask)
        keep_mask = pc.not_equal(
            cliques.take(matches[0]), cliques.take(matches[1])
        ).fill_null(True)
        return matches[:, keep_mask.to_numpy(zero_copy_only=False)]

    def _first_meetings(
        self,
        matrix: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        table_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate pairs by dropping those that already collided in an earlier table.

        If both vectors probe each other's home bucket, keep only the pair with the smaller index on the left.
        """
        tables = self.tables[padded_width(matrix.shape[1])]
        for table in range(tables.n_tables):
            is_active = np.zeros(len(matrix), bool)
            is_active[left[table_ids >= table]] = is_active[
                right[table_ids >= table]
            ] = True
            if not is_active.any():
                break
            probes, indices = (
                tables.probes(matrix[is_active], table),
                np.cumsum(is_active) - 1,
            )
            left_idx, right_idx = indices[left], indices[right]
            left_home, right_home = probes[0, left_idx], probes[0, right_idx]
            left_hit = np.any(
                [probe[left_idx] == right_home for probe in probes], axis=0
            )
            right_hit = np.any(
                [probe[right_idx] == left_home for probe in probes], axis=0
            )
            is_dup = ((table_ids > table) & (left_hit | right_hit)) | (
                (table_ids == table) & right_hit & (right < left)
            )
            left = left[~is_dup]
            right = right[~is_dup]
            table_ids = table_ids[~is_dup]
        return left, right
