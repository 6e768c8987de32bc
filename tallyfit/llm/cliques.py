"""Detect cliques of near-duplicate vectors using the triangle inequality instead of pairwise comparisons.

Vectors within half the threshold angle of a common centroid are all within the threshold of each other. Only
oversized hash buckets are searched, since that is where the quadratic cost of pairwise comparison matters.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    max_by,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from tallyfit.functions.columns import let
from tallyfit.llm.scratch import ScratchDirectory

_ROUNDING_MARGIN = 1e-9
_SECONDARY_BUCKET_BIT = 1 << 62


def find_cliques(
    entries: DataFrame,
    nodes: DataFrame,
    threshold: float,
    size_limit: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return ``(node, clique)`` rows for disjoint node sets with pairwise cosine similarity of at least ``threshold``.

    Each node is assigned to its largest bucket, provided that bucket has more than ``size_limit`` entries. Nodes
    assigned to the same bucket that are close enough to their centroid form a clique.
    """
    hot_buckets = scratch.store(
        entries.groupBy("bucket").count().filter(col("count") > size_limit)
    )
    if hot_buckets.isEmpty():
        return hot_buckets.toDF("node", "clique")
    largest_bucket = max_by("bucket", struct("count", "bucket")).alias("clique")
    assigned = entries.join(hot_buckets, "bucket").groupBy("node").agg(largest_bucket)
    members = scratch.store(
        assigned.join(nodes, "node").select(
            "node", "clique", _l2_normalize(col("vector")).alias("unit")
        )
    )

    sums = (
        members.select("clique", posexplode("unit"))
        .groupBy("clique", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroid = _l2_normalize(
        sort_array(collect_list(struct("pos", "sum")))["sum"]
    ).alias("centre")
    with_centroids = members.join(
        scratch.store(sums.groupBy("clique").agg(centroid)), "clique"
    )
    is_near_centroid = (
        _dot(col("unit"), col("centre"))
        >= math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    )
    return scratch.store(
        with_centroids.filter(is_near_centroid).select("node", "clique")
    )


def prune_intra_clique_pairs(
    entries: DataFrame, cliques: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return entries that generate the same candidate pairs, except those within each bucket's largest clique.

    That clique's home entries move to a secondary bucket, where only nodes outside the clique are members.
    """
    if cliques.isEmpty():
        return entries
    counts = entries.join(cliques, "node").groupBy("bucket", "clique").count()
    largest = scratch.store(
        counts.groupBy("bucket").agg(max_by("clique", "count").alias("largest"))
    )

    def build_entry(bucket: Column, is_member: Column, is_home: Column) -> Column:
        return struct(
            bucket.alias("bucket"),
            is_member.alias("is_member"),
            is_home.alias("is_home"),
        )

    bucket = col("bucket")
    is_home = col("is_home")
    in_largest = col("clique").eqNullSafe(col("largest"))
    primary = build_entry(bucket, lit(True), is_home & ~in_largest)
    secondary = build_entry(
        bucket.bitwiseXOR(_SECONDARY_BUCKET_BIT), ~in_largest, is_home & in_largest
    )
    split = (
        entries.join(largest, "bucket")
        .join(cliques, "node", "left")
        .select("node", inline(array(primary, secondary)))
    )
    unsplit = entries.join(largest, "bucket", "anti").withColumn("is_member", lit(True))
    return unsplit.unionByName(scratch.store(split.filter("is_member OR is_home")))


def largest_magnitude(vector: Column) -> Column:
    """Return the maximum absolute value in a vector, or NaN if it contains NaN."""
    return greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector: Column) -> Column:
    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda denominator: transform(
                values, lambda value: try_divide(value, denominator)
            ),
        )

    scaled = let(
        vector.cast("array<double>"),
        lambda values: divide(values, largest_magnitude(values)),
    )
    return let(scaled, lambda values: divide(values, sqrt(_dot(values, values))))
