"""Weighted SimHash document fingerprints and Hamming radius search.

A term is a case-folded word or a single symbol. Its hash contributes to the 64 bits with weight (1 + ln tf) * idf, so
that words common to all documents do not inflate their similarity. The search uses the permuted block tables of
Manku, Jain and Das Sarma (2007), and has no false negatives.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass
from itertools import repeat
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    count,
    exists,
    explode,
    lit,
    make_valid_utf8,
    struct,
)
from xxhash import xxh64_intdigest

from tallyfit.functions.columns import ColumnOrName, array_literal
from tallyfit.llm.arrays import map_texts, text_chunks
from tallyfit.llm.buckets import TILE_SIZE, block_masks, bucket_tiles, masked_buckets
from tallyfit.llm.documents import join_classes
from tallyfit.llm.scratch import ScratchDirectory, store
from tallyfit.llm.simhash import HASH_SEED, hamming_distance, compute_simhash
from tallyfit.operators.batches import sum_over_batches
from tallyfit.sources import files

_TERM = re.compile(r"\w+|\S")
_MAX_RANDOM_COLLISIONS = 16


def _count_terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    counts = Counter(_TERM.findall(text.casefold()))
    hashes = map(xxh64_intdigest, map(str.encode, counts), repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(counts)), np.fromiter(
        counts.values(), float, len(counts)
    )


@dataclass(frozen=True)
class Fingerprinter:
    """A SimHash model with one IDF weight per term hash bucket. Only fingerprints from one model are comparable."""

    idf: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, text_col: str = "text", n_buckets: int = 1 << 16
    ) -> Self:
        """Fit IDF weights from each bucket's document frequency over all rows. Empty input gives uniform weights."""

        def count_documents(batch: pa.RecordBatch) -> np.ndarray:
            counts = np.zeros(n_buckets)
            for texts in text_chunks(batch.column(0)):
                for text in texts.to_pylist():
                    counts[_count_terms(text)[0] % n_buckets] += 1
            return np.append(counts, len(batch))

        counts = sum_over_batches(
            docs.select(make_valid_utf8(text_col)), count_documents, (n_buckets + 1,)
        )
        return cls(np.log((counts[-1] + 2) / (counts[:-1] + 1)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights to a new directory, so that later documents get comparable fingerprints."""
        files.write_json(spark, f"{path}/idf.json", self.idf.tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(np.array(files.read_json(spark, f"{path}/idf.json")))

    def of_text(self, text: str) -> int:
        """Return the fingerprint of one text. Weights are integers, so summation order cannot flip a bit."""
        hashes, counts = _count_terms(text)
        return compute_simhash(
            hashes,
            np.ceil(16 * (1 + np.log(counts)) * self.idf[hashes % len(self.idf)]),
        )

    def of(self, text: ColumnOrName) -> Column:
        """Return the fingerprint of each full text as a bigint. Null, empty and whitespace-only texts map to 0."""
        return map_texts(
            text,
            lambda texts: pa.array(map(self.of_text, texts.to_pylist()), pa.int64()),
            "bigint",
        )


def hamming_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(first, second) / 64


def table_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return key bitmasks for the fewest tables that keep random collisions rare. Any layout finds the same pairs."""
    if not 0 <= radius <= 8:
        raise ValueError(f"the radius must be 0 to 8 bits, got {radius}")
    min_key_bits = math.log2(max(1, n_fingerprints / _MAX_RANDOM_COLLISIONS))
    key_blocks = max(1, math.ceil(radius * min_key_bits / (64 - min_key_bits)))
    return block_masks(radius + key_blocks, key_blocks)


def find_near_pairs(
    df: DataFrame, radius: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return one ``(fingerprint, other, distance)`` row per pair of distinct fingerprints within ``radius``.

    Identical fingerprints are deduplicated rather than expanded into pairs. Null fingerprints are ignored.
    """
    with ScratchDirectory(df.sparkSession) as scratch:
        neighbours = _find_neighbours(
            _count_by_fingerprint(df, scratch), radius, tile_size, scratch
        )
        pairs = neighbours.select(
            col("node").alias("fingerprint"), explode("near.node").alias("other")
        )
        distance = hamming_distance(col("fingerprint"), col("other"))
        return store(
            pairs.filter("fingerprint < other").withColumn("distance", distance)
        )


def count_neighbours(
    df: DataFrame, radius: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Set ``n_near`` on materialised rows to the number of other rows with a ``fingerprint`` within ``radius``.

    Pairs are never exploded into rows. Duplicate rows count as neighbours, a null fingerprint gives a null count,
    and empty input returns no rows.
    """
    with ScratchDirectory(df.sparkSession) as scratch:
        counts = _count_by_fingerprint(df, scratch)
        n_matches = aggregate(
            "near.n_rows", lit(0).cast("bigint"), lambda total, n_rows: total + n_rows
        )
        partial_counts = _find_neighbours(counts, radius, tile_size, scratch).select(
            "node", n_matches.alias("n_rows")
        )
        totals = (
            partial_counts.unionByName(counts)
            .groupBy("node")
            .agg((F.sum("n_rows") - 1).alias("n_near"))
        )
        keyed = df.select(struct("*").alias("row"), col("fingerprint").alias("node"))
        joined = join_classes(keyed, store(totals), "node")
    return joined.select(
        col("row").withField("n_near", col("n_near")).alias("row")
    ).select("row.*")


def _count_by_fingerprint(df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    nodes = df.select(col("fingerprint").alias("node")).dropna()
    return scratch.store(nodes.groupBy("node").agg(count("*").alias("n_rows")))


def _find_neighbours(
    fingerprints: DataFrame, radius: int, tile_size: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return ``(node, near)`` rows of partial neighbour lists. A pair is reported only by its first colliding table."""
    masks = table_masks(radius, fingerprints.count())
    buckets = explode(masked_buckets(col("node"), masks)).alias("bucket")
    tiles = bucket_tiles(
        fingerprints.select("node", buckets), scratch, fingerprints, tile_size
    )
    earlier_masks = F.slice(
        array_literal(masks, "bigint"), 1, (col("bucket") % len(masks)).cast("int")
    )

    def is_new_neighbour(candidate: Column) -> Column:
        diff_bits = candidate["node"].bitwiseXOR(col("node"))
        collided_earlier = exists(
            earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) == 0
        )
        return bit_count(diff_bits).between(1, radius) & ~collided_earlier

    members = tiles.select("bucket", "homes", explode("members.node").alias("node"))
    return members.select("node", F.filter("homes", is_new_neighbour).alias("near"))
