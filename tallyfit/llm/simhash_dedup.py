"""Near-duplicate detection using SimHash fingerprints of word shingles and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. If two fingerprints differ in at most 2 bits, one segment is identical
and the next decodes to a common codeword. A segment and a codeword index of the next segment therefore form a shared
bucket key of at least 33 bits. For distances up to 5 bits, two adjacent segments still have at most 2 errors each, so
the key is a pair of codeword indexes. That key has only 24 bits, so distances above 2 scale to a few hundred million
fingerprints at most.

Fingerprints that share a key are compared in bounded-size tiles, and each tile emits only a spanning forest of its
edges. Documents with identical fingerprints are collapsed into one node up front. No matching pair is missed.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
)
from xxhash import xxh64_intdigest

from tallyfit.functions.columns import ColumnOrName
from tallyfit.llm.arrays import map_texts
from tallyfit.llm.buckets import TILE_SIZE, bucket_tiles, read_tiles
from tallyfit.llm.components import label_components, find_local_roots, with_labels
from tallyfit.llm.documents import ROW_KEY, join_classes, with_row_key
from tallyfit.llm.golay import TOLERATED_ERRORS, WORD_BITS, nearby_codewords
from tallyfit.llm.scratch import ScratchDirectory, store
from tallyfit.llm.simhash import HASH_SEED, compute_simhash
from tallyfit.operators.lookup import lookup_join

MAX_DISTANCE = 2 * TOLERATED_ERRORS + 1
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def shingle_fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash from the XXH64 hashes of all its word shingles, including duplicates.

    ASCII letters are lowercased and the text is tokenized on ASCII whitespace. A text with fewer than
    ``shingle_words`` words yields a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words}")

    def fingerprint_text(data: bytes) -> int:
        words = data.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        return compute_simhash(
            np.fromiter(
                map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
                np.uint64,
            )
        )

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(fingerprint_text, texts.cast(pa.large_binary()).to_pylist()), pa.int64()
        )

    return map_texts(text, fingerprint_batch, "bigint")


def fuzzy_keys(fingerprint: Column, max_distance: int) -> Column:
    """Return an array of distinct bucket keys. Any two fingerprints within ``max_distance`` bits share at least one."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the distance must be 0 to {MAX_DISTANCE} bits, got {max_distance}"
        )
    segments = [
        shiftrightunsigned(fingerprint, offset).bitwiseAND((1 << width) - 1)
        for offset, width in _SEGMENTS
    ]

    def build_table_keys(table_id: int) -> Column:
        first = segments[table_id - 1]
        second = segments[table_id]
        prefix_values = (
            array(first)
            if max_distance <= TOLERATED_ERRORS
            else nearby_codewords(first)
        )

        def build_prefixed_keys(prefix_value: Column) -> Column:
            prefix = shiftleft(
                prefix_value.cast("bigint") * len(segments) + table_id, WORD_BITS
            )
            return transform(nearby_codewords(second), lambda index: prefix + index)

        return flatten(transform(prefix_values, build_prefixed_keys))

    return concat(*map(build_table_keys, range(len(segments))))


def label_fingerprints(
    nodes_df: DataFrame,
    max_distance: int,
    scratch: ScratchDirectory,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add a connected component ``label``, linking fingerprints that are within ``max_distance`` bits.

    ``nodes_df`` must be materialized and have distinct fingerprints in ``node``.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in read_tiles(batches):
            fingerprints, (left, right) = tiles.field("node"), tiles.facing()
            distances = np.bitwise_count(
                (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
            )
            is_match = (left < right) & (distances <= max_distance)
            roots = fingerprints[
                find_local_roots(len(fingerprints), left[is_match], right[is_match])
            ]
            yield pa.record_batch({"node": fingerprints, "root": roots}).filter(
                roots != fingerprints
            )

    buckets = explode(fuzzy_keys(col("node"), max_distance)).alias("bucket")
    tiles_df = bucket_tiles(
        nodes_df.select("node", buckets), scratch, tile_size=tile_size
    )
    labels_df = label_components(
        tiles_df.mapInArrow(verify_candidates, "node bigint, root bigint"), scratch
    )
    return scratch.store(with_labels(nodes_df, labels_df))


def group_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest id) for each input row.

    Null, empty and whitespace-only texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the group is null. Other columns are ignored, and empty
    input produces an empty result.
    """
    fingerprint = shingle_fingerprint(text_col, shingle_words).alias("node")
    fingerprints_df = store(docs_df.select(col(id_col).alias("doc_id"), fingerprint))
    with ScratchDirectory(docs_df.sparkSession) as scratch:
        min_ids_df = store(
            _min_per_group(fingerprints_df, col("doc_id"), max_distance, scratch)
        )
    return join_classes(fingerprints_df, min_ids_df, "node").select(
        "doc_id",
        col("node").alias("fingerprint"),
        coalesce("first", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs_df``, keeping exactly one unchanged row per :func:`group_near_duplicates` group.

    The row with the smallest id is kept, with nulls last and ties broken by a hash of the text. Among rows with the
    same id and text, the choice is arbitrary.
    """
    keyed_df = with_row_key(docs_df, id_col, text_col)
    with ScratchDirectory(docs_df.sparkSession) as scratch:
        fingerprints_df = scratch.store(
            keyed_df.select(
                *ROW_KEY, shingle_fingerprint("text", shingle_words).alias("node")
            )
        )
        min_keys_df = scratch.store(
            _min_per_group(fingerprints_df, struct(*ROW_KEY), max_distance, scratch)
        )
        grouped_df = join_classes(fingerprints_df, min_keys_df, "node")
        is_first = (struct(*ROW_KEY) == col("first")).alias("is_repeated_first")
        key_counts_df = (
            grouped_df.filter(col("first").isNotNull())
            .groupBy(*ROW_KEY, is_first)
            .count()
        )
        duplicate_keys_df = store(
            key_counts_df.filter("NOT is_repeated_first OR count > 1").drop("count")
        )

    flagged_df = lookup_join(keyed_df.drop("text"), duplicate_keys_df, ROW_KEY)
    deduped_df = flagged_df.filter(col("is_repeated_first").isNull())
    if not duplicate_keys_df.filter("is_repeated_first").isEmpty():
        deduped_df = deduped_df.unionByName(
            flagged_df.filter("is_repeated_first").dropDuplicates(list(ROW_KEY))
        )
    return deduped_df.select("row.*")


def _min_per_group(
    df: DataFrame, sort_key: Column, max_distance: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return ``(node, first)`` per fingerprint in a multi-row group; ``first`` is the group's minimum ``sort_key``."""
    nodes_df = scratch.store(
        df.groupBy("node").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_rows")
        )
    )
    labelled_df = label_fingerprints(nodes_df, max_distance, scratch)
    groups_df = labelled_df.groupBy("label").agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("n_rows")
    )
    duplicate_groups_df = scratch.store(groups_df.filter("n_rows > 1"))
    return (
        labelled_df.select("node", "label")
        .join(duplicate_groups_df, "label")
        .select("node", "first")
    )
