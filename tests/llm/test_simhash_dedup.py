"""Tests for Golay keys and SimHash near-deduplication against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import arrays_overlap, col
from xxhash import xxh64_intdigest

from tallyfit.llm.golay import nearby_codewords, syndromes
from tallyfit.llm.queries import near_duplicate_groups
from tallyfit.llm.scratch import ScratchDirectory
from tallyfit.llm.simhash_dedup import (
    drop_near_duplicates,
    fuzzy_keys,
    group_near_duplicates,
    label_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_hamming_distance,
    documents,
    generate_text,
    read_sample_rows,
    signed,
    reference_connected_components,
    replace_one_word,
    with_conflicting_columns,
    flip_random_bits,
)
from tests.support import settings


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(1, len(words) - 2))
        if words
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(
    texts: dict[int, str | None],
) -> list[tuple[int, int, int]]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if reference_hamming_distance(fingerprints[left], fingerprints[right]) <= 2
    ]
    return sorted(
        (doc_id, fingerprints[doc_id], group_id)
        for doc_id, group_id in reference_connected_components(
            list(fingerprints), edges
        ).items()
    )


def test_segment_decodes_to_codewords_within_four_bits(spark):
    data_bits = np.arange(4096) << 11
    codewords = data_bits | syndromes(data_bits)
    assert np.bitwise_count(codewords[1:]).min() == 7
    for segment, indexes in (
        spark.range(0, 2**23, 9973).select("id", nearby_codewords(col("id"))).collect()
    ):
        distances = np.bitwise_count(codewords ^ segment)
        assert (
            sorted(indexes) == np.flatnonzero(distances <= 4).tolist()
            and distances[indexes[0]] <= 3
        )


def test_fingerprints_within_two_bits_share_a_fuzzy_key(spark):
    rng = random.Random(2)
    pairs = [
        (fingerprint := rng.getrandbits(64), fingerprint ^ (1 << low | 1 << high))
        for low in range(64)
        for high in range(64)
    ]
    pairs_df = spark.createDataFrame(
        [tuple(map(signed, pair)) for pair in pairs], "own bigint, other bigint"
    )
    assert pairs_df.filter(
        ~arrays_overlap(fuzzy_keys(col("own"), 2), fuzzy_keys(col("other"), 2))
    ).isEmpty()


@pytest.mark.parametrize("max_distance", [2, 5])
def test_grouping_dense_fingerprints_matches_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(60)] + [2**64 - 1] * 30
    fingerprints = list(
        {
            flip_random_bits(rng.choice(centres), rng.randrange(max_distance + 2), rng)
            for _ in range(600)
        }
    )
    nodes_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "node bigint"
    )
    with ScratchDirectory(spark) as scratch:
        labels = label_fingerprints(
            nodes_df, max_distance, scratch, tile_size=16
        ).collect()
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if reference_hamming_distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, labels
    ) == reference_connected_components(fingerprints, edges)


def test_groups_edge_case_texts_and_near_duplicates(spark):
    near_duplicates = [
        replace_one_word(generate_text(1500, 1), seed) for seed in range(20)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "A b",
                "a\tB",
                "É",
                "é",
                generate_text(100_000, 2),
                *near_duplicates,
            ]
        )
    )
    result_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, texts.items()))
    )
    assert sorted(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in result_df.collect()
    ) == reference_duplicate_groups(texts)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_keeps_exactly_one_row_per_duplicate_group(spark, broadcast_bytes):
    text_a, text_b, text_c, text_d = (generate_text(50, seed) for seed in range(4))
    rows = [
        (None, text_a),
        (5, text_a),
        (3, text_a.upper()),
        (3, text_b),
        (8, text_c),
        (8, text_c),
        (None, text_d),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, text_d), (9, None), (10, "")])
    )
    with settings(spark, {"spark.tallyfit.broadcastBytes": broadcast_bytes}):
        deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (3, text_a.upper()),
        (3, text_b),
        (8, text_c),
        (None, text_d),
        (9, None),
    ]
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_sample_groups_match_brute_force(spark, sample):
    expected = reference_duplicate_groups(
        {doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample, "documents")}
    )
    actual = sorted(map(tuple, near_duplicate_groups(spark, sample).collect()))
    assert actual == [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
