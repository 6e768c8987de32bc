"""Tests for weighted SimHash, and for block-table search against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallyfit.llm import fingerprints
from tallyfit.llm.fingerprints import (
    Fingerprinter,
    count_neighbours,
    find_near_pairs,
    table_masks,
)
from tallyfit.llm.simhash import compute_simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_hamming_distance,
    documents,
    generate_text,
    signed,
    replace_one_word,
    with_conflicting_columns,
    flip_random_bits,
)


def test_simhash_matches_signed_weighted_bit_majority():
    rng = random.Random(1)
    features = [(rng.getrandbits(64), rng.randint(1, 99)) for _ in range(20_000)]
    sums = [
        sum(
            weight if word_hash >> bit & 1 else -weight
            for word_hash, weight in features
        )
        for bit in range(64)
    ]
    hashes, weights = np.array(features, np.uint64).T.copy()
    assert compute_simhash(hashes, weights.astype(float)) == signed(
        sum(1 << bit for bit in range(64) if sums[bit] > 0)
    )


def test_shared_common_words_do_not_make_texts_similar(spark):
    texts = [
        f"{generate_text(150, 0)} {generate_text(150, seed)}" for seed in range(1, 41)
    ]
    fitted, unweighted = (
        Fingerprinter.fit(documents(spark, enumerate(corpus))) for corpus in (texts, [])
    )

    def mean_distance(fingerprinter: Fingerprinter, others: list[str]) -> float:
        return np.mean(
            [
                reference_hamming_distance(*map(fingerprinter.of_text, pair))
                for pair in zip(texts, others, strict=True)
            ]
        )

    assert (
        mean_distance(unweighted, texts[::-1])
        < 24
        < 28
        < mean_distance(fitted, texts[::-1])
    )
    assert (
        mean_distance(fitted, [replace_one_word(text, 1).upper() for text in texts]) < 4
    )


def test_saved_weights_reproduce_fingerprints_of_edge_case_texts(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(200_000, 1)]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    fingerprinter = Fingerprinter.fit(docs)
    fingerprinter.save(spark, str(tmp_path))
    actual = [
        row[0]
        for row in docs.select(
            Fingerprinter.load(spark, str(tmp_path)).of("text")
        ).collect()
    ]
    assert actual == [fingerprinter.of_text(text or "") for text in texts]
    assert actual[:3] == [0, 0, 0] and len(set(actual)) == len(EDGE_CASE_TEXTS) - 1


def test_mask_count_grows_with_row_count():
    assert [
        len(table_masks(3, count)) for count in (0, 10**6, 10**8, 10**10)
    ] == [4, 4, 10, 20]


@pytest.mark.parametrize(
    ("radius", "planned_for"), [(0, 1), (3, 1), (3, 10**10), (5, 10**6)]
)
def test_neighbour_search_matches_brute_force(spark, monkeypatch, radius, planned_for):
    monkeypatch.setattr(
        fingerprints, "table_masks", lambda *_: table_masks(radius, planned_for)
    )
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(20)] + [0] * 20
    hashes = [
        flip_random_bits(rng.choice(centres), rng.randrange(5), rng) for _ in range(400)
    ]
    schema = "fingerprint bigint, node string, n_near int"
    df = spark.createDataFrame(
        [(value, "kept", -1) for value in [*hashes, None]], schema
    )

    pairs = [
        (*pair, reference_hamming_distance(*pair))
        for pair in combinations(sorted(set(hashes)), 2)
        if reference_hamming_distance(*pair) <= radius
    ]
    assert (
        sorted(map(tuple, find_near_pairs(df, radius, tile_size=16).collect())) == pairs
    )
    expected_counts = [
        (
            value,
            "kept",
            sum(reference_hamming_distance(value, other) <= radius for other in hashes)
            - 1,
        )
        for value in sorted(hashes)
    ]
    counts_df = count_neighbours(df, radius, tile_size=16).orderBy("fingerprint")
    assert list(map(tuple, counts_df.collect())) == [
        (None, "kept", None),
        *expected_counts,
    ]


def test_empty_input_returns_no_rows(spark):
    df = spark.createDataFrame([], "fingerprint bigint")
    assert find_near_pairs(df).collect() == count_neighbours(df).collect() == []
