"""Tests for the lower-bound filter that skips edit distance for unrelated strings. The edited copies are synthetic."""

import random

from pyspark.sql.functions import col, levenshtein, lit

from tallyfit.llm.edit_distance import fails_segment_filter
from tests.llm.corpus import generate_text


def test_segment_filter_rejects_unrelated_lines(spark):
    line_pairs = [
        (generate_text(90, seed)[:400], generate_text(90, 100 + seed)[:400])
        for seed in range(100)
    ]
    pairs_df = spark.createDataFrame(line_pairs, ["own", "other"])
    assert pairs_df.filter(
        fails_segment_filter(col("own"), col("other"), lit(80))
    ).count() == len(line_pairs)


def test_segment_filter_keeps_pairs_within_edit_distance(spark):
    rng, rows = random.Random(1), []
    for _ in range(3000):
        original = edited = "".join(
            rng.choices("abcdefghijklmnopqrstuvwxyz é語🎉", k=rng.randrange(80))
        )
        for _ in range(rng.randrange(8)):
            position = rng.choice([0, len(edited), rng.randint(0, len(edited))])
            edited = (
                edited[:position]
                + rng.choice(["", "x", "ü"])
                + edited[position + rng.randrange(2) :]
            )
        rows += [(original, edited), (edited, original)]
    pairs_df = spark.createDataFrame(rows, ["own", "other"])
    assert pairs_df.filter(
        fails_segment_filter(col("own"), col("other"), levenshtein("own", "other"))
    ).isEmpty()
