"""Tests for imputation, scaling, category indexing, feature hashing and dataset splitting."""

from collections import Counter, defaultdict
from math import nan, sqrt

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tallyfit.models.passenger_encoder import (
    FEATURES,
    PassengerEncoder,
    has_required_features,
)
from tallyfit.operators.cleaning import (
    fill_missing_values,
    compute_finite_means,
    min_max_scale,
)
from tallyfit.operators.lookup import lookup_join
from tallyfit.plans.texts import export_libsvm, hashing_tf, labelled, random_split
from tallyfit.plans.texts_sql import TOKENS_SQL
from tallyfit.runtime import BROADCAST_BYTES_KEY
from tallyfit.sources.inline import from_rows
from tallyfit.sources.libsvm import read_libsvm
from tallyfit.sources.tables import read_table
from tests.support import run_sql, settings, collect_tuples


def test_imputes_missing_values_with_mean_or_zero(spark):
    df = from_rows(
        spark,
        [(10.0, None), (None, nan), (40.0, None), (nan, None)],
        "age float, fare float",
    )
    assert collect_tuples(
        fill_missing_values(df, compute_finite_means(df, ["age", "fare"]))
    ) == [(10, 0), (25, 0), (40, 0), (25, 0)]


def test_scaling_uses_observed_min_and_max(spark):
    rows = [(-9.0, 5.0, -1e308), (-3.0, 5.0, 0.0), (-1.0, None, 1e308)]
    df = from_rows(spark, rows, "negative double, constant double, vast double")
    assert collect_tuples(min_max_scale(df, df.columns)) == [
        (0, None, 0),
        (0.75, None, 0.5),
        (1, None, 1),
    ]


def test_lookup_join_spreads_skewed_key_across_partitions(spark):
    key = when(col("id") % 2 == 0, 1).otherwise(col("id"))
    skewed_df = spark.range(40_000, numPartitions=32).select(key.alias("key"))
    lookup_df = spark.range(100).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, {BROADCAST_BYTES_KEY: "0", **shuffle_conf}):
        joined_rows = collect_tuples(
            lookup_join(skewed_df, lookup_df, ["key"]).withColumn(
                "task", spark_partition_id()
            )
        )
    assert len(joined_rows) == 40_000 and all(
        value == (-key if key < 100 else None) for key, value, _ in joined_rows
    )
    assert (
        max(Counter(partition_id for *_, partition_id in joined_rows).values()) < 8000
    )


def test_passenger_vectors_contain_features_and_categorical_metadata(spark, sample):
    passengers_df = read_table(spark, sample, "passengers_train")
    encoded_df = PassengerEncoder.fit(passengers_df).encode(
        passengers_df.filter(has_required_features())
    )
    for vector, *feature_values in encoded_df.select("features", *FEATURES).collect():
        assert vector.toArray().tolist() == feature_values
    attributes = encoded_df.schema["features"].metadata["ml_attr"]["attrs"]
    assert [attribute["idx"] for attribute in attributes["nominal"]] == [5, 6, 7, 8]


def test_each_category_is_encoded_with_a_distinct_index(spark, sample):
    passengers_df = read_table(spark, sample, "passengers_train").withColumn(
        "embarked", col("ticket")
    )
    rows = PassengerEncoder.fit(passengers_df).encode(passengers_df).collect()
    assert (
        len({row["embarked_idx"] for row in rows})
        == len({row["embarked"] for row in rows})
        > 100
    )
    assert all(row["features"][7] == row["embarked_idx"] for row in rows)


def test_hashing_tf_sums_token_counts_per_bucket(spark, data_dir):
    token_counts = Counter(
        (row["text_id"], row["token"])
        for row in run_sql(data_dir, TOKENS_SQL).to_pylist()
    )
    rows = collect_tuples(hashing_tf(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, n) for key, n in token_counts.items()
    )
    bucket_by_token = {}
    bucket_counts = defaultdict(int)
    for text_id, token, n_token, bucket, _ in rows:
        assert (
            0 <= bucket < 1000 and bucket_by_token.setdefault(token, bucket) == bucket
        )
        bucket_counts[text_id, bucket] += n_token
    assert all(
        bucket_counts[text_id, bucket] == count for text_id, _, _, bucket, count in rows
    )
    assert (
        max(Counter(bucket_by_token.values()).values(), default=0)
        <= 3 + len(bucket_by_token) / 200
    )


def test_term_counts_round_trip_through_libsvm(spark, odd, tmp_path):
    texts_df = labelled(read_table(spark, odd, "short_texts"))
    export_libsvm(texts_df, str(tmp_path / "out"))
    vocabulary = {
        index: term
        for term, index, _ in spark.read.parquet(
            str(tmp_path / "out" / "vocabulary")
        ).collect()
    }
    points = read_libsvm(spark, str(tmp_path / "out" / "lines")).collect()
    assert [point["verdict"] for point in points] == ["valid"] * texts_df.count()
    counts = [
        (
            point["label"],
            dict(zip(map(vocabulary.get, point["indices"]), point["values"])),
        )
        for point in points
    ]
    assert (1.0, {"good": 2, "day": 1}) in counts and (
        0.0,
        {"bad": 1, "news": 1},
    ) in counts


def assert_approx_proportion(values, target, expected_proportion):
    assert abs(values.count(target) - expected_proportion * len(values)) <= 2.5 * sqrt(
        len(values)
    )
