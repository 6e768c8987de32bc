"""Tests for multi-level fold aggregation and global sorting."""

import operator
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallyfit.operators import folds
from tallyfit.operators.folds import SUM, Fold, PythonFold, fold_all, fold_by_key
from tallyfit.operators.ordering import sort_into_ranges
from tallyfit.plans.pairs import sort_by_key
from tallyfit.sources.inline import from_range, from_rows
from tallyfit.sources.tables import read_table
from tests.support import settings, collect_tuples

PYTHON_SUM = PythonFold(0, operator.add, operator.add, "bigint")
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
parametrize_sum_folds = pytest.mark.parametrize(
    "fold", [SUM, PYTHON_SUM], ids=["native", "python"]
)


@parametrize_sum_folds
@pytest.mark.parametrize("levels", [1, 2, 3])
def test_computes_per_key_and_global_sums(spark, fold, levels):
    pairs_df = from_rows(
        spark,
        [(1, 3), (1, 2), (1, 4), (2, 3), (None, 7), (3, None)],
        "key int, value int",
        2,
    )
    assert dict(fold_by_key(pairs_df, ["key"], "value", fold, levels).collect()) == {
        1: 9,
        2: 3,
        None: 7,
        3: 0,
    }
    assert collect_tuples(
        fold_all(from_range(spark, range(1, 21), 10), "value", fold, levels)
    ) == [(210,)]


@parametrize_sum_folds
def test_empty_input_returns_initial_value(spark, fold):
    assert collect_tuples(fold_all(from_range(spark, range(0)), "value", fold)) == [
        (0,)
    ]


def test_supports_different_fold_and_merge_functions(spark):
    df = from_range(spark, range(1, 601), 300)
    sum_of_squares = Fold(0, lambda value: F.sum(value * value), F.sum)
    assert fold_all(df, "value", sum_of_squares, levels=3).first()[0] == sum(
        n * n for n in range(1, 601)
    )


def test_python_fold_supports_mutable_accumulator(spark):
    def count_remainder(counts, value):
        counts[value % 3] += 1
        return counts

    histogram = PythonFold(
        [0, 0, 0],
        count_remainder,
        lambda a, b: [x + y for x, y in zip(a, b)],
        "array<bigint>",
    )
    df = from_range(spark, range(14), 3).withColumn("even", col("value") % 2 == 0)
    assert dict(fold_by_key(df, ["even"], "value", histogram).collect()) == {
        True: [3, 2, 2],
        False: [2, 3, 2],
    }


def test_python_fold_handles_more_keys_than_max_open_states(spark, monkeypatch):
    monkeypatch.setattr(folds, "_MAX_OPEN_STATES", 5)
    df = from_range(spark, range(3000), 4).withColumn("key", col("value") % 200)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        totals = sorted(collect_tuples(fold_by_key(df, ["key"], "value", PYTHON_SUM)))
    assert totals == [(key, sum(range(key, 3000, 200))) for key in range(200)]


def assert_sorted_into_ranges(rows, pairs, ascending, n_ranges):
    row_numbers, keys, values, range_ids = zip(*rows) if rows else ((), (), (), ())
    assert Counter(zip(keys, values)) == Counter(pairs)
    assert list(row_numbers) == list(range(1, len(pairs) + 1))
    assert list(keys) == sorted(
        keys, key=lambda key: (key is not None, key), reverse=not ascending
    )
    assert list(range_ids) == sorted(range_ids) and set(range_ids) <= set(
        range(n_ranges)
    )
    assert len(set(zip(keys, range_ids))) == len(set(keys))
    for size in Counter(range_ids).values():
        assert size <= len(pairs) / n_ranges + max(Counter(keys).values())


def test_sort_by_key(spark, data_dir):
    pairs = collect_tuples(
        read_table(spark, data_dir, "keyed_pairs").select("sort_key", "pair_value")
    )
    assert_sorted_into_ranges(
        collect_tuples(sort_by_key(spark, data_dir)), pairs, ascending=True, n_ranges=4
    )


@pytest.mark.parametrize(
    ("ascending", "n_ranges"), [(True, 1), (True, 30), (False, 4), (False, 30)]
)
def test_sort_respects_direction_and_range_count(spark, odd, ascending, n_ranges):
    pairs_df = (
        read_table(spark, odd, "keyed_pairs")
        .select("sort_key", "pair_value")
        .repartition(3)
    )
    with settings(spark, NO_COALESCE_CONF):
        rows = collect_tuples(
            sort_into_ranges(pairs_df, "sort_key", ascending, n_ranges)
        )
    assert_sorted_into_ranges(rows, collect_tuples(pairs_df), ascending, n_ranges)


def test_sort_spreads_skewed_key_across_partitions(spark):
    key = when(col("value") % 2 == 0, "5000").otherwise(col("value").cast("string"))
    pairs_df = from_range(spark, range(20_000), 16).select(
        key.alias("key"), lit(1).alias("value")
    )
    with settings(spark, NO_COALESCE_CONF):
        sorted_df = sort_into_ranges(pairs_df, "key")
    assert (
        max(
            size
            for _, size in sorted_df.groupBy(spark_partition_id()).count().collect()
        )
        < 5000
    )
    assert_sorted_into_ranges(
        collect_tuples(sorted_df), collect_tuples(pairs_df), ascending=True, n_ranges=4
    )
