"""Aggregation and sorting of key-value pairs."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.catalog import command, query
from tallyfit.operators.folds import SUM, fold_all, fold_by_key
from tallyfit.operators.ordering import sort_into_ranges, write_ranges
from tallyfit.sources.files import require_paths_absent
from tallyfit.sources.tables import read_table


@command
def sort_pair_files(
    spark: SparkSession,
    input_path: str,
    key: str,
    output_path: str,
    ascending: bool = True,
    n_ranges: int = 4,
) -> DataFrame:
    """Sort Parquet rows by a key column and write them partitioned into consecutive key ranges."""
    require_paths_absent(spark, output_path)
    sorted_df = sort_into_ranges(
        spark.read.parquet(input_path), key, ascending, n_ranges
    )
    write_ranges(sorted_df, output_path)
    return sorted_df


@query
def aggregate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the values of ``keyed_pairs`` per key, using a 64-bit accumulator initialized to 0."""
    return fold_by_key(
        read_table(spark, data_dir, "keyed_pairs"), ["pair_key"], "pair_value", SUM
    )


@query
def tree_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all values of ``keyed_pairs`` using a two-level tree aggregation with an initial value of 0."""
    return fold_all(
        read_table(spark, data_dir, "keyed_pairs"), "pair_value", SUM, levels=2
    )


@query
def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Globally sort ``keyed_pairs`` by its string key, ascending, into four range partitions."""
    pairs = read_table(spark, data_dir, "keyed_pairs").select("sort_key", "pair_value")
    return sort_into_ranges(pairs, "sort_key", ascending=True, n_ranges=4)
