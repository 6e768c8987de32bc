"""Approximate aggregations using mergeable sketches, whose size does not depend on the row count.

Sketches are merged by two-level tree aggregation, so no task receives one from every input partition.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_merge_agg_double,
    kll_sketch_agg_bigint,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_bigint,
    kll_sketch_get_quantile_double,
    lit,
    struct,
)
from pyspark.sql.types import IntegralType

from tallyfit.functions.columns import array_literal
from tallyfit.functions.numbers import sum_or_zero
from tallyfit.operators.folds import Fold, fold_by_key
from tallyfit.runtime import materialize

# HyperLogLog with 2^15 registers has a standard error of 0.6%.
_DISTINCT_PRECISION = 15
# A KLL sketch of this size has a normalized rank error below 0.07% with 99% confidence.
_QUANTILE_SIZE = 4096
# A frequent-items sketch that tracks m items overestimates a count by at most this factor times N / m.
_FREQUENT_ERROR_FACTOR = 3.5


def _build_sketches(
    df: DataFrame, group_cols: Sequence[str], value: Column, fold: Fold
) -> DataFrame:
    """Return the exact ``n_rows`` and the merged ``sketch`` for each group."""
    fold_with_count = Fold(
        zero=None,
        fold=lambda values: struct(
            count("*").alias("n_rows"), fold.fold(values).alias("sketch")
        ),
        merge=lambda states: struct(
            F.sum(states["n_rows"]).alias("n_rows"),
            fold.merge(states["sketch"]).alias("sketch"),
        ),
    )
    return fold_by_key(
        df, group_cols, value, fold_with_count, levels=2, output="state"
    ).select(*group_cols, "state.*")


def estimate_distinct(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` and each column's approximate distinct count per group, plus a null-keyed grand total."""

    def apply_per_column(
        agg_fn: Callable[[Column], Column],
    ) -> Callable[[Column], Column]:
        return lambda fields: struct(
            *(agg_fn(fields[name]).alias(name) for name in columns)
        )

    fold = Fold(
        zero=None,
        fold=apply_per_column(
            lambda values: hll_sketch_agg(values, _DISTINCT_PRECISION)
        ),
        merge=apply_per_column(hll_union_agg),
    )
    aggs = [
        sum_or_zero("n_rows").alias("n_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(col("sketch")[name])).alias(name)
            for name in columns
        ),
    ]
    sketches_df = materialize(_build_sketches(df, [group_col], struct(*columns), fold))
    return (
        sketches_df.groupBy(group_col)
        .agg(*aggs)
        .unionByName(sketches_df.agg(*aggs), allowMissingColumns=True)
    )


def estimate_quantiles(
    df: DataFrame, group_cols: Sequence[str], column: str, probs: Sequence[float]
) -> DataFrame:
    """Return each group's non-null count ``n_rows`` and approximate ``quantiles``.

    ``quantiles`` holds one observed value per probability in ``probs``. Groups with only nulls are omitted.
    """
    if isinstance(df.schema[column].dataType, IntegralType):
        build, merge, extract = (
            kll_sketch_agg_bigint,
            kll_merge_agg_bigint,
            kll_sketch_get_quantile_bigint,
        )
    else:
        build, merge, extract = (
            kll_sketch_agg_double,
            kll_merge_agg_double,
            kll_sketch_get_quantile_double,
        )
    fold = Fold(
        None,
        lambda values: build(values, _QUANTILE_SIZE),
        lambda sketches: merge(sketches, _QUANTILE_SIZE),
    )
    sketches_df = _build_sketches(
        df.dropna(subset=[column]), group_cols, col(column), fold
    )
    return sketches_df.select(
        *group_cols,
        "n_rows",
        extract("sketch", array_literal(probs)).alias("quantiles")
    )


def estimate_frequent_items(
    df: DataFrame, column: str, min_support: float
) -> DataFrame:
    """Return the frequent non-null values of a column, with ``approx_count`` and the exact total ``n_rows``.

    Every value with a relative frequency of at least ``min_support`` is reported. Counts are never
    underestimated, and are overestimated by less than ``min_support * n_rows / 4``, which also bounds how rare
    a false positive can be.
    """
    n_tracked = lit(math.ceil(4 * _FREQUENT_ERROR_FACTOR / min_support))
    fold = Fold(
        zero=None,
        fold=lambda values: call_function("approx_top_k_accumulate", values, n_tracked),
        merge=lambda sketches: call_function(
            "approx_top_k_combine", sketches, n_tracked
        ),
    )
    # Group by a constant: Spark cannot merge these sketches without a grouping key when a partition is empty.
    non_null_df = df.dropna(subset=[column]).withColumn("_all", lit(True))
    max_candidates = lit(math.ceil(2 / min_support))
    top_items = call_function("approx_top_k_estimate", col("sketch"), max_candidates)
    return (
        _build_sketches(non_null_df, ["_all"], col(column), fold)
        .select(inline(top_items).alias(column, "approx_count"), "n_rows")
        .filter(col("approx_count") / col("n_rows") >= min_support)
    )
