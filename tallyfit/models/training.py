"""Helpers for partitioning and validating training data for iterative estimators."""

import math

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, lit, spark_partition_id

from tallyfit.runtime import count_cores, count_partitions, materialize

_MIN_ROWS_PER_TASK = 20_000
_MAX_TASK_BYTES = 256 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 256
_BIN_BYTES = 4
_MIN_ROWS_TO_BOOTSTRAP = 12
_MAX_CONCURRENT_FITS = 8
# A fit spends much of its time between stages, so each core needs several queued tasks to stay busy.
_TASKS_PER_CORE = 4


def estimate_required_partitions(df: DataFrame, feature_bytes: Column) -> int | None:
    """Estimate the partition count needed to stay within the task size limit. Return None if no partition exceeds it.

    Spark sizes partitions by compressed input, but the derived features can be a hundred times larger.
    """
    sizes_df = df.groupBy(spark_partition_id()).agg(
        F.sum(feature_bytes + _ROW_OVERHEAD_BYTES).alias("load")
    )
    max_bytes, total_bytes = sizes_df.agg(F.max("load"), F.sum("load")).first()
    if max_bytes is None or max_bytes <= _MAX_TASK_BYTES:
        return None
    return max(
        count_cores(df.sparkSession), math.ceil(2 * total_bytes / _MAX_TASK_BYTES)
    )


def repartition_for_training(
    df: DataFrame, n_rows: int | None = None, width: int = 0
) -> DataFrame:
    """Repartition a materialized DataFrame to use the available cores without creating tiny partitions.

    Partition size also stays bounded as the data grows. For wide feature vectors, pass the feature count as
    ``width``: tree estimators store a bin index for every feature, even when the vectors are sparse.
    """
    n_rows = df.count() if n_rows is None else n_rows
    max_partitions = max(1, math.ceil(n_rows / _MIN_ROWS_PER_TASK))
    may_exceed_limit = (
        max_partitions > 1
        and n_rows * (_BIN_BYTES * width + _ROW_OVERHEAD_BYTES) > _MAX_TASK_BYTES
    )
    if may_exceed_limit and (
        required_partitions := estimate_required_partitions(df, lit(_BIN_BYTES * width))
    ):
        return materialize(df.repartition(min(required_partitions, max_partitions)))
    current_partitions = count_partitions(df)
    if current_partitions > max_partitions:
        return df.coalesce(max_partitions)
    target_partitions = min(max_partitions, count_cores(df.sparkSession))
    return (
        materialize(df.repartition(target_partitions))
        if target_partitions >= 2 * current_partitions
        else df
    )


def get_fit_parallelism(df: DataFrame) -> int:
    """Return the number of concurrent fits on a materialized DataFrame needed to keep all cores busy."""
    target_tasks = _TASKS_PER_CORE * count_cores(df.sparkSession)
    return min(
        math.ceil(target_tasks / max(count_partitions(df), 1)), _MAX_CONCURRENT_FITS
    )


def require_non_empty(df: DataFrame, count_limit: int = 1) -> int:
    """Return the row count capped at ``count_limit``. Raise ``ValueError`` if the training set is empty."""
    n_rows = len(df.select(lit(1)).take(count_limit))
    if n_rows == 0:
        raise ValueError("there are no rows to train on")
    return n_rows


def fit_tree_model(estimator: Estimator, df: DataFrame) -> Model:
    """Fit an MLlib tree estimator, ensuring it can distinguish all categories in ``features``.

    MLlib requires at least as many bins and rows as a feature has categories. If needed, ``maxBins`` is increased
    and the data is padded with zero-weight rows, which do not affect any split or leaf. Bootstrapping is disabled
    for very small datasets, since a tree could receive an empty sample.
    """
    nominal_attrs = (
        df.schema["features"]
        .metadata.get("ml_attr", {})
        .get("attrs", {})
        .get("nominal", [])
    )
    n_categories = max([2, *(attribute["num_vals"] for attribute in nominal_attrs)])
    params = {estimator.maxBins: max(estimator.getMaxBins(), n_categories)}
    df = df.select("features", "label")
    n_rows = require_non_empty(df, max(n_categories, _MIN_ROWS_TO_BOOTSTRAP))
    if n_rows < _MIN_ROWS_TO_BOOTSTRAP and estimator.hasParam("bootstrap"):
        params[estimator.bootstrap] = False
    if (n_missing := n_categories - n_rows) > 0:
        zeros = array_to_vector(array_repeat(lit(0.0), len(df.first()["features"])))
        padding_df = df.sparkSession.range(n_missing, numPartitions=1).select(
            zeros, lit(0.0), lit(0.0)
        )
        df = df.withColumn("weight", lit(1.0)).union(padding_df)
        params[estimator.weightCol] = "weight"
    return estimator.fit(df, params)


def validate_cluster_count(k: int) -> None:
    """Raise ``ValueError`` if the number of clusters is less than 1."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
