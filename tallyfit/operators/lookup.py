"""Lookup joins against a dictionary or model table of unknown size."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tallyfit.functions.columns import array_literal
from tallyfit.functions.numbers import sum_or_zero
from tallyfit.runtime import get_broadcast_threshold

_WORD_BYTES = 8
_KEY_BUCKETS = 16_384
_SALT_COL = "_salt"


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return _WORD_BYTES + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, ArrayType):
        element_bytes = _estimate_value_bytes(
            get(value, 0), data_type.elementType
        ).cast("bigint")
        return _WORD_BYTES + element_bytes * coalesce(array_size(value), lit(0))
    if isinstance(data_type, StructType):
        return _WORD_BYTES + sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    return lit(_WORD_BYTES)


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df``.

    Supports numbers, strings, structs and arrays of equally sized elements.
    """
    return sum_or_zero(
        sum(
            _estimate_value_bytes(col(field.name), field.dataType)
            for field in df.schema
        )
    )


def estimate_table_bytes(df: DataFrame) -> int:
    """Evaluate :func:`total_bytes` on ``df``, which should be materialized or read from storage."""
    return df.agg(total_bytes(df)).first()[0]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    table_bytes: int | None = None,
) -> DataFrame:
    """Left-join ``df`` to a materialized or stored ``lookup_df`` that has one row per join key.

    The lookup table is broadcast if ``table_bytes`` (estimated when omitted) is within the broadcast threshold.
    Otherwise both sides are shuffled, and each hot key is salted in proportion to its share of the rows.
    """
    if table_bytes is None:
        table_bytes = estimate_table_bytes(lookup_df)
    if table_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(lookup_df), list(join_keys), "left")
    return salted_join(df, lookup_df, join_keys, estimate_salt_factor(df, join_keys))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salt_factor: Column
) -> DataFrame:
    """Run a salted sort-merge left join, spreading each key over ``salt_factor`` replicas of its lookup row."""
    salted_df = df.withColumn(_SALT_COL, spark_partition_id() % salt_factor)
    salted_lookup_df = lookup_df.withColumn(
        _SALT_COL, explode(sequence(lit(0), salt_factor - 1))
    )
    return salted_df.join(
        salted_lookup_df.hint("merge"), [*join_keys, _SALT_COL], "left"
    ).drop(_SALT_COL)


def estimate_salt_factor(df: DataFrame, join_keys: Sequence[str]) -> Column:
    """Estimate how many shuffle partitions each key's rows would fill, using a fixed number of hash buckets."""
    bucket = pmod(xxhash64(*join_keys), lit(_KEY_BUCKETS)).cast("int")
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    rows_per_partition = sum(bucket_counts.values()) / int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_factors = np.ones(_KEY_BUCKETS, dtype=int)
    for bucket_id, n_rows in bucket_counts.items():
        salt_factors[bucket_id] = math.ceil(n_rows / rows_per_partition)
    return array_literal(salt_factors, "int")[bucket]
