"""Global sorting, row numbers and running totals without a single-partition shuffle.

Rows are sorted into range partitions (blocks) and materialized so that their block assignment is stable.
Per-block counts and sums then give the offset at which each block starts.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tallyfit.functions.columns import ColumnOrName, array_literal
from tallyfit.functions.numbers import sum_or_zero
from tallyfit.runtime import materialize

_BLOCK_COL = "_block"
_SERIAL_COL = "_serial"
_SIZE_COL = "_size"
_ORIGIN_COL = "_origin"


class _SortedBlocks:
    """Globally sorted rows, with per-block row counts and sums of the integer ``columns``."""

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        columns: Sequence[str] = (),
    ):
        index_exprs = {
            _BLOCK_COL: spark_partition_id(),
            _SERIAL_COL: monotonically_increasing_id(),
        }
        self.rows = materialize(df.orderBy(*order_by).withColumns(index_exprs))
        summaries_df = self.rows.groupBy(_BLOCK_COL).agg(
            count("*").alias(_SIZE_COL),
            F.min(_SERIAL_COL).alias(_SERIAL_COL),
            *(sum_or_zero(name).alias(name) for name in columns),
        )
        self._summaries = {
            summary[_BLOCK_COL]: summary for summary in summaries_df.collect()
        }
        self.n_blocks = max(self._summaries, default=0) + 1

    def total(self, name: str) -> int:
        return sum(self._per_block(name))

    def before_block(self, name: str) -> Column:
        return self._of_own_block(list(accumulate(self._per_block(name), initial=0)))

    def position(self) -> Column:
        return (
            self.before_block(_SIZE_COL)
            + col(_SERIAL_COL)
            - self._of_own_block(self._per_block(_SERIAL_COL))
            + 1
        )

    def _per_block(self, name: str) -> list[int]:
        return [
            self._summaries[block][name] if block in self._summaries else 0
            for block in range(self.n_blocks)
        ]

    @staticmethod
    def _of_own_block(values: Sequence[int]) -> Column:
        return array_literal(values, "bigint")[col(_BLOCK_COL)]


def with_row_numbers(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``pos``, a consecutive 1-based row number ordered by ``order_by``. Ties should be rare."""
    blocks = _SortedBlocks(df, order_by)
    return blocks.rows.withColumn("pos", blocks.position()).drop(
        _BLOCK_COL, _SERIAL_COL
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], columns: Sequence[str]
) -> DataFrame:
    """Add ``pos`` and, per integer column, ``running_<name>`` (including the current row) and ``total_<name>``."""
    blocks = _SortedBlocks(df, order_by, columns)
    window = (
        Window.partitionBy(_BLOCK_COL)
        .orderBy(_SERIAL_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_cols = {"pos": blocks.position()}
    for name in columns:
        new_cols[f"running_{name}"] = blocks.before_block(name) + coalesce(
            F.sum(name).over(window), lit(0)
        )
        new_cols[f"total_{name}"] = lit(blocks.total(name)).cast("bigint")
    return (
        blocks.rows.repartitionById(blocks.n_blocks, _BLOCK_COL)
        .withColumns(new_cols)
        .drop(_BLOCK_COL, _SERIAL_COL)
    )


def sort_into_ranges(
    df: DataFrame, sort_key: str, ascending: bool = True, n_ranges: int = 4
) -> DataFrame:
    """Sort by ``sort_key``, treating null as the smallest value, and add ``pos`` and the key range ``range_no``.

    Range boundaries are exact quantiles of the key, and equal keys fall in the same range. Ranges are only
    labels: the sort uses all shuffle partitions and splits a hot key into chunks no larger than an input
    partition. The result is sorted within and across partitions.
    """
    if n_ranges < 1:
        raise ValueError(f"there must be at least one range, got {n_ranges}")
    sort_expr = asc(sort_key) if ascending else desc(sort_key)
    blocks = _SortedBlocks(
        df.withColumn(_ORIGIN_COL, spark_partition_id()), [sort_expr, _ORIGIN_COL]
    )
    numbered_df = blocks.rows.select(blocks.position().alias("pos"), *df.columns)

    n_rows = blocks.total(_SIZE_COL)
    boundary_positions = (
        [-(-n_rows * i // n_ranges) for i in range(1, n_ranges)] if n_rows else []
    )
    key_by_position = dict(
        numbered_df.filter(col("pos").isin(boundary_positions))
        .select("pos", sort_key)
        .collect()
    )
    boundaries = [key_by_position[position] for position in boundary_positions]
    return numbered_df.withColumn(
        "range_no", _find_range_index(col(sort_key), boundaries, ascending)
    )


def write_ranges(df: DataFrame, path: str) -> None:
    """Write the result of :func:`sort_into_ranges` as Parquet, partitioned by range and sorted across files."""
    df.sortWithinPartitions("range_no", "pos").write.partitionBy("range_no").parquet(
        path
    )


def _find_range_index(
    key: Column, boundaries: Sequence[Any], ascending: bool, start_index: int = 0
) -> Column:
    """Build a binary search expression for the first range whose end boundary sorts at or after ``key``."""
    if not boundaries:
        return lit(start_index)
    mid = len(boundaries) // 2
    lhs, rhs = (lit(boundaries[mid]), key) if ascending else (key, lit(boundaries[mid]))
    is_after_mid = rhs.isNotNull() & (lhs.isNull() | (lhs < rhs))
    right_index = _find_range_index(
        key, boundaries[mid + 1 :], ascending, start_index + mid + 1
    )
    return when(is_after_mid, right_index).otherwise(
        _find_range_index(key, boundaries[:mid], ascending, start_index)
    )
