"""Per-key and global folds using tree aggregation with a configurable number of levels.

Each task pre-aggregates its own rows (a map-side combine), so a hot key shuffles only one state per task. This
requires the zero value to be an identity element and the merge to be associative and commutative. Null values are
ignored.
"""

import copy
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from tallyfit.functions.columns import ColumnOrName, as_column

_FAN_IN = 256
_MAX_OPEN_STATES = 100_000
_STATE_COL = "_state"
_BRANCH_COL = "_branch"


@dataclass(frozen=True)
class Fold:
    """A fold built from Spark aggregates: ``fold`` aggregates values into a state, and ``merge`` combines states."""

    zero: Any
    fold: Callable[[Column], Column]
    merge: Callable[[Column], Column]

    def fold_values(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate input values into one state per key."""
        return self._aggregate(df, keys, self.fold)

    def merge_states(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge partial states into one state per key."""
        return self._aggregate(df, keys, self.merge)

    def _aggregate(
        self, df: DataFrame, keys: Sequence[str], agg_func: Callable
    ) -> DataFrame:
        return df.groupBy(*keys).agg(
            coalesce(agg_func(col(_STATE_COL)), lit(self.zero)).alias(_STATE_COL)
        )


@dataclass(frozen=True)
class PythonFold:
    """A fold defined by the Python functions ``fold(state, value)`` and ``merge(state, state)``.

    It makes one Python call per row, so prefer :class:`Fold` unless Spark aggregates cannot express the logic.
    ``state_type`` is the Spark data type of the state.
    """

    zero: Any
    fold: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    state_type: str

    def fold_values(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate input values into one state per key."""
        return self.merge_states(self._reduce_partitions(df, keys, self.fold), keys)

    def merge_states(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge partial states into one state per key, streaming them in key order to bound memory usage."""
        partitioned_df = (
            df.repartition(*keys).sortWithinPartitions(*keys)
            if keys
            else df.repartition(1)
        )
        return self._reduce_partitions(partitioned_df, keys, self.merge)

    def _reduce_partitions(
        self, df: DataFrame, keys: Sequence[str], combine: Callable
    ) -> DataFrame:
        schema = df.select(
            *keys, lit(None).cast(self.state_type).alias(_STATE_COL)
        ).schema
        arrow_schema = to_arrow_schema(schema)
        zero = self.zero

        def to_batch(states: dict) -> pa.RecordBatch:
            return pa.record_batch(
                [*map(list, zip(*states)), list(states.values())], schema=arrow_schema
            )

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            states = {}
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    key, value = row[:-1], row[-1]
                    state = states[key] if key in states else copy.deepcopy(zero)
                    states[key] = state if value is None else combine(state, value)
                if len(states) > _MAX_OPEN_STATES:
                    # Flush all but the last key, which is the only one that can recur in sorted input.
                    last_entry = states.popitem()
                    yield to_batch(states)
                    states = dict([last_entry])
            if states:
                yield to_batch(states)

        return df.select(*keys, _STATE_COL).mapInArrow(reduce_partition, schema)


SUM = Fold(zero=0, fold=F.sum, merge=F.sum)


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    fold: Fold | PythonFold = SUM,
    levels: int = 1,
    output: str = "total",
) -> DataFrame:
    """Aggregate values with ``fold``, returning one row per key. Null is treated as a regular key.

    With one level, all partial states for a key are merged in a single task. Each additional level first reduces
    their number by a factor of 256, which helps when states are large and key cardinality is low.
    """
    if levels < 1:
        raise ValueError(f"a fold needs at least one level, got {levels}")
    states_df = df.select(*keys, as_column(value).alias(_STATE_COL))
    aggregate = fold.fold_values
    source_id = spark_partition_id()
    for level in range(levels - 1, 0, -1):
        n_branches = min(_FAN_IN**level, 2**31)
        states_df = aggregate(
            states_df.withColumn(_BRANCH_COL, source_id % n_branches),
            [*keys, _BRANCH_COL],
        )
        aggregate = fold.merge_states
        source_id = col(_BRANCH_COL)
    return aggregate(states_df, keys).withColumnRenamed(_STATE_COL, output)


def fold_all(
    df: DataFrame,
    value: ColumnOrName,
    fold: Fold | PythonFold = SUM,
    levels: int = 2,
    output: str = "total",
) -> DataFrame:
    """Aggregate all values into exactly one row, which holds the fold's zero value if there are no values."""
    null_row_df = df.sparkSession.range(1, numPartitions=1).select(lit(None))
    values_df = df.select(as_column(value).alias("value")).union(null_row_df)
    return fold_by_key(values_df, [], "value", fold, levels, output)
