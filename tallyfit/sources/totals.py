"""A persistent table of per-key totals, updated incrementally by upserting one load at a time."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tallyfit.sources.inline import from_rows
from tallyfit.sources.state import State, StateLog


@dataclass(frozen=True)
class TotalsSpec:
    """The schema of a totals table, its key columns, and the aggregate function that merges each other column."""

    schema: str
    keys: Sequence[str]
    merges: Mapping[str, Callable[[str], Column]]

    def merge(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key. Null keys are treated as equal."""
        return df.groupBy(*self.keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in self.merges.items())
        )


class TotalsTable:
    """A totals table in plain Parquet, with atomic upserts whose cost is roughly proportional to the load size.

    An upsert writes a new part containing the keys of its load, compacted with any recent parts that hold no
    more loads than the new part. After n loads, a key has been rewritten at most log2(n) times and a read merges
    at most log2(n) + 1 parts. A single state record then commits the list of current parts together with the
    caller's progress, so both are updated atomically. Parts that the latest record does not reference are
    never read again; their cleanup is left to the directory's retention policy.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TotalsSpec):
        self._spark = spark
        self._folder = folder
        self._layout = spec
        self._log = StateLog(spark, f"{folder}/versions")

    @property
    def progress(self) -> State:
        """The input progress recorded by the last upsert; empty for a new table."""
        return self._log.latest["progress"] if self._log.latest else {}

    def read(self) -> DataFrame:
        """Return the current totals, one row per key."""
        parts = self._current_parts()
        if not parts:
            return from_rows(self._spark, [], self._layout.schema)
        df = self._read_parts(parts)
        return df if len(parts) == 1 else self._layout.merge(df)

    def upsert(self, updates_df: DataFrame, progress: State) -> None:
        """Merge ``updates_df`` into existing keys and insert new ones. It must have one row per key."""
        parts = self._current_parts()
        to_compact = []
        n_loads = 1
        while parts and parts[-1]["n_loads"] <= n_loads:
            to_compact.append(parts.pop())
            n_loads += to_compact[-1]["n_loads"]
        part_df = (
            self._layout.merge(updates_df.unionByName(self._read_parts(to_compact)))
            if to_compact
            else updates_df
        )
        part_name = uuid.uuid4().hex
        part_df.write.parquet(self._part_path(part_name))
        self._log.append(
            {
                "parts": [*parts, {"name": part_name, "n_loads": n_loads}],
                "progress": progress,
            }
        )

    def _current_parts(self) -> list[State]:
        return list(self._log.latest["parts"]) if self._log.latest else []

    def _part_path(self, name: str) -> str:
        return f"{self._folder}/parts/{name}"

    def _read_parts(self, parts: Sequence[State]) -> DataFrame:
        paths = [self._part_path(part["name"]) for part in parts]
        return self._spark.read.schema(self._layout.schema).parquet(*paths)
