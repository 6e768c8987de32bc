"""Reshard a table to a new shard count or new shard sizes while minimizing data movement and file rewrites.

A shard is a list of Parquet files, and a layout lists the files of all shards. A minimum-cost flow determines how
many bytes move from each source shard to each target shard. Each transfer is a contiguous block of rows, so most
files are reassigned with a metadata-only change. Files that span a block boundary are rewritten, and their smallest
rows are used to correct the imbalance caused by large rows at the boundaries. Existing files are never modified or
deleted, so the source layout remains valid.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyfit.functions.columns import ColumnOrName, array_literal
from tallyfit.llm.documents import join_classes
from tallyfit.llm.flow import Transfer, plan_transfers
from tallyfit.llm.ranges import range_index
from tallyfit.llm.scratch import ScratchDirectory
from tallyfit.operators.lookup import lookup_join, total_bytes
from tallyfit.operators.ordering import with_running_totals
from tallyfit.runtime import get_broadcast_threshold
from tallyfit.sources import files
from tallyfit.sources.inline import from_rows

_POSITION_KEY = ("shard", "slot")
_LARGEST_GROUP_SHARE = 0.01
_MAX_OPEN_FILES = 16
_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES,
    # A task holds both reader and writer buffers, so use a smaller read batch to limit memory usage.
    "spark.sql.parquet.columnarReaderBatchSize": 128,
}


class ShardFile(NamedTuple):
    """Metadata for one file in a shard."""

    shard: int
    uri: str
    n_rows: int


@dataclass(frozen=True)
class ShardLayout:
    """A table's schema and file manifest. Rows within a shard follow the listed file order."""

    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> Self:
        """Build a layout from a Parquet table, with one shard per non-empty file, ordered by file name.

        Partitioned tables are rejected because partition values exist only in directory names and would be lost.
        """
        df = spark.read.option("recursiveFileLookup", True).parquet(path)
        if any(
            uri.rpartition("/")[0].count("=") > path.count("=")
            for uri in df.inputFiles()
        ):
            raise ValueError(f"{path} is partitioned; reshard each partition by itself")
        return cls(
            df.schema,
            tuple(
                ShardFile(shard_id, *file)
                for shard_id, file in enumerate(_count_by_file(df))
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the layout that :func:`reshard` wrote to ``path``."""
        manifest = files.read_json(spark, f"{path}/layout.json")
        return cls(
            StructType.fromJson(manifest["schema"]),
            tuple(ShardFile(*file) for file in manifest["files"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically write the layout to a single file."""
        files.write_json(
            spark,
            f"{path}/layout.json",
            {"schema": self.schema.jsonValue(), "files": self.files},
        )

    def read(
        self, spark: SparkSession, file_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read each record as a ``row`` struct with its ``shard``, zero-based ``slot`` in that shard, and ``file``.

        A file's id is its index in the layout. Pass ``file_ids`` to read a subset of the files.
        """
        offsets, entries = Counter(), []
        for file_id, file in enumerate(self.files):
            entries.append((file.uri, file_id, file.shard, offsets[file.shard]))
            offsets[file.shard] += file.n_rows
        entries = (
            entries if file_ids is None else [entries[file_id] for file_id in file_ids]
        )
        df = spark.read.schema(self.schema).parquet(
            *(_escape_glob_path(uri) for uri, *_ in entries)
        )
        rows_df = df.select(struct("*").alias("row"), *_origin(df))
        manifest_df = from_rows(
            spark, entries, "uri string, file int, shard int, first_slot bigint"
        )
        joined_df = lookup_join(
            rows_df,
            manifest_df,
            ["uri"],
            table_bytes=sum(len(uri) + 32 for uri, *_ in entries),
        )
        return joined_df.select(
            "row", "shard", (col("first_slot") + col("row_index")).alias("slot"), "file"
        )


def reshard(
    spark: SparkSession,
    source: ShardLayout,
    shards: int | Sequence[int],
    output_dir: str,
    row_size: Column,
    *,
    keep_together: Column | None = None,
    zones: Mapping[int, str] | None = None,
) -> ShardLayout:
    """Reshard ``source`` and write the changed files and the new layout to ``output_dir``, which must not exist.

    ``shards`` is either the number of equal-sized shards or the capacity of each shard in bytes. ``row_size`` computes
    a row's size in bytes from its columns; null and negative sizes count as 0. Rows are never split, so a shard may
    deviate from its capacity by a few small rows. For ``zones``, see :func:`tallyfit.llm.flow.plan_transfers`.

    Rows with the same ``keep_together`` key (including null) are co-located with the first row of their group, and the
    plan has minimum cost under that constraint. To avoid skew, a group larger than both the largest row and 1% of a
    shard is distributed as individual rows.

    All rows, including duplicates, are preserved unchanged regardless of column names or values. Small inputs may
    leave some shards empty, and empty input produces a layout with no files. The layout is written last, so an
    interrupted run does not commit one.
    """
    n_shards = shards if isinstance(shards, int) else len(shards)
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    files.require_paths_absent(spark, output_dir)
    with ScratchDirectory(spark) as scratch:
        sizes_df = scratch.store(
            _compute_row_sizes(source.read(spark), row_size, keep_together)
        )
        grouped_df = scratch.store(_with_leaders(sizes_df, n_shards, scratch))
        units_df = grouped_df.filter("leader IS NULL").drop("leader")
        blocks_df = scratch.store(
            _assign_targets(units_df, ["shard", "slot"], shards, zones)
        )
        balanced_df = scratch.store(
            _rebalance(blocks_df, shards, zones).select(
                *_POSITION_KEY, "file", "target"
            )
        )
        block_id, default_target = _target_by_position(blocks_df)
        targets_df = balanced_df.unionByName(
            scratch.store(
                _assign_follower_targets(
                    grouped_df.filter("leader IS NOT NULL"), balanced_df, default_target
                )
            )
        )

        target_ranges = (
            targets_df.groupBy("file").agg(F.min("target"), F.max("target")).collect()
        )
        reused_files = [
            source.files[file]._replace(shard=low)
            for file, low, high in sorted(target_ranges)
            if low == high
        ]
        split_file_ids = sorted(
            file for file, low, high in target_ranges if low != high
        )
        rewritten_files = []
        if split_file_ids:
            # Most targets can be derived from row position, so join the full rows only against the overrides.
            overrides_df = scratch.store(
                targets_df.filter(col("target") != default_target)
            )
            routing_cols = {
                "is_stray": col("target").isNotNull(),
                "target": coalesce("target", default_target),
            }
            for file_batch, n_bytes in _batch_files_for_broadcast(
                split_file_ids, overrides_df
            ):
                batch_df = source.read(spark, file_batch).withColumn(
                    "serial", monotonically_increasing_id()
                )
                batch_overrides_df = overrides_df.filter(
                    col("file").isin(file_batch)
                ).drop("file")
                routed_df = lookup_join(
                    batch_df, batch_overrides_df, _POSITION_KEY, n_bytes
                ).withColumns(routing_cols)
                if keep_together is None:
                    _write_partitioned(routed_df, output_dir, shard="target")
                elif n_bytes <= get_broadcast_threshold(spark):
                    _write_in_runs(
                        routed_df,
                        _find_runs(batch_df, block_id, default_target),
                        output_dir,
                    )
                else:
                    _write_partitioned(
                        routed_df.hint("rebalance", "target"),
                        output_dir,
                        shard="target",
                    )
            rewritten_files = _list_written_files(spark, source.schema, output_dir)
    layout = replace(
        source,
        files=tuple(
            sorted(reused_files + rewritten_files, key=lambda file: file.shard)
        ),
    )
    layout.save(spark, output_dir)
    return layout


def _origin(df: DataFrame) -> list[Column]:
    metadata = df.metadataColumn("_metadata")
    return [
        metadata["file_path"].alias("uri"),
        metadata["row_index"].alias("row_index"),
    ]


def _count_by_file(df: DataFrame) -> list[tuple[str, int]]:
    return sorted(
        map(tuple, df.select(_origin(df)[0]).groupBy("uri").count().collect())
    )


def _escape_glob_path(uri: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _unused_name(name: str, schema: StructType) -> str:
    existing_names = {field.lower() for field in schema.names}
    while name in existing_names:
        name += "_"
    return name


def _compute_row_sizes(
    df: DataFrame, row_size: Column, keep_together: Column | None
) -> DataFrame:
    """Return each row's position, ``size`` and ``group`` hash. A hash collision only co-locates the groups."""
    position_col = _unused_name("place", df.schema["row"].dataType)
    sizes_df = df.select(
        struct(*_POSITION_KEY, "file").alias(position_col), "row.*"
    ).select(
        col(position_col).alias("place"),
        greatest(row_size.cast("bigint"), lit(0)).alias("size"),
        xxhash64(col(position_col) if keep_together is None else keep_together).alias(
            "group"
        ),
    )
    return sizes_df.select("place.*", "size", "group")


def _with_leaders(df: DataFrame, n_shards: int, scratch: ScratchDirectory) -> DataFrame:
    """Add ``leader``, the position and file of a co-located group's first row, and set ``size`` to the group total.

    ``leader`` is null for the first row itself and for rows that are assigned individually.
    """
    max_row_size, total_size = df.agg(F.max("size"), F.sum("size")).first()
    max_group_size = max(
        max_row_size or 0, _LARGEST_GROUP_SHARE * (total_size or 0) / n_shards
    )
    position = struct(*_POSITION_KEY, "file")
    is_colocated = (count("*") > 1) & (F.sum("size") <= max_group_size)
    groups_df = df.groupBy("group").agg(
        F.min(position).alias("leader"),
        F.sum("size").alias("total"),
        is_colocated.alias("is_led"),
    )
    members_df = join_classes(df, scratch.store(groups_df.filter("is_led")), "group")
    leader = when(col("leader") != position, col("leader"))
    return members_df.select(
        *_POSITION_KEY,
        "file",
        coalesce("total", "size").alias("size"),
        leader.alias("leader"),
    )


def _assign_targets(
    units_df: DataFrame,
    order_by: Sequence[ColumnOrName],
    shards: int | Sequence[int],
    zones: Mapping[int, str] | None,
) -> DataFrame:
    """Assign a ``transfer`` and ``target`` shard to each unit (a single row or a co-located group).

    The first ``order_by`` column must be the unit's current shard. Units and transfers are both ordered by that
    shard, and each unit is assigned to the transfer whose byte range contains its midpoint.
    """
    shard_sizes = dict(units_df.groupBy(order_by[0]).sum("size").collect())
    if isinstance(shards, int):
        base_size, remainder = divmod(sum(shard_sizes.values()), shards)
        shards = [base_size + (shard < remainder) for shard in range(shards)]
    transfers = plan_transfers(shard_sizes, shards, zones) or [Transfer(0, 0, 0)]
    byte_offsets = [
        (start,)
        for start in accumulate(
            (transfer.n_bytes for transfer in transfers[:-1]), initial=0
        )
    ]
    midpoint = col("running_size") - shiftright(col("size") + 1, 1)
    assigned_df = with_running_totals(units_df, order_by, ["size"]).withColumn(
        "transfer", range_index(byte_offsets, midpoint)
    )
    target = array_literal([transfer.target for transfer in transfers], "int")[
        col("transfer")
    ]
    return assigned_df.select(
        *_POSITION_KEY, "file", "size", "transfer", target.alias("target")
    )


def _rebalance(
    blocks_df: DataFrame, shards: int | Sequence[int], zones: Mapping[int, str] | None
) -> DataFrame:
    """Reduce residual skew with a second min-cost flow that moves the smallest units of already split files."""
    split_flags_df = blocks_df.groupBy("file").agg(
        (F.min("target") != F.max("target")).alias("is_cut")
    )
    flagged_df = blocks_df.join(split_flags_df, "file")
    assigned_df = _assign_targets(
        flagged_df, ["target", "is_cut", desc("size"), *_POSITION_KEY], shards, zones
    )
    movable_df = assigned_df.join(split_flags_df.filter("is_cut"), "file", "semi")
    return movable_df.unionByName(flagged_df.filter("NOT is_cut").drop("is_cut"))


def _target_by_position(blocks_df: DataFrame) -> tuple[Column, Column]:
    """Return expressions for the index and target shard of the block that contains a row's position."""
    starts_df = blocks_df.groupBy("transfer", "target").agg(
        F.min(struct(*_POSITION_KEY))
    )
    _, targets, start_positions = zip(
        *sorted(starts_df.collect() or [(0, 0, (0, 0))]), strict=True
    )
    block_id = range_index(start_positions, *map(col, _POSITION_KEY))
    return block_id, array_literal(targets, "int")[block_id]


def _assign_follower_targets(
    followers_df: DataFrame, balanced_df: DataFrame, default_target: Column
) -> DataFrame:
    """Assign each follower its leader's ``target``, derived from the leader's position unless rebalancing moved it."""
    moved_df = balanced_df.filter(col("target") != default_target)
    keyed_df = followers_df.select(
        struct(*_POSITION_KEY, "file").alias("own"), "leader.shard", "leader.slot"
    )
    return keyed_df.join(moved_df, list(_POSITION_KEY), "left").select(
        "own.*", coalesce("target", default_target).alias("target")
    )


def _batch_files_for_broadcast(
    file_ids: Sequence[int], overrides_df: DataFrame
) -> list[tuple[list[int], int]]:
    """Batch files so their target overrides can be broadcast, and return each batch with its overrides' byte size.

    Files whose overrides alone exceed the broadcast threshold go in a final batch, which requires a shuffle join.
    """
    threshold = get_broadcast_threshold(overrides_df.sparkSession)
    sizes = Counter(
        dict(
            overrides_df.groupBy("file")
            .agg(total_bytes(overrides_df.drop("file")))
            .collect()
        )
    )
    batches = [[]]
    oversized = []
    remaining_bytes = threshold
    for file_id in file_ids:
        if sizes[file_id] > threshold:
            oversized.append(file_id)
            continue
        if sizes[file_id] > remaining_bytes:
            batches.append([])
            remaining_bytes = threshold
        batches[-1].append(file_id)
        remaining_bytes -= sizes[file_id]
    return [
        (batch, sum(sizes[file_id] for file_id in batch))
        for batch in [*batches, oversized]
        if batch
    ]


def _find_runs(df: DataFrame, block_id: Column, default_target: Column) -> list[Row]:
    """Collect each run (the rows of a block read by one task from one file) with its first ``serial`` as ``start``."""
    runs = df.groupBy(
        spark_partition_id().alias("task"),
        "file",
        block_id.alias("block"),
        default_target.alias("target"),
    )
    return runs.agg(F.min("serial").alias("start")).collect()


def _write_in_runs(df: DataFrame, runs: Sequence[Row], output_dir: str) -> None:
    """Write each run from the task that reads it, shuffling only the rows with a target override.

    Overridden rows are spread across all shards, so without a shuffle every task would write a tiny file to each
    shard. They are placed after the preceding run in their target shard, which preserves the shard's read order.
    ``serial`` affects only that order, never whether a row is written or to which shard.
    """
    # Many runs in one task would produce small files and need a buffer each, so shuffle all rows of those files.
    runs_per_task = Counter(run.task for run in runs)
    fragmented_files = {
        run.file for run in runs if runs_per_task[run.task] >= _MAX_OPEN_FILES
    }
    run_starts = sorted(
        (run.target, run.start) for run in runs if run.file not in fragmented_files
    )

    # Run 0 holds overridden rows that have no preceding run.
    df = df.withColumn(
        "run", range_index([(-1, 0), *run_starts], col("target"), col("serial"))
    )
    needs_shuffle = col("is_stray") | col("file").isin(fragmented_files)
    shuffled_df = df.filter(needs_shuffle).hint("rebalance", "target")
    output_df = (
        df.filter(~needs_shuffle).unionByName(shuffled_df)
        if run_starts
        else shuffled_df
    )
    with _concurrent_writers(df.sparkSession):
        _write_partitioned(output_df, output_dir, shard="target", run="run")


@contextmanager
def _concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so a task can write a few partitions without sorting first."""
    original_conf = {name: spark.conf.get(name) for name in _WRITE_SETTINGS}
    for name, value in _WRITE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _write_partitioned(df: DataFrame, output_dir: str, **partition_cols: str) -> None:
    """Append each ``row`` to ``output_dir``, partitioned by ``partition_cols`` (partition name to source column)."""
    partition_keys = {
        _unused_name(name, df.schema["row"].dataType): column
        for name, column in partition_cols.items()
    }
    output_df = df.select(
        *(col(column).alias(name) for name, column in partition_keys.items()), "row.*"
    )
    output_df.write.partitionBy(*partition_keys).parquet(
        f"{output_dir}/files", mode="append"
    )


def _list_written_files(
    spark: SparkSession, schema: StructType, output_dir: str
) -> list[ShardFile]:
    """List the files in ``output_dir``, ordered by partition values and then by task."""

    def parse_partition_values(uri: str) -> list[int]:
        return [
            int(value) for value in re.findall(r"=(\d+)/", uri.rpartition("/files/")[2])
        ]

    written_df = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(f"{output_dir}/files")
    )
    shard_files = [
        ShardFile(parse_partition_values(uri)[0], uri, n_rows)
        for uri, n_rows in _count_by_file(written_df)
    ]
    return sorted(
        shard_files, key=lambda file: (parse_partition_values(file.uri), file.uri)
    )
