"""Tests for the shuffle that groups line entries by bucket."""

from pathlib import Path

from tallyfit.llm import line_dedup
from tallyfit.llm.gram_buckets import gram_buckets
from tallyfit.llm.scratch import ScratchDirectory
from tests.llm.corpus import generate_text
from tests.support import settings


def test_shuffle_bytes_per_entry_are_bounded(spark):
    local_dirs = [
        Path(str(path))
        for path in spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    rows = [(node, 150, generate_text(60, node)[:150]) for node in range(1000)]
    lines = spark.createDataFrame(rows, "node bigint, length int, line string")
    [(entries, n_entries)] = gram_buckets(lines, {150: len(rows)}, 0.8, max_rows=10**6)
    before = list_shuffle_files()
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}), ScratchDirectory(
        spark
    ) as scratch_dir:
        line_dedup._Linker(
            None,
            None,
            {},
            line_dedup.LineMatching(),
            scratch_dir,
            tile_size=8,
            pass_bytes=1,
        )._meet(entries)
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - before)
        < 18 * n_entries
    )


def test_flags_hot_and_oversized_buckets_and_drops_singletons(spark):
    sizes = {1: 1, 2: 2, 3: 16, 4: 17, 5: 3}
    rows = [
        (bucket, node, 20, 0) for bucket, size in sizes.items() for node in range(size)
    ]
    entries = spark.createDataFrame(rows, ["bucket", "node", "length", "places"])
    result = line_dedup._drop_singleton_buckets(
        entries, hot=spark.createDataFrame([(5, 17)], ["bucket", "count"])
    )
    assert sorted(map(tuple, result.collect())) == [
        (*row, row[0] >= 4) for row in rows if row[0] != 1
    ]
