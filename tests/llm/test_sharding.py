"""Tests for transfer plans against a brute-force reference, and for lossless resharding."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, octet_length

from tallyfit.llm.flow import FlowNetwork, plan_transfers
from tallyfit.llm.queries import shard_assignments, stored_bytes
from tallyfit.llm.sharding import ShardLayout, reshard
from tallyfit.runtime import BROADCAST_BYTES_KEY
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def build_shard_layout(spark, directory, *tables) -> ShardLayout:
    for index, table in enumerate(tables):
        table.coalesce(1).write.parquet(f"{directory}/{index:02}")
    return ShardLayout.of_table(spark, str(directory))


def read_shard_contents(spark, layout: ShardLayout) -> dict[int, list]:
    shards = defaultdict(list)
    for record in layout.read(spark).orderBy("shard", "slot").collect():
        assert record.slot == len(shards[record.shard])
        shards[record.shard].append(record.row)
    return shards


def get_shuffle_write_metric(spark, unit: str) -> int:
    """Return the local session's cumulative shuffle write in ``Bytes`` or ``Records``."""
    executor = spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    return executor.metricRegistry().getCounters()[f"shuffle{unit}Written"].getCount()


def make_tables_with_duplicates(spark, row_counts, n_words: int) -> list:
    """Build tables with the given row counts, with every 20th text duplicated across tables."""
    seeds = [
        [1000 * file + row if row % 20 else row for row in range(n_rows)]
        for file, n_rows in enumerate(row_counts)
    ]
    return [
        documents(spark, [(seed, generate_text(n_words, seed)) for seed in table_seeds])
        for table_seeds in seeds
    ]


def test_flow_is_rerouted_when_cheaper():
    network = FlowNetwork()
    for tail, head, cost in ("sa0", "sb0", "ax1", "ay2", "bx2", "by9", "xt0", "yt0"):
        network.add(tail, head, 1, int(cost))
    assert sorted("".join(path) for path, _ in network.solve("s", "t")) == [
        "ayt",
        "bxt",
    ]


@settings(database=None, deadline=None, max_examples=60)
@given(
    *[
        st.lists(st.integers(0, max_value), min_size=1, max_size=size)
        for max_value, size in ((2, 3), (4, 4), (1, 4))
    ]
)
def test_plan_cost_matches_brute_force_optimum(sizes, capacities, zone_list):
    assume(sum(sizes) <= sum(capacities))
    zones = dict(enumerate(zone_list))
    sources = [shard for shard, size in enumerate(sizes) for _ in range(size)]

    def cost(targets) -> tuple:
        overflow = any(
            count > capacities[shard] for shard, count in Counter(targets).items()
        )
        moves = [
            (old, new) for old, new in zip(sources, targets, strict=True) if old != new
        ]
        return (
            overflow,
            len(moves),
            sum(zones.get(old) != zones.get(new) for old, new in moves),
        )

    transfers = plan_transfers(dict(enumerate(sizes)), capacities, zones)
    planned = [
        transfer.target for transfer in transfers for _ in range(transfer.n_bytes)
    ]
    assert cost(planned) == min(
        map(cost, product(range(len(capacities)), repeat=len(sources)))
    )


def test_transfer_count_is_linear_in_shard_count():
    transfers = plan_transfers(
        {shard: 900 + shard % 200 for shard in range(20_000)}, [800] * 25_000
    )
    assert len(transfers) < 20_000 + 25_000


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="do not fit"):
        plan_transfers({0: 3}, [1, 1])


def test_only_split_files_are_rewritten_when_shard_count_changes(spark, tmp_path):
    tables = [
        documents(spark, [(10 * file + row, "text") for row in range(10)])
        for file in range(6)
    ]
    size = stored_bytes(col("text"))
    old = build_shard_layout(spark, tmp_path / "old", *tables)
    merged = reshard(spark, old, 3, f"{tmp_path}/three", size)
    assert {file.uri for file in merged.files} == {file.uri for file in old.files}

    expanded = reshard(
        spark, ShardLayout.load(spark, f"{tmp_path}/three"), 4, f"{tmp_path}/four", size
    )
    before = read_shard_contents(spark, merged)
    after = read_shard_contents(spark, expanded)
    assert [len(rows) for rows in after.values()] == [15] * 4
    assert all(set(after[shard]) <= set(before[shard]) for shard in range(3))
    assert sorted(row.doc_id for rows in after.values() for row in rows) == list(
        range(60)
    )
    assert (
        len({file.uri for file in expanded.files} & {file.uri for file in old.files})
        == 3
    )
    with pytest.raises(FileExistsError):
        reshard(spark, expanded, 5, f"{tmp_path}/four", size)


def test_preserves_edge_case_rows_and_splits_only_hot_key_group(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (3, "a"),
        *((doc_id, generate_text(30, 0)) for doc_id in range(100, 200)),
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            rows + [(doc_id, generate_text(60, doc_id)) for doc_id in range(200, 300)],
        )
    )
    old = build_shard_layout(
        spark,
        tmp_path / "old files 100%",
        docs,
        docs.filter("doc_id < 150"),
        docs.limit(0),
    )
    new = reshard(
        spark,
        old,
        7,
        f"{tmp_path}/new",
        octet_length("text"),
        keep_together=col("text"),
    )
    before = read_shard_contents(spark, old)
    after = read_shard_contents(spark, new)
    assert Counter(sum(after.values(), [])) == Counter(sum(before.values(), []))

    sizes = [
        sum(len((row.text or "").encode()) for row in shard_rows)
        for shard_rows in after.values()
    ]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 2 * 5000
    shards_per_text = Counter(
        text
        for shard_rows in after.values()
        for text in {row.text for row in shard_rows}
    )
    assert {text for text, count in shards_per_text.items() if count > 1} - {
        "x" * 5000
    } == {generate_text(30, 0)}


# The small broadcast limit fits the file list and the individually relocated rows of one file, but not those of two.
@pytest.mark.parametrize(
    "limit", [{}, {BROADCAST_BYTES_KEY: "1800"}], ids=["at once", "in portions"]
)
def test_texts_that_stay_in_their_block_are_not_shuffled(spark, tmp_path, limit):
    old = build_shard_layout(
        spark, tmp_path / "old", *make_tables_with_duplicates(spark, [1000] * 4, 400)
    )
    before = get_shuffle_write_metric(spark, "Bytes")
    with support.settings(spark, limit):
        new = reshard(
            spark, old, 2, f"{tmp_path}/new", lit(1), keep_together=col("text")
        )
    input_bytes = sum(
        path.stat().st_size for path in (tmp_path / "old").glob("*/*.parquet")
    )
    assert 0 < get_shuffle_write_metric(spark, "Bytes") - before < 0.2 * input_bytes

    first, second = read_shard_contents(spark, new).values()
    assert Counter(first + second) == Counter(
        sum(read_shard_contents(spark, old).values(), [])
    )
    assert len(first) == len(second) and not {row.text for row in first} & {
        row.text for row in second
    }


@pytest.mark.parametrize("n_shards", [3, 20])
def test_preserves_order_of_edge_case_rows_and_duplicates(spark, tmp_path, n_shards):
    edge_cases = [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, "a")]
    rows = [
        *edge_cases,
        *((doc_id, generate_text(40, doc_id % 570)) for doc_id in range(600)),
        *edge_cases,
    ]
    indexed_df = spark.createDataFrame(
        [(*row, index) for index, row in enumerate(rows)],
        "doc_id long, text string, run int",
    )
    old = build_shard_layout(spark, tmp_path / "old", indexed_df)
    new = reshard(
        spark,
        old,
        n_shards,
        f"{tmp_path}/day=7",
        stored_bytes(col("text")),
        keep_together=col("text"),
    )
    after = read_shard_contents(spark, new)
    assert list(after) == list(range(n_shards))
    assert all(
        shard_rows == sorted(shard_rows, key=lambda row: row.run)
        for shard_rows in after.values()
    )
    assert (
        sorted(sum(after.values(), []), key=lambda row: row.run) == indexed_df.collect()
    )
    assert (
        len(
            {
                shard
                for shard, shard_rows in after.items()
                for row in shard_rows
                if row.text is None
            }
        )
        == 1
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_preserves_order_of_file_starting_with_duplicate(spark, tmp_path):
    # The third shard receives the last rows of both files, plus duplicates from the start of the second file.
    duplicate_of = {400: 398, 410: 399}
    rows = [
        (doc_id, generate_text(10, duplicate_of.get(doc_id, doc_id)))
        for doc_id in range(800)
    ]
    old = build_shard_layout(
        spark,
        tmp_path / "old",
        documents(spark, rows[:400]),
        documents(spark, rows[400:]),
    )
    new = reshard(spark, old, 3, f"{tmp_path}/new", lit(1), keep_together=col("text"))
    second_file_ids = [
        row.doc_id for row in read_shard_contents(spark, new)[2] if row.doc_id >= 400
    ]
    assert second_file_ids[:2] == [400, 410] and second_file_ids == sorted(
        second_file_ids
    )


def test_writes_file_whose_relocated_rows_exceed_broadcast_limit(spark, tmp_path):
    first, second = make_tables_with_duplicates(spark, [400, 400], 20)
    old = build_shard_layout(
        spark, tmp_path / "old", first, second, first.union(second)
    )
    expected = read_shard_contents(
        spark,
        reshard(spark, old, 3, f"{tmp_path}/free", lit(1), keep_together=col("text")),
    )
    with support.settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        actual = read_shard_contents(
            spark,
            reshard(
                spark, old, 3, f"{tmp_path}/limited", lit(1), keep_together=col("text")
            ),
        )
    assert list(map(Counter, actual.values())) == list(map(Counter, expected.values()))


def test_relocated_rows_do_not_create_one_file_per_task_per_shard(spark, tmp_path):
    n_shards = 30
    # Each pair of files shares one text.
    rows = [
        (row, str(sorted([file, row])))
        for file in range(n_shards)
        for row in range(200)
    ]
    documents(spark, rows).coalesce(1).write.option("maxRecordsPerFile", 200).parquet(
        f"{tmp_path}/old"
    )
    old = ShardLayout.of_table(spark, f"{tmp_path}/old")
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        new = reshard(
            spark, old, n_shards, f"{tmp_path}/new", lit(1), keep_together=col("text")
        )
    max_runs = len(old.files) + 2 * n_shards
    assert len(new.files) <= 2 * max_runs + n_shards < n_shards * (n_shards - 1) / 2


def test_planning_shuffles_unique_rows_only_a_few_times(spark, tmp_path):
    old = build_shard_layout(
        spark, tmp_path / "old", *make_tables_with_duplicates(spark, [1000] * 2, 5)
    )
    before = get_shuffle_write_metric(spark, "Records")
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        reshard(spark, old, 3, f"{tmp_path}/new", lit(1), keep_together=col("text"))
    assert get_shuffle_write_metric(spark, "Records") - before < 12 * 2000


def test_empty_input_produces_no_files(spark, tmp_path):
    old = build_shard_layout(spark, tmp_path / "old", documents(spark, []))
    new = reshard(spark, old, 3, f"{tmp_path}/new", lit(1), keep_together=col("text"))
    assert new.files == () and new.read(spark).collect() == []


def test_rejects_partitioned_table(spark, tmp_path):
    documents(spark, [(1, "text")]).write.partitionBy("doc_id").parquet(
        f"{tmp_path}/table"
    )
    with pytest.raises(ValueError, match="partitioned"):
        ShardLayout.of_table(spark, f"{tmp_path}/table")


def test_sample_is_split_into_forty_balanced_shards(spark, sample):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_sample_rows(sample, "documents")
    }
    rows = shard_assignments(spark, sample).collect()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == sorted(
        expected
    )
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(40)]
    assert sizes == pytest.approx([sum(sizes) / 40] * 40, rel=0.06)
