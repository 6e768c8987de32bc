"""Tests for reading and writing files and persisted state."""

import csv
import random
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfit.plans.passenger_files import load_passenger_files, scan_csv
from tallyfit.runtime import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    scratch_path,
    get_shared_dir,
)
from tallyfit.sources import files
from tallyfit.sources.csv import read_csv, write_csv
from tallyfit.sources.inline import from_rows
from tallyfit.sources.libsvm import get_max_feature_index, read_libsvm, with_features
from tallyfit.sources.tables import read_spread_table
from tallyfit.sources.totals import TotalsSpec, TotalsTable
from tallyfit.sources.verdicts import materialize_valid_lines, filter_valid_lines
from tests.odd_tables import CSV_LINES
from tests.support import make_line_rows, sample_dir, collect_tuples, write_tables

LAYOUT = TotalsSpec(
    "key string, n bigint, last int", ["key"], {"n": F.sum, "last": F.max}
)


def test_read_spread_table_repartitions_only_when_needed(spark, tmp_path):
    assert (
        read_spread_table(
            spark, sample_dir("sf0.1"), "access_log"
        ).rdd.getNumPartitions()
        == 8
    )
    base_dir = tmp_path / "with space"
    base_dir.mkdir()
    tiny_data_dir = write_tables(base_dir, svm_counts=make_line_rows(["1 1:1"]))
    assert (
        read_spread_table(spark, tiny_data_dir, "svm_counts").rdd.getNumPartitions()
        == 1
    )


def test_csv_files_and_csv_lines_parse_to_same_rows(spark, odd, tmp_path):
    # Spark's file reader treats a tab-only line as blank; in a table of raw lines it parses to an all-null row.
    (tmp_path / "passengers.csv").write_text(
        "\r\n".join(line.replace("\t", ",") for line in CSV_LINES)
    )
    file_df = load_passenger_files(spark, str(tmp_path), str(tmp_path))
    assert Counter(collect_tuples(file_df)) == Counter(
        collect_tuples(scan_csv(spark, odd))
    )
    assert (
        "train",
        1,
        0,
        3,
        'Roe, Mr. Al "Red"',
        "male",
        22.0,
        1,
        0,
        "A/5",
        7.25,
        None,
        "S",
    ) in collect_tuples(file_df)


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, single_file):
    rng = random.Random(5)
    alphabet = "a ,\"\\\n\r\t#'é🌱\x00\x85 ﻿"
    rows = [
        tuple("".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(2))
        for _ in range(5000)
    ]
    schema = StructType.fromDDL("left string, right string")
    write_csv(
        from_rows(spark, rows, schema, n_partitions=3),
        str(tmp_path / "out"),
        single_file,
    )

    assert Counter(
        collect_tuples(read_csv(spark, str(tmp_path / "out"), schema, multi_line=True))
    ) == Counter(rows)
    part_files = sorted((tmp_path / "out").glob("part-*"))
    assert len(part_files) == (1 if single_file else 3)
    stdlib_rows = []
    for part_file in part_files:
        with part_file.open(newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == ["left", "right"]
        stdlib_rows += map(tuple, records)
    assert Counter(stdlib_rows) == Counter(rows)


def test_csv_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["mine"]


def test_libsvm_vectors_match_builtin_reader(spark, tmp_path):
    (tmp_path / "points").write_text("1 2:3.0 5:1e-3\n# note\n\n0\n-1.5 1:-4\n")
    points_df = filter_valid_lines(read_libsvm(spark, str(tmp_path)))
    actual_df = with_features(
        points_df, range(1, get_max_feature_index(points_df) + 1)
    ).select("label", "features")
    assert (
        actual_df.collect() == spark.read.format("libsvm").load(str(tmp_path)).collect()
    )


def test_rejected_lines_are_quarantined_with_raw_text(spark, tmp_path):
    (tmp_path / "points").write_text("1 1:1\n# note\nx 1:1\n1 1:x\n1 2:1 1:1\n")
    valid_df = materialize_valid_lines(
        read_libsvm(spark, str(tmp_path / "points")), str(tmp_path / "rejects")
    )
    assert collect_tuples(valid_df.drop("line_id")) == [(1.0, [1], [1.0])]
    rejected_df = (
        spark.read.parquet(str(tmp_path / "rejects"))
        .orderBy("line_id")
        .select("verdict", "line")
    )
    assert collect_tuples(rejected_df) == [
        ("bad_label", "x 1:1"),
        ("bad_entry", "1 1:x"),
        ("bad_index", "1 2:1 1:1"),
    ]


def test_json_files_are_not_overwritten(spark, tmp_path):
    path = str(tmp_path / "new" / "value.json")
    files.write_json(spark, path, {"é": [1.5, None]})
    with pytest.raises(FileExistsError):
        files.write_json(spark, path, "other")
    assert files.read_json(spark, path) == {"é": [1.5, None]}
    assert files.list_names(spark, str(tmp_path / "new")) == ["value.json"]


def test_totals_table_upserts_and_compacts_batches(spark, tmp_path):
    table_dir, expected = str(tmp_path / "totals"), {}
    assert TotalsTable(spark, table_dir, LAYOUT).read().isEmpty()
    for batch_id in range(1, 8):
        batch_rows = [
            (key, 1, batch_id)
            for key in (None, f"own {batch_id}", f"shared {batch_id % 2}")
        ]
        TotalsTable(spark, table_dir, LAYOUT).upsert(
            from_rows(spark, batch_rows, LAYOUT.schema), {"load": batch_id}
        )
        expected |= {
            key: (key, expected.get(key, (key, 0))[1] + 1, batch_id)
            for key, *_ in batch_rows
        }

        table = TotalsTable(spark, table_dir, LAYOUT)
        assert Counter(collect_tuples(table.read())) == Counter(expected.values())
        assert table.progress == {"load": batch_id}
        assert (
            len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()})
            == batch_id.bit_count()
        )


def make_mock_session(master, conf):
    context = Mock(master=master)
    context.getCheckpointDir.return_value = None
    return Mock(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_directory():
    session = make_mock_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert scratch_path(session, "model").startswith("hdfs:///shared/model-")


def test_shared_dir_defaults_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_dir(make_mock_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_mock_session("yarn", {}))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0, 2])
