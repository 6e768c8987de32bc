"""Tests for fuzzy line deduplication against a brute-force all-pairs reference."""

import random
import re
from itertools import combinations, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, levenshtein, when
from xxhash import xxh64_intdigest

from tallyfit.llm import line_dedup, scratch
from tallyfit.llm.documents import with_row_key
from tallyfit.llm.edit_distance import within_edit_distance
from tallyfit.llm.line_dedup import (
    LineMatching,
    drop_repeated_lines,
    find_repeated_lines,
    fingerprint_lines,
)
from tallyfit.llm.queries import texts_without_repeated_lines
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    signed,
    reference_connected_components,
    replace_one_word,
    with_conflicting_columns,
)
from tests.support import settings


def plain_fingerprint(line: str) -> int:
    features = [
        (xxh64_intdigest(word, 42), min(len(word), 12))
        for word in set(line.encode().split())
    ]
    hashes, weights = np.array(features, np.uint64).T
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * (hashes >> bit & 1) @ weights > weights.sum()
        )
    )


def reference_similar_pairs(lines: list[str]) -> list[tuple[str, str]]:
    pairs = [
        {"own": left, "other": right} for left, right in combinations(set(lines), 2)
    ]
    candidates = duckdb.from_arrow(pa.Table.from_pylist(pairs))
    return candidates.filter(
        "5 * levenshtein(own, other) <= greatest(length(own), length(other))"
    ).fetchall()


def test_bounded_edit_distance_is_exact(spark):
    base = generate_text(80, 1)
    others = [
        base,
        replace_one_word(base, 1),
        f"some new words {base}",
        base[40:],
        base[::-1],
        " ",
        "",
        generate_text(80, 2),
    ]
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "é ", "ab", " "], k=rng.randrange(30)))
        for _ in range(2000)
    ]
    pairs = spark.createDataFrame(
        [*((base, other) for other in others), *pairwise(random_texts)],
        ["own", "other"],
    )
    left = col("own")
    right = col("other")
    distance = levenshtein("own", "other")
    within_lower_limit = when(
        distance > 0, within_edit_distance(left, right, distance - 1)
    ).otherwise(False)
    assert set(
        map(
            tuple,
            pairs.select(
                within_edit_distance(left, right, distance), within_lower_limit
            ).collect(),
        )
    ) == {(True, False)}


def test_groups_match_brute_force(spark):
    rng, lines = random.Random(1), [generate_text(40, seed) for seed in range(30)]
    for seed in range(300):
        lines.append(
            replace_one_word(lines[0] if seed % 2 else rng.choice(lines), seed)
        )
    # Reordering the words gives the same fingerprint, but the line is not a duplicate.
    shuffled = [" ".join(rng.sample(lines[0].split(), 40)) for _ in range(10)]
    lines += (
        shuffled + [replace_one_word(line, 1) for line in shuffled] + [lines[1]] * 50
    )
    rng.shuffle(lines)

    groups = reference_connected_components(lines, reference_similar_pairs(lines))
    seen = set()
    expected = set()
    for index, line in enumerate(lines):
        if groups[line] in seen:
            expected.add(divmod(index, 5))
        seen.add(groups[line])
    docs = documents(
        spark,
        enumerate(
            "\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)
        ),
    )
    result = find_repeated_lines(docs, tile_size=16).select(
        "order_id", explode("repeated")
    )
    assert set(map(tuple, result.collect())) == expected and len(expected) > 250


def test_finds_near_duplicates_down_to_similarity_threshold(spark):
    # The corrupted copies are synthetic test data.
    rng, lines = random.Random(1), []
    for seed in range(120):
        words = generate_text(rng.choice([8, 12, 20, 45]), seed).split()
        line, n_changed = " ".join(words), len(words) // 5
        replaced, typos = rng.sample(range(len(words)), n_changed), rng.sample(
            range(len(line)), len(line) // 15
        )
        variants = [
            " ".join(
                generate_text(1, 1000 + index) if index in replaced else word
                for index, word in enumerate(words)
            ),
            " ".join(words[n_changed:]),
            "".join(
                "x" if index in typos else character
                for index, character in enumerate(line)
            ),
        ]
        lines += [line, variants[seed % 3]]
    edges = [tuple(map(lines.index, pair)) for pair in reference_similar_pairs(lines)]
    expected = {
        index
        for index, root in reference_connected_components(
            range(len(lines)), edges
        ).items()
        if index != root
    }
    result = find_repeated_lines(documents(spark, enumerate(lines)))
    assert {row.order_id for row in result.collect()} == expected and len(
        expected
    ) > 100


def test_multi_pass_key_shuffle_finds_all_duplicates(spark, monkeypatch):
    entry_counts = []
    original_meet = line_dedup._Linker._meet

    def spy_meet(linker, entries):
        entry_counts.append(entries.count())
        return original_meet(linker, entries)

    monkeypatch.setattr(line_dedup._Linker, "_meet", spy_meet)
    lines = [generate_text(15 + seed, seed) for seed in range(60)]
    near_duplicates = [line[len(line) // 6 :] for line in lines]
    result = find_repeated_lines(
        documents(spark, enumerate(lines + near_duplicates)), min_pass_bytes=80_000
    )
    assert {row.order_id for row in result.collect()} == set(range(60, 120))
    assert max(entry_counts) < sum(entry_counts) / 2


def test_duplicate_group_needs_about_one_comparison_per_line(spark, monkeypatch):
    pair_counts = []
    original_links = line_dedup._Linker._links

    def spy_links(linker, pairs):
        pair_counts.append(pairs.count())
        return original_links(linker, pairs)

    monkeypatch.setattr(line_dedup._Linker, "_links", spy_links)
    lines = [
        replace_one_word(generate_text(40, seed % 10), seed) for seed in range(120)
    ]
    result = find_repeated_lines(documents(spark, enumerate(lines)))
    assert {row.order_id for row in result.collect()} == set(range(10, 120))
    assert sum(pair_counts) <= len(lines)


def test_oversized_bucket_yields_only_cross_group_pairs(spark):
    group_by_node = (
        {node: 0 for node in range(60)}
        | {node: 60 for node in range(60, 85)}
        | {85: 85, 86: 85}
    )
    members = spark.range(100).selectExpr(
        "7L AS bucket", "id AS node", "200 AS length", "0L AS places"
    )
    labels = spark.createDataFrame(
        list(group_by_node.items()), "node bigint, label bigint"
    )
    with scratch.ScratchDirectory(spark) as scratch_dir:
        linker = line_dedup._Linker(
            None, None, {}, LineMatching(), scratch_dir, tile_size=8, pass_bytes=1
        )
        pairs = linker._pairs_across_groups(members, labels).collect()
    expected = {
        pair
        for pair in combinations(range(100), 2)
        if len({group_by_node.get(node, node) for node in pair}) == 2
    }
    assert {(pair.low, pair.high) for pair in pairs} == expected
    assert not any(
        pair.low_is_hub for pair in pairs if group_by_node.get(pair.low) == 0
    )


def test_pairs_sharing_many_large_buckets_are_emitted_once(spark):
    # Bucket 5 is every line's primary bucket. Line 0 has different key positions there, so it must pair via other buckets.
    columns = (
        "id % 6 AS bucket",
        "id div 6 AS node",
        "200 AS length",
        "IF(id = 5, -1L, 0L) AS places",
    )
    members = spark.range(180).selectExpr(*columns)
    labels = spark.range(0).selectExpr("id AS node", "id AS label")
    with scratch.ScratchDirectory(spark) as scratch_dir:
        linker = line_dedup._Linker(
            None, None, {}, LineMatching(), scratch_dir, tile_size=8, pass_bytes=1
        )
        pairs = linker._pairs_across_groups(members, labels).collect()
    expected = [
        *combinations(range(1, 30), 2),
        *[(0, node) for node in range(1, 30)] * 5,
    ]
    assert sorted((pair.low, pair.high) for pair in pairs) == sorted(expected)


def test_edit_distance_checks_are_batched_by_pair_size(spark, monkeypatch):
    passes = []

    def record_pass(_, pairs):
        passes.append(sorted(map(tuple, pairs.collect())))
        return pairs

    monkeypatch.setattr(line_dedup._Linker, "_links", record_pass)
    short_pairs = [(0, node) for node in range(10, 50)]
    long_pairs = [(1, node) for node in range(50, 60)]
    rows = [(*pair, 100, True) for pair in short_pairs] + [
        (*pair, 400, True) for pair in long_pairs
    ]
    pairs = spark.createDataFrame(rows, ["low", "high", "n_chars", "low_is_hub"])
    line_dedup._Linker(
        None, None, {}, LineMatching(), None, tile_size=8, pass_bytes=4000
    )._verified(pairs)
    assert passes == [short_pairs, long_pairs]


def test_deduplicates_short_lines_and_unspaced_scripts(spark):
    # The lines and their corrupted copies are synthetic test data.
    unspaced = "".join(map(chr, random.Random(1).sample(range(0x4E00, 0x9000), 200)))
    duplicate_pairs = [
        ("a thonnd in onwhingon and", "thonnd in onwhingon and"),
        ("unsubscribe", "unsubscrybe"),
        (
            "今日は天気がとても良いので、公園へ散歩に行きます。",
            "今日は天気がとても悪いので、公園へ散歩に行きます。",
        ),
        (unspaced, f"{unspaced[:90]}の{unspaced[91:]}"),
        (unspaced[:24], unspaced[:30]),
        (unspaced[:64], unspaced[:80]),
    ]
    distinct_pairs = [("page 12", "page 13"), (unspaced[100:123], unspaced[100:130])]
    result = drop_repeated_lines(
        documents(spark, enumerate(map("\n".join, duplicate_pairs + distinct_pairs)))
    )
    assert dict(result.collect()) == dict(
        enumerate(
            [*(first for first, _ in duplicate_pairs), *map("\n".join, distinct_pairs)]
        )
    )


@pytest.mark.parametrize("counter_bits", [16, 32])
def test_fingerprints_match_reference_simhash(spark, counter_bits):
    lines = [generate_text(n_words, n_words) for n_words in range(1, 60)]
    result = fingerprint_lines(
        with_row_key(documents(spark, enumerate(lines)), "doc_id", "text"), counter_bits
    )
    assert dict(result.select("order_id", "fingerprint").collect()) == dict(
        enumerate(map(plain_fingerprint, lines))
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_handles_edge_case_rows_without_python_udfs(
    spark, monkeypatch, broadcast_bytes
):
    plans = []
    original_write = scratch._write_and_reread

    def spy_write(df, path):
        plans.append(get_physical_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_write_and_reread", spy_write)
    long_line = generate_text(30_000, 1)
    many_lines = [f"line {index}" for index in range(20_000)]
    cases = [
        (None, "Shared line\nno id", "no id", 1),
        (1, None, None, 0),
        (2, "", "", 0),
        (
            3,
            "Shared line\r\n\n---\nSHARED,  line!\n\n---\n",
            "Shared line\r\n\n---\n\n---\n",
            1,
        ),
        (4, "shared line", "", 1),
        (5, "twice\nshared line", "twice", 1),
        (5, "twice\nshared line", "twice", 1),
        (5, "同じ番号 🎉", "同じ番号 🎉", 0),
        (6, long_line, long_line, 0),
        (7, f"{replace_one_word(long_line, 1)}\nrest", "rest", 1),
        (8, "\n".join(many_lines * 2), "\n".join(many_lines), 20_000),
    ]
    docs = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    with settings(spark, {"spark.tallyfit.broadcastBytes": broadcast_bytes}):
        result = drop_repeated_lines(docs, count_col="n_removed")
    assert result.columns == [*docs.columns, "n_removed"]
    actual = [
        (row.doc_id, row.text, row.n_removed, row.repeated) for row in result.collect()
    ]
    assert sorted(actual, key=str) == sorted(
        ((key, text, count, "repeated") for key, _, text, count in cases), key=str
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(result)]),
    )


def test_fingerprints_are_consistent_when_narrow_counters_overflow(spark):
    long_line = " ".join(f"w{index}" for index in range(40_000))
    short_line = generate_text(60, 1)
    rows = [
        (1, long_line),
        (2, replace_one_word(long_line, 1)),
        *[(3, short_line)] * 1000,
        (4, short_line),
    ]
    result = drop_repeated_lines(
        documents(spark, rows).coalesce(1), count_col="n_removed"
    )
    assert dict(result.groupBy("doc_id").sum("n_removed").collect()) == {
        1: 0,
        2: 1,
        3: 0,
        4: 1,
    }


def test_sample_output_has_no_duplicate_lines(spark, sample):
    original_lines = {
        doc["doc_id"]: doc["text"].split("\n")
        for doc in read_sample_rows(sample, "documents")
    }
    rows = texts_without_repeated_lines(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(original_lines)
    for row in rows:
        remaining = iter(original_lines[row.doc_id])
        assert all(line in remaining for line in row.text.splitlines())
    output_lines = [
        line
        for row in rows
        for line in row.text.split("\n")
        if any(map(str.isalnum, line))
    ]
    assert (
        len(output_lines)
        == len(set(output_lines))
        > 0.9 * len({line for lines in original_lines.values() for line in lines})
    )
