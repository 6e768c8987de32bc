"""Test sketch-based estimates against exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when
from tallyfit.operators.sketches import (
    estimate_distinct,
    estimate_frequent_items,
    estimate_quantiles,
)
from tallyfit.plans.access_logs import approx_bytes_quantiles, approx_distinct_clients
from tallyfit.plans.access_logs_sql import PARSED_LINES_CTE
from tallyfit.plans.words import approx_frequent_words
from tests.support import run_sql, collect_tuples


def read_parsable_lines(data_dir):
    return run_sql(
        data_dir, f"WITH {PARSED_LINES_CTE} SELECT * FROM parsed WHERE parsable"
    ).to_pylist()


def assert_areas_close(estimates, exact):
    assert len(estimates) == len(exact)
    for (*counts, estimate), (*exact_counts, exact_area) in zip(
        sorted(estimates), sorted(exact)
    ):
        assert counts == exact_counts
        assert estimate == pytest.approx(exact_area, abs=0.0025)


def test_distinct_clients(spark, data_dir):
    lines_by_site = defaultdict(list, {None: []})
    for line in read_parsable_lines(data_dir):
        lines_by_site[line["site"]].append(line)
        lines_by_site[None].append(line)
    estimates = approx_distinct_clients(spark, data_dir).collect()
    assert Counter(row["site"] for row in estimates) == Counter(list(lines_by_site))
    for site, n_lines, n_ips, n_requests in estimates:
        assert n_lines == len(lines_by_site[site])
        assert n_ips == pytest.approx(
            len({line["ip"] for line in lines_by_site[site]}), rel=0.03, abs=1
        )
        assert n_requests == pytest.approx(
            len({line["request"] for line in lines_by_site[site]}), rel=0.03, abs=1
        )


def test_distinct_counts_in_sketch_estimation_mode(spark):
    df = spark.range(900_000, numPartitions=12).selectExpr(
        "id % 3 AS g", "id % 200000 AS v"
    )
    assert [
        row["v"] for row in estimate_distinct(df, "g", ["v"]).collect()
    ] == pytest.approx([200_000] * 4, rel=0.03)


def test_response_size_quantiles(spark, data_dir):
    sizes_by_site = defaultdict(list)
    for line in read_parsable_lines(data_dir):
        if line["n_bytes"] is not None:
            sizes_by_site[line["site"]].append(line["n_bytes"])
    estimates = collect_tuples(approx_bytes_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == [
        (site, pct) for site in sorted(sizes_by_site) for pct in (50, 90, 99)
    ]
    for site, pct, n_values, estimate in estimates:
        sizes = sizes_by_site[site]
        assert n_values == len(sizes) and estimate in sizes
        assert (
            sum(size < estimate for size in sizes) <= (pct / 100 + 0.002) * n_values + 1
        )
        assert (
            sum(size <= estimate for size in sizes)
            >= (pct / 100 - 0.002) * n_values - 1
        )


def test_quantiles_in_sketch_estimation_mode(spark):
    [(n_rows, quantiles)] = estimate_quantiles(
        spark.range(10**6, numPartitions=12), [], "id", [0.5, 0.99]
    ).collect()
    assert n_rows == 10**6 and quantiles == pytest.approx([500_000, 990_000], abs=2000)


def assert_frequent_words(estimates, exact_counts, min_support):
    total = exact_counts.total()
    assert {word for word, n in exact_counts.items() if n >= min_support * total} <= {
        word for word, *_ in estimates
    }
    for word, estimate, n_words in estimates:
        assert n_words == total
        assert (
            exact_counts[word]
            <= estimate
            <= exact_counts[word] + min_support * total / 4
        )
        assert exact_counts[word] >= 0.75 * min_support * total


def test_frequent_words(spark, data_dir):
    lines = run_sql(data_dir, "SELECT line FROM text_lines")["line"].to_pylist()
    exact_counts = Counter(word for line in lines for word in line.split(" ") if word)
    assert_frequent_words(
        collect_tuples(approx_frequent_words(spark, data_dir)), exact_counts, 0.001
    )


def test_frequent_items_at_threshold_are_found_in_high_cardinality_data(spark):
    word_col = (
        when(col("id") % 2 == 0, col("id") % 1000).otherwise(col("id")).cast("string")
    )
    words_df = spark.range(600_000, numPartitions=5).select(word_col.alias("word"))
    exact_counts = Counter(words_df.toArrow()["word"].to_pylist())
    assert_frequent_words(
        collect_tuples(estimate_frequent_items(words_df, "word", 0.001)),
        exact_counts,
        0.001,
    )
