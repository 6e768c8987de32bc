"""Tests for streaming and daily incremental loads: failures must not lose or duplicate rows."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error, when

from tallyfit.models.text_classifier import TextClassifier
from tallyfit.plans.regression import linreg_sgd
from tallyfit.plans.texts import labelled, text_naive_bayes, select_unlabelled
from tallyfit.sources.inline import from_rows
from tallyfit.sources.tables import read_table
from tallyfit.streaming import access_logs, learning
from tallyfit.streaming.replay import batch_by_day, replay, run_available_now
from tallyfit.streaming.sinks import append_rows, read_appended, get_totals_table
from tests.odd_tables import make_log_line
from tests.support import (
    load_dense_matrix,
    total_sum_of_squares,
    sq_distances,
    collect_tuples,
)

parametrize_failure_points = pytest.mark.parametrize(
    "after_saving", [False, True], ids=["before saving", "after saving"]
)


class FileStreamHarness:
    """Write input files to a source directory and restart a streaming job on it for each run."""

    def __init__(self, spark, root, schema, job):
        self.spark = spark
        self.schema = schema
        self.job = job
        self.inbox = str(root / "inbox")
        self.folder = str(root / "job")

    def run(self, *rows):
        if rows:
            from_rows(self.spark, rows, self.schema).write.mode("append").parquet(
                self.inbox
            )
        run_available_now(
            self.job(
                self.spark.readStream.schema(self.schema).parquet(self.inbox),
                self.folder,
            )
        )

    def run_until_stopped(self, *rows):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            self.run(*rows)


def test_append_rows_is_exactly_once_after_failure(spark, tmp_path):
    def failing_job(stream_df, job_dir):
        value = when(col("n") == 4, raise_error("stopped by the test")).otherwise(
            col("n")
        )
        return append_rows(stream_df.select(value.alias("n")), job_dir)

    harness = FileStreamHarness(spark, tmp_path, "n int", failing_job)
    harness.run((1,))
    harness.run_until_stopped((2,), (3,), (4,))
    assert collect_tuples(read_appended(spark, harness.folder, "n int")) == [(1,)]
    harness.job = append_rows
    harness.run((5,))
    assert sorted(collect_tuples(read_appended(spark, harness.folder, "n int"))) == [
        (n,) for n in range(1, 6)
    ]


def test_late_event_updates_its_hourly_window(spark, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, "site string, line string", access_logs.keep_hourly_totals
    )
    harness.run(
        ("a", make_log_line()), ("a", make_log_line(time="02/Mar/2025:08:15:00 +0000"))
    )
    harness.run(
        ("a", make_log_line(time="02/Mar/2024:14:29:59 +0530", status=503, size=2))
    )
    assert sorted(
        collect_tuples(
            get_totals_table(
                spark, harness.folder, access_logs.HOURLY_TOTALS_SPEC
            ).read()
        )
    ) == [
        ("a", datetime(2024, 3, 2, 8), 2, 1, 42),
        ("a", datetime(2025, 3, 2, 8), 1, 0, 40),
    ]


def test_every_line_is_ingested_or_quarantined(spark, odd):
    log_df = read_table(spark, odd, "access_log")
    job_dir = replay(log_df, batch_by_day(log_df, "log_day"), access_logs.ingest_events)
    quarantined_rows = access_logs.read_quarantine(spark, job_dir).collect()
    line_ids = [
        row["line_id"]
        for row in access_logs.read_events(spark, job_dir).collect() + quarantined_rows
    ]
    assert Counter(line_ids) == Counter(row["line_id"] for row in log_df.collect())
    reasons = {row["line"]: row["reason"] for row in quarantined_rows}
    assert reasons[make_log_line(referer="")] == "unparsable"
    assert reasons[make_log_line(ip="192.0.2.9", time="0 +0100")] == "bad_time"


def test_streaming_kmeans_accounts_for_every_vector(spark, data_dir):
    _, points = load_dense_matrix(data_dir, "token_matrix", 16)
    result_pdf = learning.stream_kmeans(spark, data_dir).toPandas()
    centroids = result_pdf.centre.to_numpy().reshape(-1, 16)
    cluster_sizes = result_pdf.n_vectors.to_numpy()[::16]
    assert len(centroids) == (4 if len(points) else 0) and cluster_sizes.sum() == len(
        points
    )
    np.testing.assert_allclose(cluster_sizes @ centroids, points.sum(axis=0))


def test_streaming_kmeans_reduces_within_cluster_variance(spark, sample):
    _, points = load_dense_matrix(sample, "token_matrix", 16)
    centroids = (
        learning.stream_kmeans(spark, sample)
        .toPandas()
        .centre.to_numpy()
        .reshape(4, 16)
    )
    assert sq_distances(points, centroids).min(
        axis=1
    ).sum() < 0.75 * total_sum_of_squares(points)


def test_streaming_sgd_matches_minibatch_gradient_descent(spark, data_dir):
    expected = {
        row["step"]: (row["theta1"], row["theta2"])
        for row in linreg_sgd(spark, data_dir).collect()
    }
    steps = learning.stream_linreg_sgd(spark, data_dir).collect()
    valid_df = read_table(spark, data_dir, "observations").where(
        "abs(x1 + x2 + y) < double('inf')"
    )
    assert sum(step["n_rows"] for step in steps) == valid_df.count()
    for step in steps:
        assert (step["theta1"], step["theta2"]) == pytest.approx(
            expected[step["batch"]]
        )
        assert step["mse_after"] < step["mse_before"]


@pytest.mark.parametrize("data_dir", ["sample", "odd"], indirect=True)
def test_streaming_scores_match_batch_scores(spark, data_dir):
    texts_df = read_table(spark, data_dir, "short_texts")
    expected_df = (
        TextClassifier.fit(labelled(texts_df))
        .score(select_unlabelled(texts_df))
        .drop("body")
    )
    actual_df = learning.stream_text_scoring(spark, data_dir)
    assert sorted(collect_tuples(actual_df)) == [
        pytest.approx(row) for row in sorted(collect_tuples(expected_df))
    ]


def test_streaming_predictions_agree_with_naive_bayes(spark, sample):
    naive_bayes_df = text_naive_bayes(spark, sample).withColumnRenamed(
        "prediction", "other"
    )
    joined_pdf = (
        learning.stream_text_scoring(spark, sample)
        .join(naive_bayes_df, "text_id")
        .dropna()
        .toPandas()
    )
    assert np.mean(joined_pdf.prediction == joined_pdf.other) >= 0.8
