"""Tests for logistic regression, random forests and text classifiers using held-out data and reference results."""

import json
from math import sqrt

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tallyfit.models.text_classifier import TextClassifier
from tallyfit.plans.texts import (
    classifier_comparison,
    labelled,
    text_classification,
    text_grid_search,
    text_naive_bayes,
)
from tallyfit.plans.vector_files_sql import sparse_lines_sql
from tallyfit.sources.inline import from_rows
from tallyfit.sources.tables import read_table
from tests.support import make_line_rows, run_sql, collect_tuples, write_tables

TRAINING_FILTER = "dataset = 'train' AND label IN (0, 1)"


def load_forest_dataset(data_dir, condition):
    """Return ids, labels and features (at training width) for valid ``svm_forest`` lines matching ``condition``."""
    valid_rows_sql = f"FROM {sparse_lines_sql('svm_forest')} WHERE verdict = 'valid'"
    n_features = run_sql(
        data_dir, f"SELECT max(indices[-1]) {valid_rows_sql} AND {TRAINING_FILTER}"
    )[0][0].as_py()
    points = run_sql(
        data_dir, f"SELECT * {valid_rows_sql} AND {condition} ORDER BY line_id"
    )
    sparse_rows = [
        dict(zip(point["indices"], point["amounts"])) for point in points.to_pylist()
    ]
    matrix = np.array(
        [
            [row.get(index, 0.0) for index in range(1, n_features + 1)]
            for row in sparse_rows
        ]
    )
    return points["line_id"].to_pylist(), points["label"].to_numpy(), matrix


def agreement_with_naive_bayes(spark, data_dir, scored_df):
    joined_df = scored_df.join(
        text_naive_bayes(spark, data_dir).withColumnRenamed("prediction", "other"),
        "text_id",
    )
    return joined_df.agg(avg((col("prediction") == col("other")).cast("int"))).first()[
        0
    ]


def test_text_grid_search_prefers_more_buckets(spark, sample):
    report = text_grid_search(spark, sample).toPandas()
    n_texts = labelled(read_table(spark, sample, "short_texts")).count()
    assert len(report) == 12 and report.n_held_out.sum() == 6 * n_texts
    assert (abs(report.n_held_out - n_texts / 2) <= 2.5 * sqrt(n_texts)).all()
    np.testing.assert_allclose(
        report.mean_auc, report.groupby(["n_buckets", "penalty"]).auc.transform("mean")
    )
    best = report[report.is_best]
    assert list(best.mean_auc) == [report.mean_auc.max()] * 2
    assert 0.8 < report.mean_auc.max() < 0.98 and (best.n_buckets > 10).all()


@pytest.mark.parametrize("data_dir", ["sample", "odd"], indirect=True)
def test_every_unlabelled_text_is_scored(spark, data_dir):
    scored_rows = text_classification(spark, data_dir).collect()
    unlabelled_rows = run_sql(
        data_dir, "SELECT text_id, body FROM short_texts WHERE class_label IS NULL"
    ).to_pylist()
    assert sorted(row[:2] for row in scored_rows) == sorted(
        tuple(row.values()) for row in unlabelled_rows
    )
    for _, body, probability_0, probability_1, prediction in scored_rows:
        if body is None:
            assert (probability_0, probability_1, prediction) == (None, None, None)
        else:
            assert probability_0 + probability_1 == pytest.approx(1) and prediction == (
                probability_1 > 0.5
            )


def test_tuned_text_classifier_agrees_with_naive_bayes(spark, sample):
    assert (
        agreement_with_naive_bayes(spark, sample, text_classification(spark, sample))
        > 0.75
    )


def test_saved_text_classifier_ignores_case_and_word_order(spark, tmp_path):
    texts = [
        (f"{word} {filler}", label)
        for word, label in (("ember", 1.0), ("frost", 0.0))
        for filler in "abcdef"
    ]
    classifier = TextClassifier.fit(
        from_rows(spark, texts, "body string, label double")
    )
    classifier.save(str(tmp_path / "model"))
    test_df = from_rows(
        spark, [("ember x",), ("X\tEMBER",), ("y frost",)], "body string"
    )
    scored_rows = collect_tuples(
        TextClassifier.load(str(tmp_path / "model")).score(test_df)
    )
    assert scored_rows == collect_tuples(classifier.score(test_df))
    assert scored_rows[0][1] == scored_rows[1][1] and [
        row[2] for row in scored_rows
    ] == [1, 1, 0]


def test_comparison_handles_edge_case_texts(spark, odd):
    assert (
        classifier_comparison(spark, odd).count()
        == labelled(read_table(spark, odd, "short_texts")).count()
    )


def test_comparison_rejects_single_class_input(spark, tmp_path):
    with pytest.raises(ValueError, match="both classes"):
        classifier_comparison(
            spark, write_tables(tmp_path, short_texts=make_line_rows(["a"] * 10, 1.0))
        )
