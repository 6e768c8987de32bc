"""Test least-squares regression against known solutions and reference gradient descent over the raw rows."""

import re
from collections import Counter

import numpy as np
import pytest

from tallyfit.functions.text import terms
from tallyfit.models import term_weights
from tallyfit.models.least_squares import (
    LinearModel,
    iter_minibatch_descent,
    fit_batch_gradient_descent,
)
from tallyfit.models.term_weights import fit_term_weights
from tallyfit.operators.moments import compute_column_moments
from tallyfit.plans import regression
from tallyfit.plans.texts import labelled
from tallyfit.runtime import BROADCAST_BYTES_KEY
from tallyfit.sources.inline import from_rows
from tallyfit.sources.tables import read_table
from tests.support import run_sql, settings, collect_tuples, write_tables

# y = 3 * x1 + 4 * x2 exactly.
PLANE_ROWS = [
    (0, 1.0, 4.0, 19.0),
    (1, 2.0, 5.0, 26.0),
    (2, 5.0, 1.0, 19.0),
    (3, 4.0, 2.0, 20.0),
]
SCHEMA = "obs_id bigint, x1 double, x2 double, y double"


def test_batch_gd_fits_three_points_and_scales_new_inputs(spark, tmp_path):
    rows = [(1, 34.9, None, 534.0), (2, 24.9, None, 334.0), (3, 12.9, None, 134.0)]
    fit = regression.linreg_batch_gd(
        spark, write_tables(tmp_path, observations=rows)
    ).first()
    assert tuple(fit) == pytest.approx(
        (3, 12.9, 34.9, 128.505, 398.901, 257.24), abs=0.005
    )


def test_constant_feature_yields_null_fit(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, observations=[(1, 5.0, 1.0, 1.0), (2, 5.0, 2.0, 3.0)]
    )
    assert collect_tuples(regression.linreg_batch_gd(spark, data_dir)) == [
        (2, 5.0, 5.0, None, None, None)
    ]
    assert collect_tuples(regression.linear_predict(spark, data_dir)) == [
        (1, None),
        (2, None),
    ]
    assert ("batch", 2, None, None) in collect_tuples(
        regression.squared_loss(spark, data_dir)
    )


def test_model_save_and_load_preserves_scaling(spark, tmp_path):
    model = fit_batch_gradient_descent(
        compute_column_moments(from_rows(spark, PLANE_ROWS, SCHEMA), ["x1", "x2", "y"])
    )
    model.save(spark, str(tmp_path))
    assert LinearModel.load(spark, str(tmp_path)) == model and (
        model.low,
        model.high,
    ) == ([1, 1], [5, 5])


def test_sgd_converges_to_true_weights_and_stops_at_tolerance(spark):
    steps = iter_minibatch_descent(
        from_rows(spark, PLANE_ROWS, SCHEMA),
        ["x1", "x2", "y"],
        "obs_id",
        4,
        max_steps=5000,
    )
    models, losses, _ = zip(*steps)
    assert models[0].weights == pytest.approx([0.019, 0.076])
    assert models[-1].weights == pytest.approx([3, 4], abs=0.02)
    assert losses[-1] <= 0.01 < min(losses[:-1])


@pytest.mark.parametrize("scale", [1e4, 1e5])
def test_losses_near_perfect_fit_match_row_level_sse(spark, tmp_path, scale):
    features = np.random.default_rng(0).uniform(-30, 30, (2000, 2))
    targets = features @ [3 * scale, 4 * scale]
    theta = np.zeros(2)
    expected = []
    while not expected or expected[-1] > 0.01:
        batch = slice(len(expected) % 4, None, 4)
        theta += (
            0.001 * features[batch].T @ (targets[batch] - features[batch] @ theta) / 500
        )
        expected.append(((targets - features @ theta) ** 2).sum())
    data_dir = write_tables(
        tmp_path, observations=list(zip(range(2000), *features.T, targets))
    )
    assert [
        row["sse"] for row in regression.linreg_sgd(spark, data_dir).collect()
    ] == pytest.approx(expected, rel=1e-5)
    final_sse = (
        regression.squared_loss(spark, data_dir).where("model = 'sgd'").first()["sse"]
    )
    assert final_sse == pytest.approx(expected[-1], rel=1e-5)


def test_optimum_is_accurate_with_large_feature_offset(spark, tmp_path):
    shifted_rows = [(obs_id, x1 + 1e6, x2, y) for obs_id, x1, x2, y in PLANE_ROWS]
    fit = regression.linreg_optimum(
        spark, write_tables(tmp_path, observations=shifted_rows)
    ).first()
    assert tuple(fit) == pytest.approx((4, -3e6, 3, 4, 0, 0), rel=1e-8, abs=1e-12)


@pytest.mark.parametrize(
    "second_feature",
    [lambda x1: 0.1, lambda x1: 0.3 * x1 + 0.7],
    ids=["constant", "dependent"],
)
def test_optimum_is_null_for_rank_deficient_features(spark, tmp_path, second_feature):
    rows = [(obs_id, x1, second_feature(x1), y) for obs_id, x1, _, y in PLANE_ROWS]
    assert collect_tuples(
        regression.linreg_optimum(spark, write_tables(tmp_path, observations=rows))
    ) == [(4, *[None] * 5)]


def held_out_mse(train, held_out, learning_rate):
    mins = train[:, :2].min(axis=0)
    ranges = np.ptp(train[:, :2], axis=0)

    def build_design_matrix(rows):
        return np.column_stack(
            [
                np.ones(len(rows)),
                (rows[:, :2] - mins) / np.where(ranges > 0, ranges, np.inf),
            ]
        )

    theta = np.zeros(3)
    x_train = build_design_matrix(train)
    for _ in range(1500):
        theta -= (
            learning_rate * x_train.T @ (x_train @ theta - train[:, 2]) / len(train)
        )
    return np.mean((build_design_matrix(held_out) @ theta - held_out[:, 2]) ** 2)


def assert_learning_rate_search(spark, data_dir):
    observations_pdf = run_sql(
        data_dir, "SELECT * FROM observations WHERE isfinite(x1 + x2 + y)"
    ).to_pandas()
    rows = observations_pdf[["x1", "x2", "y"]].to_numpy()
    folds = observations_pdf.obs_id.to_numpy() % 10
    report_pdf = regression.linreg_rate_search(spark, data_dir).toPandas()
    assert len(report_pdf) == 3 * len(set(folds))
    for row in report_pdf.itertuples():
        held_out = rows[folds == row.fold]
        assert row.n_held_out == len(held_out)
        assert row.mse == pytest.approx(
            held_out_mse(rows[folds != row.fold], held_out, row.rate), rel=1e-9
        )
    np.testing.assert_allclose(
        report_pdf.mean_mse, report_pdf.groupby("rate").mse.transform("mean")
    )
    assert list(report_pdf.is_best) == list(
        report_pdf.mean_mse == report_pdf.mean_mse.min()
    )


def test_learning_rate_search(spark, data_dir):
    assert_learning_rate_search(spark, data_dir)


def test_learning_rate_search_with_constant_training_feature(spark, tmp_path):
    rows = [(0, 1.0, 0.1, 2.0), (1, 2.0, 0.1, 5.0), (2, 4.0, 9.0, 7.0)]
    assert_learning_rate_search(spark, write_tables(tmp_path, observations=rows))


def assert_term_weights(result_df, data_dir, n_steps):
    texts = run_sql(
        data_dir,
        "SELECT * FROM short_texts WHERE body IS NOT NULL AND class_label IN (0, 1)",
    ).to_pylist()
    term_sets = [
        {None, *re.findall(r"\S+", text["body"].lower(), re.ASCII)} for text in texts
    ]
    doc_freqs = Counter(term for text_terms in term_sets for term in text_terms)
    weights = dict.fromkeys(doc_freqs, 0.0)
    for _ in range(n_steps):
        errors = [
            sum(map(weights.get, text_terms)) - text["class_label"]
            for text_terms, text in zip(term_sets, texts)
        ]
        for text_terms, error in zip(term_sets, errors):
            for term in text_terms:
                weights[term] -= 0.1 * error / len(texts)
    rows = collect_tuples(result_df)
    assert len(rows) == len(doc_freqs) and {term: n for term, n, _ in rows} == doc_freqs
    assert {term: weight for term, _, weight in rows} == pytest.approx(
        weights, abs=1e-12
    )


def test_term_weights_match_reference(spark, data_dir):
    assert_term_weights(regression.linreg_wide_gd(spark, data_dir), data_dir, 30)


def test_term_weights_match_reference_above_broadcast_threshold(
    spark, data_dir, monkeypatch
):
    original_step = term_weights._step
    shuffle_keys = []

    def spy_step(*args):
        weights_df = original_step(*args)
        plan = weights_df._jdf.queryExecution().executedPlan().toString()
        shuffle_keys.append(
            re.findall(r"Exchange hashpartitioning\((\w+)#.*ENSURE_REQUIREMENTS", plan)
        )
        return weights_df

    monkeypatch.setattr(term_weights, "_step", spy_step)
    texts_df = labelled(read_table(spark, data_dir, "short_texts")).withColumn(
        "terms", terms("body")
    )
    with settings(spark, {BROADCAST_BYTES_KEY: "0"}):
        assert_term_weights(fit_term_weights(texts_df, "text_id"), data_dir, 30)
    # Only the per-slot sums and the weights are shuffled by slot; shuffling the entries would add a third exchange.
    assert all(keys.count("slot") == 2 for keys in shuffle_keys)
