"""Online model training that never rereads earlier batches, and streaming inference with a saved model."""

from dataclasses import asdict
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.catalog import query
from tallyfit.functions.sampling import round_robin_group
from tallyfit.models.centres import compute_cluster_stats, update_centres
from tallyfit.models.kmeans import fit_kmeans
from tallyfit.models.least_squares import LinearModel, gradient_step
from tallyfit.models.naive_bayes import NaiveBayes, count_features
from tallyfit.models.text_classifier import TextClassifier
from tallyfit.operators.entries import point_entries
from tallyfit.operators.moments import compute_column_moments
from tallyfit.plans.clustering import N_CLUSTERS
from tallyfit.plans.count_vectors import describe_model, reject_negative
from tallyfit.plans.regression import N_MINI_BATCHES, PLANE_COLUMNS
from tallyfit.plans.texts import labelled, short_texts, select_unlabelled
from tallyfit.plans.vector_files import DENSE_WIDTHS
from tallyfit.runtime import scratch_path
from tallyfit.sources.dense import parse_dense
from tallyfit.sources.inline import from_rows
from tallyfit.sources.libsvm import parse_libsvm
from tallyfit.sources.state import State
from tallyfit.sources.tables import read_table
from tallyfit.sources.totals import TotalsSpec
from tallyfit.sources.verdicts import materialize_valid_lines, filter_valid_lines
from tallyfit.streaming.replay import batch_by_hash, replay
from tallyfit.streaming.sinks import (
    append_rows,
    get_model_state_log,
    read_appended,
    get_totals_table,
    update_model,
    upsert_totals,
)

_FEATURE_COUNTS_SPEC = TotalsSpec(
    "label double, feature int, total double", ["label", "feature"], {"total": F.sum}
)
_SCORE_SCHEMA = "text_id bigint, probability_1 double, prediction double"


def keep_naive_bayes(lines: DataFrame, folder: str) -> DataStreamWriter:
    """Update the stored feature counts of a naive Bayes model with each micro-batch of LIBSVM lines."""

    def count_batch_features(batch_df: DataFrame) -> DataFrame:
        return count_features(
            point_entries(
                filter_valid_lines(reject_negative(parse_libsvm(batch_df))), ["label"]
            )
        )

    return upsert_totals(lines, folder, _FEATURE_COUNTS_SPEC, count_batch_features)


def read_naive_bayes(
    spark: SparkSession, folder: str, smoothing: float = 1.0
) -> NaiveBayes:
    """Load the current model from :func:`keep_naive_bayes`. The counts are raw, so smoothing is applied only once."""
    return NaiveBayes.from_counts(
        get_totals_table(spark, folder, _FEATURE_COUNTS_SPEC).read(), smoothing
    )


def keep_centres(
    lines: DataFrame, folder: str, width: int, k: int = N_CLUSTERS
) -> DataStreamWriter:
    """Run online k-means: permanently assign each vector to its nearest centre and update the running means.

    Centres are initialized by k-means on the first batch that has vectors. If it finds fewer than ``k``, the rest
    start as duplicate centres with empty clusters, and diverge once the originals move.
    """

    def update_state(state: State | None, batch_df: DataFrame) -> State | None:
        parsed_df = parse_dense(batch_df.select("line"), width)
        if state is None:
            vectors = materialize_valid_lines(parsed_df)
            initial_centres = fit_kmeans(vectors, k).centres
            if not len(initial_centres):
                return None
            centres = np.resize(initial_centres, (k, width))
            sizes = np.zeros(k, dtype=int)
        else:
            vectors = filter_valid_lines(parsed_df)
            centres = np.array(state["centres"])
            sizes = np.array(state["sizes"])
        [batch_stats] = compute_cluster_stats(vectors, [centres])
        centres = update_centres(
            centres,
            sizes + batch_stats.sizes,
            centres * sizes[:, None] + batch_stats.totals,
        )
        return {
            "centres": centres.tolist(),
            "sizes": (sizes + batch_stats.sizes).tolist(),
        }

    return update_model(lines, folder, update_state)


def read_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current centres and cluster sizes saved by :func:`keep_centres`."""
    state = get_model_state_log(spark, folder).latest or {"centres": [], "sizes": []}
    rows = [
        (cluster_id, dim, coordinate, size)
        for cluster_id, (centre, size) in enumerate(
            zip(state["centres"], state["sizes"])
        )
        for dim, coordinate in enumerate(centre, start=1)
    ]
    return from_rows(
        spark, rows, "cluster_id int, dim int, centre double, n_vectors bigint"
    )


def keep_linear_model(
    observations: DataFrame, folder: str, rate: float = 0.001
) -> DataStreamWriter:
    """Regress ``y`` on ``x1`` and ``x2``, taking one gradient step on the finite rows of each micro-batch."""

    def update_state(state: State | None, batch_df: DataFrame) -> State | None:
        moments = compute_column_moments(batch_df, PLANE_COLUMNS)
        if moments is None:
            return None
        old_model = (
            LinearModel(**state["model"])
            if state
            else LinearModel.unscaled(PLANE_COLUMNS[:-1], [0.0, 0.0])
        )
        new_model = gradient_step(old_model, moments, rate)
        losses = [model.mean_squared_error(moments) for model in (old_model, new_model)]
        return {"model": asdict(new_model), "n_rows": moments.n, "losses": losses}

    return update_model(observations, folder, update_state)


def read_linear_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Read the weights after each step of :func:`keep_linear_model`, with the batch loss before and after it."""
    rows = [
        (state["batch"], state["n_rows"], *state["model"]["weights"], *state["losses"])
        for state in get_model_state_log(spark, folder).history()
    ]
    schema = "batch int, n_rows bigint, theta1 double, theta2 double, mse_before double, mse_after double"
    return from_rows(spark, rows, schema)


def score_arriving_texts(
    texts: DataFrame, folder: str, model_path: str
) -> DataStreamWriter:
    """Score the unlabelled texts in the stream with a saved classifier and append the predictions."""
    return append_rows(
        TextClassifier.load(model_path).score(select_unlabelled(texts)).drop("body"),
        folder,
    )


def read_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions written by :func:`score_arriving_texts`."""
    return read_appended(spark, folder, _SCORE_SCHEMA)


@query
def stream_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes on a stream of ``svm_counts`` and return its priors and feature probabilities."""
    folder = replay(
        read_table(spark, data_dir, "svm_counts"),
        batch_by_hash("line_id"),
        keep_naive_bayes,
    )
    return describe_model(read_naive_bayes(spark, folder))


@query
def stream_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run online k-means on a stream of ``token_matrix`` and return the four centres with their cluster sizes."""
    job = partial(keep_centres, width=DENSE_WIDTHS["token_matrix"])
    return read_centres(
        spark,
        replay(
            read_table(spark, data_dir, "token_matrix"), batch_by_hash("line_id"), job
        ),
    )


@query
def stream_linreg_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``observations`` in four batches and return the weights and loss for each gradient step."""
    batch_id = round_robin_group("obs_id", N_MINI_BATCHES)
    return read_linear_steps(
        spark,
        replay(
            read_table(spark, data_dir, "observations"), batch_id, keep_linear_model
        ),
    )


@query
def stream_text_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a text classifier, apply it to a stream of ``short_texts``, and return the written scores."""
    model_path = scratch_path(spark, "text-classifier")
    TextClassifier.fit(labelled(short_texts(spark, data_dir))).save(model_path)
    job = partial(score_arriving_texts, model_path=model_path)
    return read_text_scores(
        spark,
        replay(
            read_table(spark, data_dir, "short_texts"), batch_by_hash("text_id"), job
        ),
    )
