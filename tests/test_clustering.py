"""Tests for k-means and Gaussian mixtures against NumPy reference implementations."""

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import spark_partition_id

from tallyfit.models import kmeans as kmeans_model
from tallyfit.models.centres import KMeansModel, nearest
from tallyfit.models.kmeans import fit_each_k, fit_kmeans, refine_centres
from tallyfit.models.mixture import fit_mixture
from tallyfit.operators.moments import compute_vector_moments
from tallyfit.plans import clustering
from tallyfit.plans.access_logs_sql import CLIENT_PROFILES_SQL
from tallyfit.runtime import materialize, get_shared_dir
from tallyfit.sources.inline import from_rows
from tallyfit.sources.tables import read_table
from tests.support import (
    load_dense_matrix,
    make_line_rows,
    run_sql,
    total_sum_of_squares,
    sq_distances,
    write_tables,
    read_output_lines,
)


def to_vector_df(spark, matrix):
    return materialize(
        from_rows(spark, [(row,) for row in matrix.tolist()], "vector array<double>")
    )


def extract_centres(summary):
    return summary.pivot(index="cluster_id", columns="dim", values="centre").to_numpy()


def compute_cluster_means(points, clusters):
    """Return the mean of each non-empty cluster and each point's index into those means."""
    ids, cluster_indices = np.unique(clusters, return_inverse=True)
    return (
        np.array(
            [points[cluster_indices == index].mean(axis=0) for index in range(len(ids))]
        ),
        cluster_indices,
    )


def assert_kmeans_converged(points, summary):
    distances = sq_distances(points, extract_centres(summary))
    cost = distances.min(axis=1).sum()
    np.testing.assert_allclose(summary.cost, cost, atol=1e-9)
    means, cluster_indices = compute_cluster_means(points, distances.argmin(axis=1))
    assert ((points - means[cluster_indices]) ** 2).sum() >= 0.99 * cost - 1e-9
    return cost, np.bincount(distances.argmin(axis=1), minlength=distances.shape[1])


def assert_tight_clusters(points, clusters, max_variance_ratio):
    means, cluster_indices = compute_cluster_means(points, clusters)
    assert set(clusters) == {0, 1, 2, 3}
    assert (
        np.mean(sq_distances(points, means).argmin(axis=1) == cluster_indices) >= 0.97
    )
    assert (
        (points - means[cluster_indices]) ** 2
    ).sum() < max_variance_ratio * total_sum_of_squares(points)


def reference_kmeans(points, centres, n_iterations=30):
    centres = centres.copy()
    for _ in range(n_iterations):
        clusters = sq_distances(points, centres).argmin(axis=1)
        for cluster in set(clusters):
            centres[cluster] = points[clusters == cluster].mean(axis=0)
    return centres


def weighted_log_densities(points, weights, means, covariances):
    columns = []
    for weight, mean, covariance in zip(weights, means, covariances):
        sq_mahalanobis = np.sum(
            (points - mean) @ np.linalg.inv(covariance) * (points - mean), axis=1
        )
        columns.append(
            np.log(weight)
            - (sq_mahalanobis + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2
        )
    return np.column_stack(columns)


def extract_mixture_params(summary):
    summary = summary.sort_values(["component", "dim_i", "dim_j"])
    weights, means, covariances = (
        summary[["weight", "mean_i", "covariance"]].to_numpy().T.reshape(3, 2, 3, 3)
    )
    return weights[:, 0, 0], means[:, :, 0], covariances


@pytest.mark.parametrize("data_dir", ["sample", "odd"], indirect=True)
def test_sweep_reports_converged_models(spark, data_dir):
    _, points = load_dense_matrix(data_dir, "token_matrix", 16)
    result = clustering.kmeans_sweep(spark, data_dir).toPandas()
    assert len(result) == (3 + 4) * 16
    for _, summary in result.groupby("k"):
        cost, sizes = assert_kmeans_converged(points, summary)
        assert list(summary.n_vectors) == list(
            sizes[summary.cluster_id]
        ) and cost < 0.75 * total_sum_of_squares(points)


def test_kmeans_reports_cost_per_cluster(spark, sample):
    _, points = load_dense_matrix(sample, "token_matrix", 16)
    summary = clustering.kmeans(spark, sample).toPandas()
    distances = sq_distances(points, extract_centres(summary))
    costs = np.bincount(distances.argmin(axis=1), distances.min(axis=1))
    np.testing.assert_allclose(summary.cost, costs[summary.cluster_id])
    assert len(costs) == 4 and costs.sum() < 0.75 * total_sum_of_squares(points)


def test_elbow_cost_starts_at_total_sum_of_squares_and_stays_below_it(spark, sample):
    points = np.array(
        run_sql(sample, "SELECT embedding FROM embeddings")[0].drop_null().to_pylist()
    )
    result = clustering.kmeans_elbow(spark, sample).toPandas()
    assert dict(result.groupby("k").cluster_id.nunique()) == {
        k: k for k in range(1, 16)
    }
    costs = [
        assert_kmeans_converged(points, summary)[0]
        for _, summary in result.groupby("k")
    ]
    assert (
        costs[0] == pytest.approx(total_sum_of_squares(points))
        and max(costs[1:]) < costs[0]
    )


def test_cluster_count_is_capped_at_distinct_vector_count(spark, odd):
    result = clustering.kmeans_elbow(spark, odd).toPandas()
    assert dict(result.groupby("k").cluster_id.nunique()) == {
        k: min(k, 3) for k in range(1, 16)
    }


def test_nearest_is_exact_with_many_centres_and_large_offset():
    rng = np.random.default_rng(1)
    points, centres = (
        1e9 + rng.integers(40, size=(n_rows, 2)) for n_rows in (5000, 1000)
    )
    clusters, distances = nearest(points, centres)
    expected = sq_distances(points, centres)
    assert list(clusters) == list(expected.argmin(axis=1)) and list(distances) == list(
        expected.min(axis=1)
    )


def test_initialization_yields_k_clusters_despite_extreme_outliers(spark):
    vectors_df = to_vector_df(
        spark, np.array([[1e3**power] for power in range(10)] * 2)
    )
    assert (
        len(fit_kmeans(vectors_df, 8).centres)
        == len(fit_each_k(vectors_df, [8])[8].centres)
        == 8
    )


def test_saved_model_assigns_every_line(spark, sample):
    ids, points = load_dense_matrix(sample, "token_matrix", 16)
    assignments = (
        clustering.kmeans_assign(spark, sample).toPandas().sort_values("line_id")
    )
    assert list(assignments.line_id) == ids
    assert_tight_clusters(points, assignments.cluster_id, 0.75)
    means, cluster_indices = compute_cluster_means(points, assignments.cluster_id)
    assert assignments.sq_distance.sum() == pytest.approx(
        ((points - means[cluster_indices]) ** 2).sum(), rel=0.01
    )


@pytest.mark.parametrize("data_dir", ["sample", "odd"], indirect=True)
def test_warm_start_matches_reference_kmeans(spark, data_dir):
    _, points = load_dense_matrix(data_dir, "token_matrix", 16)
    expected = reference_kmeans(
        points, np.array(list(dict.fromkeys(map(tuple, points)))[:4])
    )
    distances = sq_distances(points, expected)
    summary = clustering.kmeans_resume(spark, data_dir).toPandas()
    np.testing.assert_allclose(extract_centres(summary), expected)
    assert list(summary.n_vectors) == list(
        np.bincount(distances.argmin(axis=1), minlength=4)[summary.cluster_id]
    )
    costs = np.bincount(distances.argmin(axis=1), distances.min(axis=1), 4)
    np.testing.assert_allclose(summary.cost, costs[summary.cluster_id], atol=1e-12)


def test_interrupted_fit_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    points = np.random.default_rng(3).uniform(size=(400, 2))
    vectors_df, initial_model = to_vector_df(spark, points), KMeansModel(
        np.vstack([points[:3], [50.0, 50.0]])
    )
    original_iterate, n_calls = kmeans_model._iterate, 0

    def fail_on_third_call(*args):
        nonlocal n_calls
        n_calls += 1
        if n_calls == 3:
            raise InterruptedError
        return original_iterate(*args)

    monkeypatch.setattr(kmeans_model, "_iterate", fail_on_third_call)
    with pytest.raises(InterruptedError):
        refine_centres(vectors_df, initial_model, str(tmp_path), max_iterations=5)
    resumed_model = refine_centres(
        vectors_df.repartition(3), initial_model, str(tmp_path), max_iterations=5
    )
    assert n_calls == 6
    np.testing.assert_allclose(
        resumed_model.centres, reference_kmeans(points, initial_model.centres, 5)
    )
    with pytest.raises(ValueError, match="other centres"):
        refine_centres(vectors_df, KMeansModel(points[:2]), str(tmp_path))
    with pytest.raises(ValueError, match="other vectors"):
        refine_centres(to_vector_df(spark, points + 1), initial_model, str(tmp_path))


@pytest.mark.parametrize("data_dir", ["sample", "odd"], indirect=True)
def test_model_with_best_silhouette_is_saved_and_applied(spark, data_dir, tmp_path):
    _, points = load_dense_matrix(data_dir, "token_matrix", 16)
    paths = str(tmp_path / "model"), str(tmp_path / "clusters")
    result = clustering.select_cluster_count(
        to_vector_df(spark, points), range(2, 16), *paths
    ).toPandas()
    pairwise_distances = np.vstack(
        [sq_distances(chunk, points) for chunk in np.array_split(points, 4)]
    )
    for _, summary in result.groupby("k"):
        _, cluster_indices = compute_cluster_means(
            points, sq_distances(points, extract_centres(summary)).argmin(axis=1)
        )
        is_member = np.eye(cluster_indices.max() + 1, dtype=bool)[cluster_indices]
        sums = pairwise_distances @ is_member
        sizes = is_member.sum(axis=0)
        intra_dist = sums[is_member] / np.maximum(sizes[cluster_indices] - 1, 1)
        inter_dist = np.where(is_member, np.inf, sums / sizes).min(1)
        scores = np.where(
            sizes[cluster_indices] > 1,
            (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
            0,
        )
        np.testing.assert_allclose(summary.silhouette, scores.mean(), atol=1e-9)
    best = result[result.is_best]
    assert set(best.k) == {result[result.silhouette == result.silhouette.max()].k.min()}
    np.testing.assert_array_equal(
        KMeansModel.load(spark, paths[0]).centres, extract_centres(best)
    )
    cluster_sizes_df = spark.read.parquet(paths[1]).groupBy("cluster_id").count()
    assert dict(cluster_sizes_df.collect()) == dict(
        zip(best.cluster_id, best.n_vectors)
    )


@pytest.mark.parametrize(
    "query", [clustering.kmeans_sweep, clustering.gaussian_mixture]
)
def test_fit_checkpoints_input_at_most_once_and_leaves_nothing_cached(
    spark, odd, query
):
    def list_checkpoints():
        return set(Path(get_shared_dir(spark).removeprefix("file:")).glob("rdd-*"))

    existing_checkpoints = list_checkpoints()
    query(spark, odd)
    assert (
        len(list_checkpoints() - existing_checkpoints) <= 1
        and spark._jsparkSession.sharedState().cacheManager().isEmpty()
    )


def test_text_clusters_match_exported_document_term_matrix(spark, sample, tmp_path):
    texts = run_sql(
        sample,
        "SELECT text_id, body FROM short_texts WHERE body IS NOT NULL ORDER BY text_id",
    )
    term_counts = [
        Counter(re.findall(r"\S+", body.lower(), re.ASCII))
        for body in texts["body"].to_pylist()
    ]
    corpus_counts = Counter(
        term for counts in term_counts for term in counts.elements()
    )
    vocabulary = sorted(corpus_counts, key=lambda term: (-corpus_counts[term], term))[
        :100
    ]
    matrix = np.array([[counts[term] for term in vocabulary] for counts in term_counts])
    points = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)

    result = clustering.cluster_texts(
        read_table(spark, sample, "short_texts"), str(tmp_path / "matrix")
    )
    result = result.toPandas().sort_values("text_id")
    assert list(result.text_id) == texts["text_id"].to_pylist() and list(
        result.n_counted
    ) == list(matrix.sum(axis=1))
    assert_tight_clusters(points, result.cluster_id, 0.95)
    exported_matrix = np.loadtxt(read_output_lines(tmp_path / "matrix"))
    assert Counter(map(tuple, exported_matrix.round(9))) == Counter(
        map(tuple, points.round(9))
    )


@pytest.mark.parametrize("bodies", [["", " ", None], ["a", "A", "a a"]])
def test_equivalent_texts_share_a_cluster(spark, tmp_path, bodies):
    result = clustering.text_clustering(
        spark, write_tables(tmp_path, short_texts=make_line_rows(bodies, None))
    ).collect()
    assert [row["cluster_id"] for row in result] == [
        0 for body in bodies if body is not None
    ]


@pytest.mark.parametrize("data_dir", ["sample", "odd"], indirect=True)
def test_client_features_are_min_max_scaled(spark, data_dir):
    clients = run_sql(data_dir, CLIENT_PROFILES_SQL).to_pandas().sort_values("ip")
    log_volumes = np.log(
        [
            clients.n_requests,
            clients.n_distinct_requests,
            1 + clients.total_bytes.clip(lower=0),
        ]
    )
    features = np.column_stack([*log_volumes, clients.n_errors / clients.n_requests])
    result = (
        clustering.log_client_clustering(spark, data_dir).toPandas().sort_values("ip")
    )
    assert list(result.ip) == list(clients.ip)
    np.testing.assert_allclose(
        result.iloc[:, 1:5],
        (features - features.min(axis=0)) / np.ptp(features, axis=0),
        atol=1e-12,
    )


def test_clients_form_tight_clusters(spark, sample):
    result = clustering.log_client_clustering(spark, sample).toPandas()
    assert_tight_clusters(result.iloc[:, 1:5].to_numpy(), result.cluster_id, 0.6)


@pytest.mark.parametrize("data_dir", ["sample", "odd"], indirect=True)
def test_mixture_parameters_are_valid(spark, data_dir):
    _, points = load_dense_matrix(data_dir, "mixture_points", 3)
    weights, means, covariances = extract_mixture_params(
        clustering.gaussian_mixture(spark, data_dir).toPandas()
    )
    assert weights[0] >= weights[1] > 0 and weights.sum() == pytest.approx(1)
    np.testing.assert_allclose(weights @ means, points.mean(axis=0))
    assert (covariances == covariances.mT).all() and (
        np.linalg.eigvalsh(covariances) > 0
    ).all()


def test_mixture_converges_and_scores_training_points(spark, sample):
    ids, points = load_dense_matrix(sample, "mixture_points", 3)
    components = clustering.gmm_components(spark, sample).toPandas()
    log_joint = weighted_log_densities(points, *extract_mixture_params(components))
    log_density = np.logaddexp(*log_joint.T)
    memberships = np.exp(log_joint.T - log_density)
    baseline_log_density = weighted_log_densities(
        points, [1], [points.mean(axis=0)], [np.cov(points.T, bias=True)]
    )
    assert log_density.mean() > baseline_log_density.mean() + 0.3

    next_means = [
        np.average(points, axis=0, weights=weights) for weights in memberships
    ]
    next_covariances = [
        np.cov(points.T, aweights=weights, bias=True) for weights in memberships
    ]
    next_log_joint = weighted_log_densities(
        points, memberships.mean(axis=1), next_means, next_covariances
    )
    assert np.logaddexp(*next_log_joint.T).sum() - log_density.sum() < 0.01

    assignments = clustering.gmm_assign(spark, sample).toPandas().sort_values("line_id")
    assert list(assignments.line_id) == ids and list(assignments.component) == list(
        memberships[0] < 0.5
    )
    np.testing.assert_allclose(assignments.probability_0, memberships[0], atol=1e-9)
    np.testing.assert_allclose(assignments.log_density, log_density)
    assert list(components.n_points) == list(
        np.bincount(assignments.component)[components.component]
    )


@pytest.fixture(scope="module")
def clouds():
    noise = np.random.default_rng(0).normal(size=(900, 3))
    return noise + 4 * (np.arange(900) % 3 == 0)[:, None]


def test_mixture_matches_mllib_regardless_of_scale(spark, clouds):
    features_df = to_vector_df(spark, clouds).select(
        array_to_vector("vector").alias("features")
    )
    mllib_model = GaussianMixture(k=2, seed=1).fit(features_df)
    expected = [
        mllib_model.gaussians[index].mean
        for index in np.argsort(mllib_model.weights)[::-1]
    ]
    for scale in (1.0, 1e8):
        np.testing.assert_allclose(
            fit_mixture(to_vector_df(spark, clouds * scale)).means / scale,
            expected,
            atol=1e-3,
        )


def test_mixture_handles_duplicates_and_outliers(spark, clouds):
    mixture = fit_mixture(
        to_vector_df(spark, np.vstack([clouds, np.tile([30.0, 0.0, 0.0], (450, 1))]))
    )
    assert mixture.weights == pytest.approx([2 / 3, 1 / 3])
    for row in mixture.assign(
        to_vector_df(spark, np.array([[30.0, 0, 0], [1e6, 0, 0], [1e300, -1e300, 0]]))
    ).collect():
        assert np.isfinite(row["log_density"]) and sum(
            row["memberships"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "strays",
    [["1e8 0 0"], ["1e12 1e12 -1e12"], ["1e200 0 0"], ["1e200 0 0", "-1e300 1e9 5"]],
)
def test_training_outliers_do_not_affect_main_component(spark, clouds, strays):
    vectors_df = to_vector_df(spark, np.vstack([np.loadtxt(strays, ndmin=2), clouds]))
    mixture = fit_mixture(vectors_df)
    np.testing.assert_allclose(mixture.deviations[0], clouds.std(axis=0), rtol=1e-7)
    np.testing.assert_allclose(
        mixture.correlations[0], np.corrcoef(clouds.T), rtol=1e-7
    )
    assignments = mixture.assign(vectors_df).toPandas()
    assert np.isfinite(
        assignments.log_density
    ).all() and assignments.component.sum() == len(strays)


def test_mixture_recovers_covariances_of_well_separated_clusters(spark, clouds):
    mixture = fit_mixture(to_vector_df(spark, np.vstack([clouds, clouds[:600] + 1e7])))
    expected = [np.cov(points.T, bias=True) for points in (clouds, clouds[:600])]
    np.testing.assert_allclose(mixture.covariances, expected, rtol=1e-6)


def test_mixture_handles_identical_points(spark):
    mixture = fit_mixture(to_vector_df(spark, np.full((5, 2), 0.1)))
    assert mixture.weights == pytest.approx(
        [0.5, 0.5]
    ) and mixture.means == pytest.approx(np.full((2, 2), 0.1))


def test_covariance_is_numerically_stable_with_large_offset(spark, clouds):
    moments = compute_vector_moments(to_vector_df(spark, clouds + 1e9))
    np.testing.assert_allclose(
        moments.covariance, np.cov(clouds.T, bias=True), rtol=1e-6
    )


@pytest.mark.parametrize(
    "query",
    [
        clustering.kmeans_sweep,
        clustering.kmeans_elbow,
        clustering.kmeans_select,
        clustering.kmeans_assign,
        clustering.kmeans_resume,
        clustering.gaussian_mixture,
        clustering.gmm_components,
        clustering.gmm_assign,
        clustering.text_clustering,
        clustering.log_client_clustering,
    ],
)
def test_empty_input_returns_no_clusters(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_text_and_vector_partition_counts_scale_with_input_size(
    spark, tmp_path, monkeypatch
):
    partition_sizes = []
    original_pack = kmeans_model.pack

    def spy_pack(vectors_df):
        partition_sizes.append(
            [
                row["count"]
                for row in vectors_df.groupBy(spark_partition_id()).count().collect()
            ]
        )
        return original_pack(vectors_df)

    monkeypatch.setattr(kmeans_model, "pack", spy_pack)
    monkeypatch.setattr(
        "tallyfit.models.training._MAX_TASK_BYTES", 30_000, raising=False
    )
    ids_df = spark.range(1000, numPartitions=8)
    texts_df = ids_df.selectExpr(
        "id AS text_id", "if(id % 2 = 0, 'even', 'odd') AS body"
    )
    assignments = clustering.cluster_texts(
        texts_df, str(tmp_path / "matrix"), k=2
    ).collect()
    assert len({(row.text_id + row.cluster_id) % 2 for row in assignments}) == 1
    assert fit_kmeans(
        ids_df.selectExpr("array(double(id % 2)) AS vector"), 2
    ).centres.tolist() == [[0], [1]]
    assert (
        list(map(sum, partition_sizes)) == [1000, 1000]
        and max(map(max, partition_sizes)) < 70
    )
