"""Clustering and summary statistics for dense vectors: k-means, Gaussian mixtures, means and covariances."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    greatest,
    lit,
    log,
    log1p,
    sort_array,
    struct,
)

from tallyfit.catalog import command, query
from tallyfit.functions.columns import map_lookup
from tallyfit.functions.numbers import sum_or_zero
from tallyfit.functions.vectors import is_dense_vector
from tallyfit.models.centres import (
    Clusters,
    KMeansModel,
    assign_nearest_centres,
    mean_silhouettes,
    compute_cluster_stats,
)
from tallyfit.models.kmeans import (
    BYTES_PER_COORDINATE,
    first_distinct_vectors,
    fit_each_k,
    fit_kmeans,
    refine_centres,
)
from tallyfit.models.mixture import Mixture, fit_mixture
from tallyfit.models.training import estimate_required_partitions
from tallyfit.operators.cleaning import min_max_scale
from tallyfit.operators.moments import describe_vectors, compute_vector_moments
from tallyfit.operators.words import get_top_terms, with_normalized_term_vectors
from tallyfit.plans.access_logs import build_client_profiles, read_access_log
from tallyfit.plans.texts import short_texts
from tallyfit.plans.vector_files import parse_vector_table
from tallyfit.runtime import materialize, scratch_path
from tallyfit.sources.dense import format_dense, read_dense
from tallyfit.sources.files import require_paths_absent
from tallyfit.sources.inline import from_rows
from tallyfit.sources.tables import read_spread_table, write_table
from tallyfit.sources.text import write_lines
from tallyfit.sources.verdicts import (
    materialize_valid_lines,
    resolve_rejects_path,
    filter_valid_lines,
)

N_CLUSTERS = 4
SWEEP_KS = (3, 4)
ELBOW_KS = range(1, 16)
SELECTION_KS = tuple(range(2, 16))
EMBEDDING_WIDTH = 64
N_TOPIC_TERMS = 100
_CLUSTER_SCHEMA = (
    "cluster_id int, dim int, centre double, n_vectors bigint, cost double"
)
_MIXTURE_SCHEMA = "component int, dim_i int, dim_j int, weight double, mean_i double, covariance double"


def describe_clusters(vectors: DataFrame, model: KMeansModel) -> DataFrame:
    """Return one row per cluster and dimension with the centre coordinate, cluster size and cluster ``cost``."""
    [clusters] = compute_cluster_stats(vectors.select("vector"), [model.centres])
    rows = [
        (
            cluster_id,
            dim + 1,
            centre,
            clusters.sizes[cluster_id],
            clusters.costs[cluster_id],
        )
        for (cluster_id, dim), centre in np.ndenumerate(clusters.centres)
    ]
    return from_rows(vectors.sparkSession, rows, _CLUSTER_SCHEMA)


def sweep_cluster_counts(vectors: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Fit k-means for each k on materialized vectors and return the centres, cluster sizes and model costs."""
    return _describe_sweep(vectors.sparkSession, fit_each_k(vectors, ks))


def select_cluster_count(
    vectors: DataFrame, ks: Sequence[int], model_path: str, output_path: str
) -> DataFrame:
    """Fit k-means for each k, save the model with the best silhouette score, and write its cluster assignments.

    Ties go to the smaller k. If no k yields at least two clusters, none is marked best and the model with the
    smallest k is saved.
    """
    spark = vectors.sparkSession
    require_paths_absent(spark, model_path, output_path)
    clusters_by_k = fit_each_k(vectors, sorted(ks))
    scores = zip(clusters_by_k, mean_silhouettes(vectors, list(clusters_by_k.values())))
    silhouettes = {k: score for k, score in scores if score is not None}
    best_k = max(silhouettes, key=silhouettes.get, default=None)
    KMeansModel(clusters_by_k[best_k or min(ks)].centres).save(spark, model_path)
    KMeansModel.load(spark, model_path).assign(vectors).write.parquet(output_path)
    score_cols = {
        "silhouette": map_lookup(silhouettes, "k").cast("double"),
        "is_best": col("k").eqNullSafe(best_k),
    }
    return _describe_sweep(spark, clusters_by_k).drop("cost").withColumns(score_cols)


def _describe_sweep(
    spark: SparkSession, clusters_by_k: Mapping[int, Clusters]
) -> DataFrame:
    rows = [
        (
            k,
            cluster_id,
            dim + 1,
            centre,
            clusters.sizes[cluster_id],
            clusters.costs.sum(),
        )
        for k, clusters in clusters_by_k.items()
        for (cluster_id, dim), centre in np.ndenumerate(clusters.centres)
    ]
    return from_rows(spark, rows, f"k int, {_CLUSTER_SCHEMA}")


def cluster_with_checkpoints(vectors: DataFrame, k: int, folder: str) -> DataFrame:
    """Run k-means from the first k distinct vectors by ``line_id``, resuming from any checkpoint in ``folder``."""
    initial_centres = first_distinct_vectors(vectors, "line_id", k)
    return describe_clusters(vectors, refine_centres(vectors, initial_centres, folder))


def describe_mixture(spark: SparkSession, mixture: Mixture) -> DataFrame:
    """Return one row per component and dimension pair with the weight, the mean of ``dim_i`` and the covariance."""
    rows = [
        (
            component,
            i + 1,
            j + 1,
            mixture.weights[component],
            mixture.means[component, i],
            covariance,
        )
        for (component, i, j), covariance in np.ndenumerate(mixture.covariances)
    ]
    return from_rows(spark, rows, _MIXTURE_SCHEMA)


def cluster_texts(
    texts: DataFrame,
    matrix_path: str,
    k: int = N_CLUSTERS,
    n_terms: int = N_TOPIC_TERMS,
) -> DataFrame:
    """Cluster texts by normalized counts of the most frequent terms, and write the document-term matrix as text."""
    require_paths_absent(texts.sparkSession, matrix_path)
    texts = texts.select("text_id", "body").dropna(subset=["body"])
    vocabulary = get_top_terms(texts, "body", n_terms)
    # Repartition before vectorizing: short texts are cheaper to shuffle than their dense vectors.
    if n_partitions := estimate_required_partitions(
        texts, lit(BYTES_PER_COORDINATE * len(vocabulary))
    ):
        texts = texts.repartition(n_partitions)
    vectors = materialize(
        with_normalized_term_vectors(texts, "body", vocabulary).drop("body")
    )
    write_lines(vectors, matrix_path, format_dense("vector"))
    return (
        fit_kmeans(vectors, k)
        .assign(vectors)
        .select("text_id", "n_counted", "cluster_id")
    )


def cluster_clients(log_lines: DataFrame, k: int = N_CLUSTERS) -> DataFrame:
    """Cluster the client IPs in an access log by four behavioural features, each min-max scaled to [0, 1]."""
    features = {
        "volume": log("n_requests"),
        "variety": log("n_distinct_requests"),
        "traffic": log1p(greatest("total_bytes", lit(0))),
        "error_rate": col("n_errors") / col("n_requests"),
    }
    clients = materialize(
        build_client_profiles(log_lines).withColumns(features).select("ip", *features)
    )
    vectors = min_max_scale(clients, list(features), if_constant=0.0).withColumn(
        "vector", array(*features)
    )
    return fit_kmeans(vectors, k).assign(vectors).select("ip", *features, "cluster_id")


def compute_label_centroid_cost(vectors: DataFrame, width: int) -> DataFrame:
    """Assign each vector to the nearest ``label`` centroid and sum the squared distances per centroid."""
    label_stats = describe_vectors(vectors.dropna(subset=["label"]), ["label"])
    mean_vector = sort_array(collect_list(struct("dim", "mean_value")))["mean_value"]
    centres = materialize(label_stats.groupBy("label").agg(mean_vector.alias("vector")))
    assignments = assign_nearest_centres(vectors, centres, "label", width)
    costs = materialize(
        assignments.unionByName(centres.select("label"), allowMissingColumns=True)
        .groupBy("label")
        .agg(
            count("sq_distance").alias("n_vectors"),
            sum_or_zero("sq_distance").alias("cost"),
        )
    ).dropna(subset=["label"])
    return costs.withColumn("total_cost", costs.agg(F.sum("cost")).scalar())


def _read_vectors(
    spark: SparkSession, path: str, width: int | None, rejects_path: str | None = None
) -> DataFrame:
    return materialize_valid_lines(
        read_dense(spark, path, width), resolve_rejects_path(spark, rejects_path)
    )


@command
def sweep_vector_files(
    spark: SparkSession,
    input_path: str,
    ks: Sequence[int] = SWEEP_KS,
    width: int | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """Cluster files of space-separated vectors with k-means for each k, and report centres and costs."""
    return sweep_cluster_counts(
        _read_vectors(spark, input_path, width, rejects_path), ks
    )


@command
def cluster_vector_files(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    ks: Sequence[int] = SELECTION_KS,
    width: int | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """Select k for vector files by silhouette score, save the best k-means model, and write cluster assignments."""
    return select_cluster_count(
        _read_vectors(spark, input_path, width, rejects_path),
        ks,
        model_path,
        output_path,
    )


@command
def score_kmeans_files(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    rejects_path: str | None = None,
) -> DataFrame:
    """Score vector files with a saved k-means model and write the vectors and cluster assignments as Parquet."""
    require_paths_absent(spark, output_path, rejects_path)
    model = KMeansModel.load(spark, model_path)
    vectors = _read_vectors(spark, input_path, model.centres.shape[-1], rejects_path)
    return write_table(model.assign(vectors), output_path)


@command
def resume_vector_files(
    spark: SparkSession,
    input_path: str,
    folder: str,
    k: int = N_CLUSTERS,
    width: int | None = None,
) -> DataFrame:
    """Run k-means from the first k distinct input vectors; rerun with the same checkpoint folder to resume."""
    return cluster_with_checkpoints(_read_vectors(spark, input_path, width), k, folder)


@command
def fit_mixture_files(
    spark: SparkSession,
    input_path: str,
    k: int = 2,
    width: int | None = None,
    model_path: str | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """Fit a Gaussian mixture to files of space-separated vectors and report its weights, means and covariances."""
    require_paths_absent(spark, model_path, rejects_path)
    mixture = fit_mixture(_read_vectors(spark, input_path, width, rejects_path), k)
    if model_path is not None:
        mixture.save(spark, model_path)
    return describe_mixture(spark, mixture)


@command
def score_mixture_files(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    rejects_path: str | None = None,
) -> DataFrame:
    """Score vector files with a saved mixture and write each line, its memberships and log density as Parquet."""
    require_paths_absent(spark, output_path, rejects_path)
    mixture = Mixture.load(spark, model_path)
    parsed = read_dense(spark, input_path, mixture.means.shape[-1])
    vectors = materialize_valid_lines(
        parsed, resolve_rejects_path(spark, rejects_path), with_text=True
    )
    return write_table(mixture.assign(vectors).drop("vector"), output_path)


def _load_vector_table(
    spark: SparkSession, data_dir: str, table: str, rejects_path: str | None = None
) -> DataFrame:
    return materialize_valid_lines(
        parse_vector_table(spark, data_dir, table), rejects_path
    )


def _load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings = read_spread_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "label", col("embedding").cast("array<double>").alias("vector")
    )
    return vectors.filter(is_dense_vector("vector", EMBEDDING_WIDTH))


def _fit_and_reload_mixture(vectors: DataFrame) -> Mixture:
    spark = vectors.sparkSession
    path = scratch_path(spark, "mixture-model")
    fit_mixture(vectors).save(spark, path)
    return Mixture.load(spark, path)


@query
def kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with k = 4 on ``token_matrix`` and return each cluster's centre, size and cost."""
    vectors = _load_vector_table(spark, data_dir, "token_matrix")
    return describe_clusters(vectors, fit_kmeans(vectors, N_CLUSTERS))


@query
def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ``token_matrix`` for k = 3 and 4, and return each model's centres, cluster sizes and cost."""
    vectors = _load_vector_table(
        spark, data_dir, "token_matrix", resolve_rejects_path(spark)
    )
    return sweep_cluster_counts(vectors, SWEEP_KS)


@query
def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means cost of ``embeddings`` for k = 1 to 15, for choosing k with the elbow method."""
    vectors = materialize(_load_embeddings(spark, data_dir).select("vector"))
    return sweep_cluster_counts(vectors, ELBOW_KS).drop("n_vectors")


@query
def kmeans_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select k from 2 to 15 for ``token_matrix`` by silhouette score, and save the model and cluster assignments."""
    vectors = _load_vector_table(
        spark, data_dir, "token_matrix", resolve_rejects_path(spark)
    )
    paths = scratch_path(spark, "kmeans-model"), scratch_path(spark, "clusters")
    return select_cluster_count(vectors, SELECTION_KS, *paths)


@query
def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save k-means with k = 4 on ``token_matrix``, then assign clusters with the reloaded model."""
    vectors = _load_vector_table(spark, data_dir, "token_matrix")
    path = scratch_path(spark, "kmeans-model")
    fit_kmeans(vectors, N_CLUSTERS).save(spark, path)
    return (
        KMeansModel.load(spark, path)
        .assign(vectors)
        .select("line_id", "cluster_id", "sq_distance")
    )


@query
def kmeans_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means from the first four distinct vectors of ``token_matrix``, checkpointing each iteration."""
    vectors = _load_vector_table(spark, data_dir, "token_matrix")
    return cluster_with_checkpoints(
        vectors, N_CLUSTERS, scratch_path(spark, "kmeans-iterations")
    )


@query
def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means cost of ``embeddings`` using each label's mean vector as a cluster centre."""
    return compute_label_centroid_cost(
        _load_embeddings(spark, data_dir), EMBEDDING_WIDTH
    )


@query
def gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two full-covariance Gaussians to ``mixture_points`` and return their weights, means and covariances."""
    vectors = _load_vector_table(
        spark, data_dir, "mixture_points", resolve_rejects_path(spark)
    )
    return describe_mixture(spark, fit_mixture(vectors))


@query
def gmm_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a mixture on ``mixture_points``, and return each component's parameters and point count."""
    vectors = _load_vector_table(spark, data_dir, "mixture_points")
    mixture = _fit_and_reload_mixture(vectors)
    sizes = (
        mixture.assign(vectors).groupBy("component").agg(count("*").alias("n_points"))
    )
    return (
        describe_mixture(spark, mixture)
        .join(sizes, "component", "left")
        .fillna({"n_points": 0})
    )


@query
def gmm_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ``mixture_points`` with a saved and reloaded mixture, returning component membership and log density."""
    vectors = _load_vector_table(spark, data_dir, "mixture_points")
    assignments = _fit_and_reload_mixture(vectors).assign(vectors)
    return assignments.select(
        "line_id",
        "component",
        col("memberships")[0].alias("probability_0"),
        "log_density",
    )


@query
def text_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ``short_texts`` into four topics by normalized counts of the 100 most frequent terms."""
    return cluster_texts(
        short_texts(spark, data_dir), scratch_path(spark, "token-matrix")
    )


@query
def log_client_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the clients in ``access_log`` into four clusters by volume, variety, traffic and error rate."""
    return cluster_clients(read_access_log(spark, data_dir))


@query
def vector_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean vector and full covariance matrix of ``token_matrix``."""
    moments = compute_vector_moments(
        filter_valid_lines(parse_vector_table(spark, data_dir, "token_matrix"))
    )
    covariance_entries = np.ndenumerate(moments.covariance) if moments else []
    rows = [
        (i + 1, j + 1, moments.n, moments.mean[i], covariance)
        for (i, j), covariance in covariance_entries
    ]
    return from_rows(
        spark,
        rows,
        "dim_i int, dim_j int, n_vectors bigint, mean_i double, covariance double",
    )


@query
def vector_mean_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, min and max of ``embeddings`` per label and dimension."""
    return describe_vectors(_load_embeddings(spark, data_dir), ["label"])
