"""Feature extraction and classification for short texts."""

from pyspark.ml.classification import NaiveBayes as VectorNaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from tallyfit.catalog import command, query
from tallyfit.functions.text import terms, tokens
from tallyfit.models.binary import (
    fit_logistic,
    is_binary,
    predicted_label,
    with_probability,
)
from tallyfit.models.forest import fit_forest
from tallyfit.models.naive_bayes import NaiveBayes
from tallyfit.models.text_classifier import (
    N_BUCKETS,
    TextClassifier,
    tune_hyperparameters,
)
from tallyfit.models.training import repartition_for_training
from tallyfit.operators.entries import term_entries, term_vectors
from tallyfit.operators.metrics import share_right
from tallyfit.operators.roc import exact_area
from tallyfit.operators.splitting import assign_splits, in_split
from tallyfit.operators.words import (
    build_vocabulary,
    count_indexed_terms,
    explain_hashed_counts,
    with_hashed_counts,
)
from tallyfit.runtime import materialize, run_concurrently, scratch_path
from tallyfit.sources import files
from tallyfit.sources.libsvm import format_libsvm
from tallyfit.sources.tables import read_spread_table, read_table, write_table
from tallyfit.sources.text import write_lines

CANDIDATE_CLASSIFIERS = {
    "bayes": lambda train_df: VectorNaiveBayes(
        smoothing=1.0, modelType="multinomial"
    ).fit(train_df),
    "logistic": lambda train_df: fit_logistic(train_df, penalty=0.1),
    "forest": lambda train_df: fit_forest(train_df, n_trees=20, max_depth=8),
}


def labelled(texts: DataFrame) -> DataFrame:
    """Select ``text_id``, ``body`` and ``label`` for texts with a non-null body and a ``class_label`` of 0 or 1."""
    valid_df = texts.filter(col("body").isNotNull() & is_binary("class_label"))
    return valid_df.select("text_id", "body", col("class_label").alias("label"))


def select_unlabelled(texts: DataFrame) -> DataFrame:
    """Select ``text_id`` and ``body`` for texts with a null ``class_label``."""
    return texts.filter(col("class_label").isNull()).select("text_id", "body")


def classify_texts(
    labelled_texts: DataFrame,
    unlabelled_texts: DataFrame,
    model_path: str | None = None,
) -> DataFrame:
    """Tune and fit a classifier on ``body`` and ``label``, optionally save it, and score the unlabelled texts."""
    files.require_paths_absent(labelled_texts.sparkSession, model_path)
    classifier, _ = TextClassifier.fit_best(labelled_texts)
    if model_path is not None:
        classifier.save(model_path)
    scored_df = classifier.score(unlabelled_texts)
    probability_0 = (1 - col("probability_1")).alias("probability_0")
    return scored_df.select(
        *unlabelled_texts.columns, probability_0, "probability_1", "prediction"
    )


def classify_by_vocabulary(
    labelled_texts: DataFrame, unlabelled_texts: DataFrame
) -> DataFrame:
    """Predict each unlabelled text's class and its probability using naive Bayes over the full training vocabulary."""
    model = NaiveBayes.fit(
        term_entries(labelled_texts, ["label"], terms("body")), labels=(0.0, 1.0)
    )
    scored_df = model.predict(
        term_vectors(unlabelled_texts, ["text_id"], terms("body")), ["text_id"]
    )
    null_body_df = unlabelled_texts.filter(col("body").isNull()).select("text_id")
    return scored_df.unionByName(null_body_df, allowMissingColumns=True)


def export_libsvm(labelled_texts: DataFrame, output_path: str) -> DataFrame:
    """Write term counts as LIBSVM to ``output_path/lines`` and terms as Parquet to ``output_path/vocabulary``."""
    files.require_paths_absent(labelled_texts.sparkSession, output_path)
    vocabulary = build_vocabulary(labelled_texts, "body")
    vocabulary.write.parquet(f"{output_path}/vocabulary")
    term_counts = count_indexed_terms(
        labelled_texts, ["text_id", "label"], "body", vocabulary
    )
    line = format_libsvm(col("label").cast("int"), "term_counts")
    lines = materialize(term_counts.select("text_id", line.alias("line")))
    write_lines(lines, f"{output_path}/lines")
    return lines


def compare_classifiers(labelled_texts: DataFrame, report_path: str) -> DataFrame:
    """Train and evaluate each of :data:`CANDIDATE_CLASSIFIERS` on the same 60/40 train/test split.

    Each model's test accuracy and ROC AUC are written to ``metrics.json`` in the ``report_path`` directory.
    """
    spark = labelled_texts.sparkSession
    files.require_paths_absent(spark, report_path)
    features_df = with_hashed_counts(labelled_texts, "body", N_BUCKETS).drop("body")
    split_df = materialize(assign_splits(features_df, key="text_id"))
    train_df = repartition_for_training(in_split(split_df, "train"), width=N_BUCKETS)
    test_df = in_split(split_df, "test")
    if train_df.select("label").distinct().count() < 2:
        raise ValueError("a comparison needs training texts of both classes")
    for name, model in zip(
        CANDIDATE_CLASSIFIERS,
        run_concurrently(
            spark, lambda fit: fit(train_df), CANDIDATE_CLASSIFIERS.values()
        ),
    ):
        test_df = with_probability(model, test_df, name)
    test_df = materialize(test_df.drop("features"))

    scores = test_df.unpivot("label", list(CANDIDATE_CLASSIFIERS), "model", "score")
    scores = scores.withColumn("prediction", predicted_label("score"))
    aucs = dict(exact_area(scores, ["model"]).collect())
    accuracies = dict(scores.groupBy("model").agg(share_right()).collect())
    metrics = [
        {"model": name, "accuracy": accuracies.get(name), "auc": aucs.get(name)}
        for name in CANDIDATE_CLASSIFIERS
    ]
    files.write_json(spark, f"{report_path}/metrics.json", metrics)

    best_model_name = max(CANDIDATE_CLASSIFIERS, key=lambda name: aucs.get(name) or 0.0)
    all_texts = test_df.unionByName(
        in_split(split_df, "train").drop("features"), allowMissingColumns=True
    )
    renamed_df = all_texts.withColumnsRenamed(
        {name: f"p_{name}" for name in CANDIDATE_CLASSIFIERS}
    )
    return renamed_df.withColumn("best_model", lit(best_model_name))


@command
def classify_text_files(
    spark: SparkSession,
    labelled_path: str,
    unlabelled_path: str,
    model_path: str | None = None,
) -> DataFrame:
    """Tune a classifier on Parquet texts with a ``class_label``, and score unlabelled Parquet texts."""
    unlabelled_texts = spark.read.parquet(unlabelled_path).select("text_id", "body")
    return classify_texts(
        labelled(spark.read.parquet(labelled_path)), unlabelled_texts, model_path
    )


@command
def train_text_files(
    spark: SparkSession, labelled_path: str, model_path: str
) -> DataFrame:
    """Tune a classifier on Parquet texts with a ``class_label``, save the best model, and report the tuning results."""
    files.require_paths_absent(spark, model_path)
    classifier, grid_search = TextClassifier.fit_best(
        labelled(spark.read.parquet(labelled_path))
    )
    classifier.save(model_path)
    return grid_search.report(spark)


@command
def score_text_files(
    spark: SparkSession, model_path: str, input_path: str, output_path: str
) -> DataFrame:
    """Score the ``body`` of Parquet texts with a saved classifier, and write the scored rows as Parquet."""
    files.require_paths_absent(spark, output_path)
    return write_table(
        TextClassifier.load(model_path).score(spark.read.parquet(input_path)),
        output_path,
    )


def short_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``short_texts`` table."""
    return read_spread_table(spark, data_dir, "short_texts")


@query
def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each text, split it on ASCII whitespace, and return the tokens with their 1-based positions."""
    tokens_df = short_texts(spark, data_dir).select(
        "text_id", posexplode(tokens("body")).alias("pos", "token")
    )
    return tokens_df.withColumn("pos", col("pos") + 1)


@query
def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each text's tokens into 1,000 buckets, and return each token's bucket and that bucket's term frequency."""
    return explain_hashed_counts(
        short_texts(spark, data_dir), "text_id", "body", N_BUCKETS
    )


@query
def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic train/test split of roughly 60/40 by hashing ``text_id``."""
    return assign_splits(
        read_table(spark, data_dir, "short_texts").select("text_id", "class_label"),
        key="text_id",
    )


@query
def text_to_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled texts as LIBSVM term counts with their vocabulary, and return each text's line."""
    return export_libsvm(
        labelled(short_texts(spark, data_dir)), scratch_path(spark, "term-counts")
    )


@query
def text_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the bucket count and regularization of a logistic text classifier, and score the unlabelled texts."""
    texts = short_texts(spark, data_dir)
    return classify_texts(labelled(texts), select_unlabelled(texts))


@query
def text_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the text classifier's validation ROC AUC for six hyperparameter combinations on each of two folds."""
    return tune_hyperparameters(labelled(short_texts(spark, data_dir))).report(spark)


@query
def text_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the unlabelled texts with naive Bayes over the full vocabulary, avoiding hash collisions."""
    texts = short_texts(spark, data_dir)
    return classify_by_vocabulary(labelled(texts), select_unlabelled(texts))


@query
def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare naive Bayes, logistic regression and a random forest on the same features and test set."""
    comparison_df = compare_classifiers(
        labelled(short_texts(spark, data_dir)), scratch_path(spark, "classifier-report")
    )
    return comparison_df.withColumnRenamed("label", "class_label")
