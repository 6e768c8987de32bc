"""Least-squares linear regression: feature scaling, training, prediction and model comparison."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyfit.catalog import command, query
from tallyfit.functions.numbers import is_finite
from tallyfit.functions.sampling import round_robin_group
from tallyfit.functions.text import terms
from tallyfit.models.least_squares import (
    LinearModel,
    iter_minibatch_descent,
    fit_batch_gradient_descent,
    fit_exact,
    tune_learning_rate,
)
from tallyfit.models.term_weights import fit_term_weights
from tallyfit.models.training import require_non_empty
from tallyfit.operators.cleaning import min_max_scale
from tallyfit.operators.metrics import squared_errors
from tallyfit.operators.moments import (
    ColumnMoments,
    compute_column_moments,
    compute_moments_by_group,
)
from tallyfit.plans.texts import labelled, short_texts
from tallyfit.sources.files import require_paths_absent
from tallyfit.sources.inline import from_rows
from tallyfit.sources.tables import read_table, write_table

LINE_COLUMNS = ("x1", "y")
PLANE_COLUMNS = ("x1", "x2", "y")
N_MINI_BATCHES = 4
LEARNING_RATES = (0.001, 0.01, 0.1)
SEARCH_FOLDS = 10
NEW_X = 20.0


def fit_simple_regression(moments: ColumnMoments | None) -> LinearModel | None:
    """Fit a line by batch gradient descent, or return None if the feature has fewer than two distinct values."""
    return (
        fit_batch_gradient_descent(moments)
        if moments and moments.low[0] < moments.high[0]
        else None
    )


@command
def train_regression_files(
    spark: SparkSession,
    train_path: str,
    model_path: str,
    target: str,
    features: Sequence[str],
    rate: float | None = None,
    steps: int | None = None,
    batch_by: str | None = None,
    batches: int = N_MINI_BATCHES,
) -> DataFrame:
    """Fit a linear model to columns of Parquet files by gradient descent, save it, and report its training loss.

    Rows with a non-finite feature or target are dropped. By default, fit with an intercept on min-max scaled features
    for 1,500 full-batch steps at learning rate 0.1. If ``batch_by`` names an integer column, assign mini-batches by
    that column modulo ``batches`` and fit on unscaled features, defaulting to at most 1,000 steps at rate 0.001.
    """
    require_paths_absent(spark, model_path)
    columns = [*features, target]
    train_df = spark.read.parquet(train_path).withColumns(
        {name: col(name).cast("double") for name in columns}
    )
    train_df = train_df.filter(is_finite(*columns))
    require_non_empty(train_df)
    if (rate is not None and rate <= 0) or (steps is not None and steps < 1):
        raise ValueError("the rate and the number of steps must be positive")
    if batch_by is None:
        model = fit_batch_gradient_descent(
            compute_column_moments(train_df, columns), rate or 0.1, steps or 1500
        )
    else:
        *_, (model, _, _) = iter_minibatch_descent(
            train_df, columns, batch_by, batches, rate or 0.001, steps or 1000
        )
    model.save(spark, model_path)
    return squared_errors(train_df, {"linear": model.prediction()}, target).select(
        "n_rows", "sse", "mse"
    )


@command
def score_regression_files(
    spark: SparkSession, model_path: str, input_path: str, output_path: str
) -> DataFrame:
    """Score Parquet rows with a saved linear model and write them; non-finite features yield a null prediction."""
    require_paths_absent(spark, output_path)
    prediction = LinearModel.load(spark, model_path).prediction()
    return write_table(
        spark.read.parquet(input_path).withColumn("prediction", prediction), output_path
    )


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _run_mini_batch_descent(
    observations: DataFrame,
) -> Iterator[tuple[LinearModel, float, float]]:
    return iter_minibatch_descent(observations, PLANE_COLUMNS, "obs_id", N_MINI_BATCHES)


def _prediction_or_null(model: LinearModel | None) -> Column:
    return model.prediction() if model else lit(None).cast("double")


@query
def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale both features of ``observations`` to [0, 1] using their observed min and max."""
    scaled = min_max_scale(_read_observations(spark, data_dir), ["x1", "x2"])
    return scaled.select(
        "obs_id", col("x1").alias("x1_scaled"), col("x2").alias("x2_scaled")
    )


@query
def linreg_batch_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress ``y`` on scaled ``x1`` with 1,500 batch gradient descent steps, and predict ``y`` for ``x1`` = 20."""
    moments = compute_column_moments(_read_observations(spark, data_dir), LINE_COLUMNS)
    model = fit_simple_regression(moments)
    feature_stats = (
        (moments.n, moments.low[0], moments.high[0]) if moments else (0, None, None)
    )
    model_summary = (
        (model.intercept, model.weights[0], model.value_at(NEW_X))
        if model
        else (None, None, None)
    )
    schema = "n_rows bigint, x_min double, x_max double, intercept double, slope double, prediction_at_20 double"
    return from_rows(spark, [(*feature_stats, *model_summary)], schema)


@query
def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every observation with the batch gradient descent model, applying the scaling used in training."""
    observations = _read_observations(spark, data_dir)
    model = fit_simple_regression(compute_column_moments(observations, LINE_COLUMNS))
    return observations.select("obs_id", _prediction_or_null(model).alias("prediction"))


@query
def linreg_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights and loss after each of up to 1,000 gradient steps, cycling through four mini-batches."""
    history = _run_mini_batch_descent(_read_observations(spark, data_dir))
    rows = [
        (step, *model.weights, sse, mse)
        for step, (model, sse, mse) in enumerate(history)
    ]
    return from_rows(
        spark, rows, "step int, theta1 double, theta2 double, sse double, mse double"
    )


@query
def squared_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the squared error of the batch and mini-batch models against a baseline that predicts the mean."""
    observations = _read_observations(spark, data_dir)
    models = {
        "batch": fit_simple_regression(
            compute_column_moments(observations, LINE_COLUMNS)
        ),
        "sgd": None,
        "mean": None,
    }
    if moments := compute_column_moments(observations, PLANE_COLUMNS):
        *_, (models["sgd"], _, _) = _run_mini_batch_descent(observations)
        models["mean"] = LinearModel.unscaled([], [], float(moments.mean[-1]))
    predictions = {name: _prediction_or_null(model) for name, model in models.items()}
    return squared_errors(
        observations.filter(is_finite(*PLANE_COLUMNS)), predictions, "y"
    )


@query
def linreg_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closed-form least-squares solution as a reference for gradient descent convergence."""
    observations = _read_observations(spark, data_dir).filter(is_finite(*PLANE_COLUMNS))
    moments = compute_column_moments(observations, PLANE_COLUMNS)
    model = fit_exact(moments) if moments else None
    coefficients = (model.intercept, *model.weights) if model else (None, None, None)
    names = ("intercept", "theta1", "theta2")
    coef_cols = [
        lit(value).cast("double").alias(name)
        for name, value in zip(names, coefficients)
    ]
    # Sum the loss over the rows, because deriving it from the moments loses precision near a perfect fit.
    return squared_errors(
        observations, {"exact": _prediction_or_null(model)}, "y"
    ).select("n_rows", *coef_cols, "sse", "mse")


@query
def linreg_rate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select among three learning rates by 10-fold cross-validated squared loss, with round-robin folds by ID."""
    fold_moments = compute_moments_by_group(
        _read_observations(spark, data_dir),
        PLANE_COLUMNS,
        round_robin_group("obs_id", SEARCH_FOLDS),
    )
    return tune_learning_rate(fold_moments, LEARNING_RATES).report(spark)


@query
def linreg_wide_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one weight per term in the labelled texts with 30 gradient descent steps; the null term is the intercept."""
    return fit_term_weights(
        labelled(short_texts(spark, data_dir)).withColumn("terms", terms("body")),
        "text_id",
    )
