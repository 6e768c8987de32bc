"""Shared helpers for MLlib binary classifiers, which read the ``features`` and ``label`` (0 or 1) columns."""

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame

from tallyfit.functions.columns import ColumnOrName, as_column, evaluate_once
from tallyfit.functions.vectors import categorical
from tallyfit.models.training import require_non_empty


def is_binary(label: ColumnOrName = "label") -> Column:
    """Check whether the label is 0 or 1."""
    return as_column(label).isin(0, 1)


def with_binary_label_metadata(df: DataFrame) -> DataFrame:
    """Add two-class metadata to ``label``, so MLlib skips a pass and keeps both classes even if only one occurs."""
    return df.withColumn("label", categorical("label", "label", 2))


def fit_logistic(
    df: DataFrame, penalty: float, max_iterations: int = 10, features: str = "features"
) -> LogisticRegressionModel:
    """Fit a logistic regression with an L2 penalty on the coefficients of the standardized features."""
    estimator = LogisticRegression(
        featuresCol=features, regParam=penalty, maxIter=max_iterations
    )
    require_non_empty(df)
    return estimator.fit(with_binary_label_metadata(df))


def with_probability(
    model: Model, df: DataFrame, output_col: str = "probability"
) -> DataFrame:
    """Add the predicted probability of the positive class (label 1)."""
    scored_df = model.transform(df)
    return scored_df.select(
        *df.columns, evaluate_once(vector_to_array("probability")[1]).alias(output_col)
    )


def predicted_label(probability: ColumnOrName) -> Column:
    """Return 1 if the probability exceeds 0.5 and 0 otherwise, preserving nulls."""
    return (as_column(probability) > 0.5).cast("int")
