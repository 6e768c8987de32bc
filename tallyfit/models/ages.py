"""Impute passenger age with a regression tree on class, sex, relatives, fare, embarkation port and title."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from tallyfit.functions.columns import evaluate_once
from tallyfit.functions.numbers import finite, is_finite
from tallyfit.models.passenger_encoder import PassengerEncoder
from tallyfit.models.training import fit_tree_model, repartition_for_training
from tallyfit.runtime import DEFAULT_SEED, materialize
from tallyfit.sources import files

PREDICTORS = (
    "sibsp",
    "parch",
    "fare",
    "pclass_idx",
    "sex_idx",
    "embarked_idx",
    "title_idx",
)
_MAX_DEPTH = 6
_MIN_ROWS_PER_LEAF = 5


@dataclass(frozen=True)
class AgeModel:
    """A feature encoder and a regression tree. ``tree`` is None if the training data had no known ages."""

    encoder: PassengerEncoder
    tree: DecisionTreeRegressionModel | None

    @classmethod
    def fit(
        cls, passengers_df: DataFrame, encoder: PassengerEncoder | None = None
    ) -> Self:
        """Fit the tree on rows with a finite age. If no encoder is given, fit one on all rows."""
        encoder = encoder or PassengerEncoder.fit(passengers_df)
        encoded_df = encoder.encode(passengers_df.filter(is_finite("age")), PREDICTORS)
        train_df = materialize(encoded_df.select("features", col("age").alias("label")))
        n_rows = train_df.count()
        if not n_rows:
            return cls(encoder, None)
        estimator = DecisionTreeRegressor(
            predictionCol="predicted_age", maxDepth=0, seed=DEFAULT_SEED
        )
        if n_rows >= 2 * _MIN_ROWS_PER_LEAF:
            estimator.setMaxDepth(_MAX_DEPTH).setMinWeightFractionPerNode(
                (_MIN_ROWS_PER_LEAF - 0.5) / n_rows
            )
        return cls(
            encoder,
            fit_tree_model(estimator, repartition_for_training(train_df, n_rows)),
        )

    def predict(self, passengers_df: DataFrame) -> DataFrame:
        """Add ``known_age``, ``predicted_age`` and ``filled_age``, which coalesces the two in that order.

        Every row gets a finite prediction, even with missing features. It is 0 if the training data had no known ages.
        """
        encoded_df = self.encoder.encode(
            passengers_df.withColumn("_given", struct("*")), PREDICTORS
        )
        if self.tree is None:
            predictions_df = encoded_df.select(
                "_given.*", lit(0.0).alias("predicted_age")
            )
        else:
            predicted_age = evaluate_once(col("predicted_age")).alias("predicted_age")
            predictions_df = self.tree.transform(encoded_df).select(
                "_given.*", predicted_age
            )
        known_age = finite("age").cast("double")
        return predictions_df.withColumns(
            {"known_age": known_age, "filled_age": coalesce(known_age, "predicted_age")}
        )

    def fill(self, passengers_df: DataFrame) -> DataFrame:
        """Run :meth:`predict` and replace ``age`` with ``filled_age``."""
        return self.predict(passengers_df).withColumn("age", col("filled_age"))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        if self.tree is not None:
            self.tree.save(f"{path}/tree")
        self.encoder.save(f"{path}/encoder")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        tree = (
            DecisionTreeRegressionModel.load(f"{path}/tree")
            if files.exists(spark, f"{path}/tree")
            else None
        )
        return cls(PassengerEncoder.load(spark, f"{path}/encoder"), tree)
