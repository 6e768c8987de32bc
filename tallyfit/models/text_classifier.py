"""Binary text classification using logistic regression on hashed token counts from the ``body`` column."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyfit.models.binary import fit_logistic, predicted_label, with_probability
from tallyfit.models.search import (
    Learner,
    SearchResult,
    Setting,
    cross_validate,
    parameter_grid,
    tune,
)
from tallyfit.operators.splitting import assign_folds
from tallyfit.operators.words import hash_tokens, with_hashed_counts, with_tokens

N_BUCKETS = 1000
SEARCH_GRID = parameter_grid(n_buckets=(10, 100, 1000), penalty=(0.1, 0.01))
SEARCH_FOLDS = 2


@dataclass(frozen=True)
class TextClassifier:
    """A fitted text classifier. The number of hash buckets equals the regression model's feature count."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, n_buckets: int = N_BUCKETS, penalty: float = 0.1
    ) -> Self:
        """Fit a classifier with the given hyperparameters on texts with a ``label`` of 0 or 1."""
        return cls(
            fit_logistic(with_hashed_counts(train_df, "body", n_buckets), penalty)
        )

    @classmethod
    def fit_best(
        cls,
        train_df: DataFrame,
        param_grid: Sequence[Setting] = SEARCH_GRID,
        n_folds: int = SEARCH_FOLDS,
    ) -> tuple[Self, SearchResult]:
        """Run the same search as :func:`tune_hyperparameters`, then refit on all texts with the best parameters."""
        model, search_result = tune(
            _build_hashed_folds(train_df, param_grid, n_folds),
            Learner(_fit_with_params),
            param_grid,
            n_folds,
        )
        return cls(model.setFeaturesCol("features")), search_result

    def score(self, texts_df: DataFrame) -> DataFrame:
        """Add ``probability_1`` and ``prediction`` to a batch or streaming DataFrame.

        Both columns are null where ``body`` is null.
        """
        hashed_df = with_hashed_counts(texts_df, "body", self.regression.numFeatures)
        scored_df = with_probability(self.regression, hashed_df, "probability_1").drop(
            "features"
        )
        probability = when(col("body").isNotNull(), col("probability_1"))
        return scored_df.withColumns(
            {
                "probability_1": probability,
                "prediction": predicted_label(probability).cast("double"),
            }
        )

    def save(self, path: str) -> None:
        """Save the classifier to a new directory."""
        self.regression.save(path)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a classifier written by :meth:`save`."""
        return cls(LogisticRegressionModel.load(path))


def tune_hyperparameters(
    train_df: DataFrame,
    param_grid: Sequence[Setting] = SEARCH_GRID,
    n_folds: int = SEARCH_FOLDS,
) -> SearchResult:
    """Compute the cross-validated ROC AUC for each combination of ``n_buckets`` and ``penalty`` in the grid."""
    return cross_validate(
        _build_hashed_folds(train_df, param_grid, n_folds),
        Learner(_fit_with_params),
        param_grid,
        n_folds,
    )


def _build_hashed_folds(
    train_df: DataFrame, param_grid: Sequence[Setting], n_folds: int
) -> DataFrame:
    """Tokenize once, hash once per bucket count and assign folds, so features are not recomputed for every fit."""
    df = with_tokens(train_df, "body").select("label", "tokens")
    for n_buckets in sorted({params["n_buckets"] for params in param_grid}):
        df = hash_tokens(df, "tokens", n_buckets, f"features_{n_buckets}")
    return assign_folds(df.drop("tokens"), n_folds)


def _fit_with_params(
    rows: DataFrame, n_buckets: int, penalty: float
) -> LogisticRegressionModel:
    return fit_logistic(rows, penalty, features=f"features_{n_buckets}")
