"""Linear least squares for a small number of features, using gradient descent or a closed-form solution.

The gradient and loss of a linear model depend on the data only through its means and covariances. Spark computes
these in one pass, per fold or batch where needed, so gradient steps require no additional passes over the data.
All moments in this module have the target as their last column.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyfit.functions.sampling import round_robin_group
from tallyfit.models.search import SearchResult, Trial
from tallyfit.operators.cleaning import ColumnBounds
from tallyfit.operators.moments import (
    ColumnMoments,
    Moments,
    compute_column_moments,
    compute_moments_by_group,
)
from tallyfit.sources import files

# Features are considered linearly dependent if their correlation matrix has an eigenvalue below this threshold.
_DEPENDENCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with its training-time min-max scaling: ``intercept + sum(weight * (x - low) / (high - low))``.

    A feature that was constant in training is scaled to 0.
    """

    features: Sequence[str]
    intercept: float
    weights: Sequence[float]
    low: Sequence[float]
    high: Sequence[float]

    @classmethod
    def unscaled(
        cls, features: Sequence[str], weights: Sequence[float], intercept: float = 0.0
    ) -> Self:
        """Create a model whose weights apply to unscaled features."""
        return cls(
            list(features),
            intercept,
            list(weights),
            [0.0] * len(features),
            [1.0] * len(features),
        )

    def prediction(self) -> Column:
        """Return the prediction as a column expression, which is null where any feature is not finite."""
        terms = zip(self.features, self.weights, self.low, self.high)
        scaled = (
            weight * ColumnBounds(low, high).scale(name, if_constant=0.0)
            for name, weight, low, high in terms
        )
        return sum(scaled, lit(self.intercept))

    def value_at(self, *values: float) -> float:
        """Return the prediction for a single sample of unscaled feature values."""
        return float(self.intercept + self._slopes() @ np.subtract(values, self.low))

    def mean_squared_error(self, moments: Moments) -> float:
        """Compute the mean squared error on a dataset from its moments."""
        residual_coefs = np.append(self._slopes(), -1.0)
        bias = self.value_at(*moments.mean[:-1]) - moments.mean[-1]
        return float(
            bias**2 + max(residual_coefs @ moments.covariance @ residual_coefs, 0.0)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its scaling to a new directory."""
        files.write_json(spark, f"{path}/model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(**files.read_json(spark, f"{path}/model.json"))

    def _slopes(self) -> np.ndarray:
        return np.multiply(self.weights, _scale_factors(self.low, self.high))


def _scale_factors(low: Sequence[float], high: Sequence[float]) -> np.ndarray:
    ranges = np.subtract(high, low, dtype=float)
    return np.divide(1.0, ranges, out=np.zeros_like(ranges), where=ranges > 0)


def fit_batch_gradient_descent(
    moments: ColumnMoments, rate: float = 0.1, n_steps: int = 1500
) -> LinearModel:
    """Run exactly ``n_steps`` full-batch gradient steps from zero, on min-max scaled features with an intercept."""
    low, high = moments.low[:-1], moments.high[:-1]
    factors = np.append(_scale_factors(low, high), 1.0)
    # Raw second moments of the columns (1, scaled features, target).
    means = np.append(1.0, (moments.mean - np.append(low, 0.0)) * factors)
    second_moments = np.outer(means, means)
    second_moments[1:, 1:] += moments.covariance * np.outer(factors, factors)

    xtx = second_moments[:-1, :-1]
    xty = second_moments[:-1, -1]
    theta = np.zeros(len(xty))
    for _ in range(n_steps):
        theta -= rate * (xtx @ theta - xty)
    return LinearModel(
        list(moments.columns[:-1]),
        float(theta[0]),
        theta[1:].tolist(),
        low.tolist(),
        high.tolist(),
    )


def _second_moments(moments: Moments) -> np.ndarray:
    return moments.covariance + np.outer(moments.mean, moments.mean)


def gradient_step(
    model: LinearModel, batch_moments: Moments, rate: float
) -> LinearModel:
    """Update an unscaled, no-intercept model using the batch's mean gradient and the learning rate ``rate``."""
    second_moments = _second_moments(batch_moments)
    weights = model.weights + rate * (
        second_moments[:-1, -1] - second_moments[:-1, :-1] @ model.weights
    )
    return replace(model, weights=weights.tolist())


def iter_minibatch_descent(
    df: DataFrame,
    columns: Sequence[str],
    id_column: str,
    n_batches: int,
    rate: float = 0.001,
    max_steps: int = 1000,
    target_sse: float = 0.01,
) -> Iterator[tuple[LinearModel, float, float]]:
    """Run mini-batch gradient descent, yielding the model, SSE and MSE after each step.

    Rows are batched by id modulo ``n_batches``, and batches are processed round-robin. The model is initialized to
    zero and has no intercept or scaling. An empty batch leaves the model unchanged but counts as a step. Losses
    cover the full dataset, and iteration stops early once the SSE is at most ``target_sse``.

    Near a good fit, computing the loss from the target's moments suffers from catastrophic cancellation. To avoid
    this, a second pass computes the moments of the least-squares residuals, and each loss is derived from the
    difference between the current and optimal weights.
    """
    moments_by_batch = compute_moments_by_group(
        df, columns, round_robin_group(id_column, n_batches)
    )
    if not moments_by_batch:
        return
    *features, target = columns
    optimal_weights = _solve_least_squares(
        ColumnMoments.pooled(list(moments_by_batch.values()))
    )
    residual = (
        col(target)
        - LinearModel.unscaled(features, optimal_weights.tolist()).prediction()
    )
    residual_moments = compute_column_moments(df.withColumn(target, residual), columns)

    model = LinearModel.unscaled(features, [0.0] * len(features))
    for step in range(max_steps):
        if step % n_batches in moments_by_batch:
            model = gradient_step(model, moments_by_batch[step % n_batches], rate)
        mse = LinearModel.unscaled(
            features, model.weights - optimal_weights
        ).mean_squared_error(residual_moments)
        yield model, mse * residual_moments.n, mse
        if mse * residual_moments.n <= target_sse:
            return


def _solve_least_squares(moments: Moments) -> np.ndarray:
    """Return small-norm least-squares weights with no intercept, or zeros if the moments have overflowed."""
    second_moments = _second_moments(moments)
    if not np.isfinite(second_moments).all():
        return np.zeros(len(second_moments) - 1)
    scales = np.sqrt(np.diag(second_moments)[:-1]).clip(np.finfo(float).tiny)
    scaled = second_moments[:-1] / scales[:, None]
    return (
        np.linalg.lstsq(scaled[:, :-1] / scales, scaled[:, -1], _DEPENDENCE_TOLERANCE)[
            0
        ]
        / scales
    )


def fit_exact(moments: ColumnMoments) -> LinearModel | None:
    """Fit an unscaled ordinary least squares model with an intercept. Return None if there is no unique solution."""
    covariance = moments.covariance[:-1, :-1]
    stds = np.sqrt(np.diag(covariance))
    if np.any(moments.low[:-1] == moments.high[:-1]) or not np.all(
        np.isfinite(stds) & (stds > 0)
    ):
        return None
    correlation = covariance / np.outer(stds, stds)
    if np.linalg.eigvalsh(correlation)[0] < _DEPENDENCE_TOLERANCE:
        return None
    weights = np.linalg.solve(correlation, moments.covariance[:-1, -1] / stds) / stds
    return LinearModel.unscaled(
        moments.columns[:-1],
        weights.tolist(),
        float(moments.mean[-1] - weights @ moments.mean[:-1]),
    )


def tune_learning_rate(
    folds: Mapping[int, ColumnMoments], rates: Sequence[float], n_steps: int = 1500
) -> SearchResult:
    """Compute the held-out MSE of :func:`fit_batch_gradient_descent` for each rate, fitting the scaling per fold."""
    train_moments = {
        fold: ColumnMoments.pooled(
            [moments for other_fold, moments in folds.items() if other_fold != fold]
        )
        for fold in folds
        if len(folds) > 1
    }
    trials = []
    for rate in rates:
        models = {
            fold: fit_batch_gradient_descent(moments, rate, n_steps)
            for fold, moments in train_moments.items()
        }
        mse_by_fold = {
            fold: model.mean_squared_error(folds[fold])
            for fold, model in models.items()
        }
        trials.append(Trial({"rate": float(rate)}, mse_by_fold))
    return SearchResult(
        "mse",
        trials,
        {fold: moments.n for fold, moments in folds.items()},
        lower_is_better=True,
    )
