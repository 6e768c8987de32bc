"""Missing value imputation and scaling. Statistics computed on one DataFrame can be applied to any other."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, count, lit, nullif, when

from tallyfit.functions.columns import ColumnOrName
from tallyfit.functions.numbers import finite, is_finite


def fill_missing_values(
    df: DataFrame, fill_values: Mapping[str, str | float]
) -> DataFrame:
    """Replace null or empty strings and null, NaN or infinite numbers with a per-column fill value."""

    def fill_column(name: str, value: str | float) -> Column:
        valid_value = nullif(name, lit("")) if isinstance(value, str) else finite(name)
        return coalesce(valid_value, lit(value))

    return df.withColumns(
        {name: fill_column(name, value) for name, value in fill_values.items()}
    )


def compute_finite_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with ``n_rows``, plus ``n_<name>`` and ``mean_<name>`` over each column's finite values."""
    agg_exprs = [count("*").alias("n_rows")]
    for name in columns:
        agg_exprs += [
            count(finite(name)).alias(f"n_{name}"),
            avg(finite(name)).alias(f"mean_{name}"),
        ]
    return df.agg(*agg_exprs)


def compute_finite_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the mean of each column's finite values (0 if it has none), for use with :func:`fill_missing_values`."""
    stats = compute_finite_stats(df, columns).first()
    return {name: stats[f"mean_{name}"] or 0.0 for name in columns}


@dataclass(frozen=True)
class ColumnBounds:
    """The minimum and maximum finite values of a column. Both are None if it has no finite values."""

    low: float | None
    high: float | None

    def scale(self, column: ColumnOrName, if_constant: float | None = None) -> Column:
        """Apply min-max scaling, ``(x - low) / (high - low)``, without clipping. Non-finite values become null."""
        if self.low == self.high:
            return when(is_finite(column), lit(if_constant).cast("double"))
        # Halving is exact in floating point and prevents overflow when subtracting very large values.
        factor = 0.5 if max(-self.low, self.high) > 1 else 1.0
        return (finite(column) * factor - self.low * factor) / (
            self.high * factor - self.low * factor
        )


def compute_column_bounds(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnBounds]:
    """Compute the finite minimum and maximum of each column in a single pass."""
    min_max_pairs = df.agg(
        *(array(F.min(finite(name)), F.max(finite(name))) for name in columns)
    ).first()
    return {name: ColumnBounds(*pair) for name, pair in zip(columns, min_max_pairs)}


def min_max_scale(
    df: DataFrame, columns: Sequence[str], if_constant: float | None = None
) -> DataFrame:
    """Min-max scale each column independently to [0, 1]. Constant columns are set to ``if_constant``."""
    bounds = compute_column_bounds(df, columns)
    return df.withColumns(
        {name: bounds[name].scale(name, if_constant) for name in columns}
    )
