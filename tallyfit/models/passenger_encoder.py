"""Feature encoding for passenger records: derive, impute and index columns, then assemble them in a fixed order."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, lit

from tallyfit.functions.passengers import family_size, title
from tallyfit.functions.vectors import categorical
from tallyfit.operators.cleaning import fill_missing_values, compute_finite_means
from tallyfit.operators.indexing import CategoryIndex
from tallyfit.sources import files

NUMERIC = ("age", "sibsp", "parch", "fare", "family_size")
CATEGORICAL = ("pclass", "sex", "embarked", "title")
FEATURES = (*NUMERIC, *(f"{name}_idx" for name in CATEGORICAL))
MEAN_IMPUTED = ("age", "fare")
CONSTANT_FILLS = {"embarked": "S"}
INPUTS = ("pclass", "full_name", "sex", "age", "sibsp", "parch", "fare", "embarked")


def with_derived(df: DataFrame) -> DataFrame:
    """Add the ``title`` and ``family_size`` columns."""
    return df.withColumns(
        {
            "title": title("full_name", "sex"),
            "family_size": family_size("sibsp", "parch"),
        }
    )


def with_categories(df: DataFrame) -> DataFrame:
    """Prepare the categorical columns by deriving ``title`` and filling missing ``embarked`` values."""
    return fill_missing_values(with_derived(df), CONSTANT_FILLS)


def has_required_features() -> Column:
    """Return a predicate that is true when all required, non-imputed inputs are non-null."""
    return (
        isnotnull("pclass") & isnotnull("sex") & isnotnull("sibsp") & isnotnull("parch")
    )


@dataclass(frozen=True)
class PassengerEncoder:
    """A feature encoder holding imputation values and category indexes fitted on caller-supplied passenger data."""

    means: Mapping[str, float]
    categories: CategoryIndex

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Fit the encoder on all rows, including those with missing values."""
        return cls(
            compute_finite_means(df, MEAN_IMPUTED),
            CategoryIndex.fit(with_categories(df), CATEGORICAL),
        )

    def encode(self, df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
        """Add or impute the :data:`FEATURES` columns and assemble the selected ones into the ``features`` vector.

        The vector metadata marks category indexes as nominal. Unseen categories share one extra index after the
        last known one, and missing counts of relatives are encoded as 0 in the vector.
        """
        imputed_df = fill_missing_values(with_categories(df), self.means)
        indexed_df = self.categories.encode(imputed_df, CATEGORICAL)
        inputs = [f"{name}_input" for name in features]
        assembler = VectorAssembler(inputCols=inputs, outputCol="features")
        return assembler.transform(
            indexed_df.select("*", *map(self._vector_entry, features, inputs))
        ).drop(*inputs)

    def save(self, path: str) -> None:
        """Save the encoder to a new directory."""
        self.categories.save(f"{path}/categories")
        files.write_json(
            self.categories.dictionary.sparkSession,
            f"{path}/means.json",
            dict(self.means),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written by :meth:`save`."""
        return cls(
            files.read_json(spark, f"{path}/means.json"),
            CategoryIndex.load(spark, f"{path}/categories"),
        )

    def _vector_entry(self, feature: str, output_column: str) -> Column:
        if feature in NUMERIC:
            return coalesce(feature, lit(0.0)).alias(output_column)
        return categorical(
            feature,
            output_column,
            self.categories.sizes[feature.removesuffix("_idx")] + 1,
        )
