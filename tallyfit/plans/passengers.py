"""Passenger preprocessing: train/test union, imputation, feature engineering and category indexing."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from tallyfit.catalog import query
from tallyfit.models.ages import AgeModel
from tallyfit.models.binary import is_binary
from tallyfit.models.passenger_encoder import (
    CATEGORICAL,
    CONSTANT_FILLS,
    FEATURES,
    MEAN_IMPUTED,
    PassengerEncoder,
    has_required_features,
    with_categories,
    with_derived,
)
from tallyfit.operators.cleaning import (
    fill_missing_values,
    compute_finite_means,
    compute_finite_stats,
)
from tallyfit.operators.indexing import CategoryIndex
from tallyfit.operators.relational import union_tables
from tallyfit.runtime import scratch_path
from tallyfit.sources.tables import read_spread_table, read_table

AGE_COLUMNS = ("known_age", "predicted_age", "filled_age")
# Label assigned to test rows in the union so that the training and test tables share a schema.
PLACEHOLDER_LABEL = "0"


def prepare_model_input(passengers: DataFrame, incomplete_path: str) -> DataFrame:
    """Fit the encoder on all passengers, encode rows with the required features, and write the rest as Parquet."""
    passengers.filter(~has_required_features()).write.parquet(incomplete_path)
    return PassengerEncoder.fit(passengers).encode(
        passengers.filter(has_required_features())
    )


def read_all_passengers(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Return the union of ``passengers_train`` and ``passengers_test``, with the source in ``dataset``."""
    reader = read_spread_table if spread else read_table
    tables = {
        name: reader(spark, data_dir, f"passengers_{name}")
        for name in ("train", "test")
    }
    return union_tables(tables, "dataset")


@query
def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ID, renamed travel class, string label and a dataset tag from ``passengers_train``."""
    return read_table(spark, data_dir, "passengers_train").select(
        "passenger_id",
        col("pclass").alias("travel_class"),
        col("survived").cast("string").alias("survived_text"),
        lit("train").alias("dataset"),
    )


@query
def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union training and test passengers, keeping duplicates, and select the model inputs and string label."""
    label = when(col("dataset") == "train", col("survived").cast("string")).otherwise(
        PLACEHOLDER_LABEL
    )
    input_cols = (
        "passenger_id",
        "pclass",
        "sex",
        "age",
        "sibsp",
        "parch",
        "fare",
        "embarked",
    )
    return read_all_passengers(spark, data_dir).select(
        "dataset", label.alias("survived_text"), *input_cols
    )


@query
def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total passenger count and the count and mean of finite ages and fares."""
    return compute_finite_stats(read_all_passengers(spark, data_dir), MEAN_IMPUTED)


@query
def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null or empty ``embarked`` values with ``S``."""
    return fill_missing_values(
        read_all_passengers(spark, data_dir), CONSTANT_FILLS
    ).select("dataset", "passenger_id", "embarked")


@query
def impute_pooled_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages and fares with their pooled train/test means, and missing ports with ``S``."""
    passengers = read_all_passengers(spark, data_dir)
    fill_values = compute_finite_means(passengers, MEAN_IMPUTED) | CONSTANT_FILLS
    return fill_missing_values(passengers, fill_values).select(
        "dataset", "passenger_id", *fill_values
    )


@query
def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each passenger's normalized title from their name and sex."""
    return with_derived(read_all_passengers(spark, data_dir)).select(
        "dataset", "passenger_id", "full_name", "sex", "title"
    )


@query
def family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each passenger's family size from the number of relatives aboard."""
    passengers = with_derived(read_all_passengers(spark, data_dir))
    return passengers.select("dataset", "passenger_id", "sibsp", "parch", "family_size")


@query
def title_and_family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each passenger's normalized title and family size."""
    return with_derived(read_all_passengers(spark, data_dir)).select(
        "dataset", "passenger_id", "title", "family_size"
    )


@query
def survival_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate grouped by title, travel class and family size."""
    labelled_df = with_derived(
        read_table(spark, data_dir, "passengers_train").filter(is_binary("survived"))
    )
    return labelled_df.groupBy("title", "pclass", "family_size").agg(
        count("*").alias("n_passengers"),
        F.sum("survived").alias("n_survived"),
        avg("survived").alias("survival_rate"),
    )


@query
def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build category-to-index mappings for the four categorical columns and the label, by descending frequency."""
    return CategoryIndex.fit(
        with_categories(read_all_passengers(spark, data_dir)),
        [*CATEGORICAL, "survived"],
    ).dictionary


@query
def index_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each training label as an index, then decode the index back to a string."""
    labels = read_table(spark, data_dir, "passengers_train").select(
        "passenger_id", "survived"
    )
    index = CategoryIndex.fit(labels, ["survived"])
    encoded = index.encode(labels, ["survived"]).drop("survived")
    return index.decode(encoded, "survived", "survived_idx", "survived_text")


@query
def assemble_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine model features for each complete record, using means and indexes fitted on all passengers."""
    encoded = prepare_model_input(
        read_all_passengers(spark, data_dir),
        scratch_path(spark, "incomplete-passengers"),
    )
    feature_cols = [
        col("entries")[idx].alias(name) for idx, name in enumerate(FEATURES)
    ]
    return encoded.withColumn("entries", vector_to_array("features")).select(
        "dataset", "passenger_id", *feature_cols
    )


@query
def age_model_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with a regression tree trained on class, sex, relatives, fare, port and title."""
    passengers = read_all_passengers(spark, data_dir, spread=True)
    return (
        AgeModel.fit(passengers)
        .predict(passengers)
        .select("dataset", "passenger_id", *AGE_COLUMNS)
    )
