"""Loading, validating and exporting passenger CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import FloatType, IntegerType, LongType, StringType, StructType

from tallyfit.catalog import command, query
from tallyfit.operators.relational import union_tables
from tallyfit.runtime import scratch_path
from tallyfit.sources.csv import (
    audit_cells,
    read_csv,
    split_cells,
    cast_cells,
    write_csv,
)
from tallyfit.sources.tables import read_spread_table, read_table

# Training CSV schema, in file column order. All fields are nullable.
TRAIN_SCHEMA = (
    StructType()
    .add("passenger_id", LongType())
    .add("survived", IntegerType())
    .add("pclass", IntegerType())
    .add("full_name", StringType())
    .add("sex", StringType())
    .add("age", FloatType())
    .add("sibsp", IntegerType())
    .add("parch", IntegerType())
    .add("ticket", StringType())
    .add("fare", FloatType())
    .add("cabin", StringType())
    .add("embarked", StringType())
)
TEST_SCHEMA = StructType([field for field in TRAIN_SCHEMA if field.name != "survived"])


def split_passenger_lines(lines: DataFrame) -> DataFrame:
    """Split training and test CSV lines into string columns in a single pass, keeping ``dataset``.

    Test lines have no ``survived`` field, so the subsequent fields shift right by one to match the training schema.
    """
    test_cols = {
        name: col(source_name)
        for name, source_name in zip(TEST_SCHEMA.names, TRAIN_SCHEMA.names)
    }
    aligned_cols = {
        name: when(_is_test(), test_cols.get(name)).otherwise(col(name))
        for name in TRAIN_SCHEMA.names
    }
    return split_cells(lines, TRAIN_SCHEMA, keep=["dataset"]).withColumns(aligned_cols)


def _is_test() -> Column:
    return col("dataset") == "test"


@command
def load_passenger_files(
    spark: SparkSession, train_path: str, test_path: str
) -> DataFrame:
    """Load training and test CSV files with headers into one typed table, with the source in ``dataset``."""
    tables = {
        "train": read_csv(spark, train_path, TRAIN_SCHEMA),
        "test": read_csv(spark, test_path, TEST_SCHEMA),
    }
    return union_tables(tables, "dataset")


@query
def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the training and test lines of ``passenger_csv`` into typed rows; malformed values become null."""
    return cast_cells(
        split_passenger_lines(read_spread_table(spark, data_dir, "passenger_csv")),
        TRAIN_SCHEMA,
    )


@query
def validate_passenger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and malformed values per dataset and column; both are loaded as null."""
    cells = split_passenger_lines(read_spread_table(spark, data_dir, "passenger_csv"))
    audit_df = audit_cells(cells, TRAIN_SCHEMA, by=["dataset"])
    return audit_df.filter(~_is_test() | col("column_name").isin(TEST_SCHEMA.names))


@query
def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``passengers_train`` as CSV with a header, then read the output back."""
    path = scratch_path(spark, "passenger-export")
    write_csv(
        read_table(spark, data_dir, "passengers_train").select(*TRAIN_SCHEMA.names),
        path,
    )
    return read_csv(spark, path, TRAIN_SCHEMA, multi_line=True)
