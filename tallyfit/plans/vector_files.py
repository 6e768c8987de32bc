"""Loading and validation of sparse and dense vector files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline_outer,
    lit,
    struct,
    when,
)

from tallyfit.catalog import command, query
from tallyfit.operators.moments import explode_vector
from tallyfit.operators.relational import union_tables
from tallyfit.runtime import materialize, scratch_path
from tallyfit.sources.dense import parse_dense, read_dense
from tallyfit.sources.libsvm import get_max_feature_index, parse_libsvm, read_libsvm
from tallyfit.sources.tables import read_spread_table
from tallyfit.sources.verdicts import (
    is_rejected,
    materialize_valid_lines,
    resolve_rejects_path,
)

SPARSE_TABLES = ("svm_counts", "svm_forest")
DENSE_WIDTHS = {"token_matrix": 16, "mixture_points": 3}


def audit_vector_lines(
    parsed_inputs: Mapping[str, DataFrame], quarantine_path: str
) -> DataFrame:
    """Count lines by ``verdict`` for each parsed input, and write rejected lines to a new Parquet directory.

    Lines are parsed only once: the same pass aggregates non-rejected lines to counts and retains rejected ones in full.
    """
    validation_results = {
        name: df.select("line_id", "verdict", "line")
        for name, df in parsed_inputs.items()
    }
    rejected_line = when(is_rejected(), struct("line_id", "line")).alias("rejected")
    audit_df = materialize(
        union_tables(validation_results, "table_name")
        .groupBy("table_name", "verdict", rejected_line)
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )
    rejected_df = audit_df.filter(is_rejected()).select(
        "table_name", "rejected.line_id", "verdict", "rejected.line"
    )
    rejected_df.write.parquet(quarantine_path)
    return audit_df.groupBy("table_name", "verdict").agg(
        F.sum("n_lines").alias("n_lines"), F.min("first_line_id").alias("first_line_id")
    )


@command
def check_vector_files(
    spark: SparkSession,
    input_path: str,
    quarantine_path: str,
    dense_width: int | None = None,
) -> DataFrame:
    """Count valid, skipped and malformed lines in LIBSVM or dense vector files, and quarantine the malformed ones."""
    parsed_df = (
        read_libsvm(spark, input_path)
        if dense_width is None
        else read_dense(spark, input_path, dense_width)
    )
    return audit_vector_lines({input_path: parsed_df}, quarantine_path)


def parse_vector_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Parse and validate one of the four vector tables according to its format."""
    lines = read_spread_table(spark, data_dir, table_name)
    return (
        parse_libsvm(lines)
        if table_name in SPARSE_TABLES
        else parse_dense(lines, DENSE_WIDTHS[table_name])
    )


@query
def scan_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-zero entries of valid ``svm_forest`` lines, up to the training set's maximum feature index."""
    points = materialize_valid_lines(
        parse_vector_table(spark, data_dir, "svm_forest"), resolve_rejects_path(spark)
    )
    n_features = get_max_feature_index(points.filter(col("dataset") == "train"))
    entries = F.filter(
        arrays_zip("indices", "values"),
        lambda entry: (entry["indices"] <= n_features) & (entry["values"] != 0),
    )
    exploded_df = points.select("*", inline_outer(entries).alias("feature", "value"))
    return exploded_df.select(
        "line_id",
        "feature",
        "dataset",
        "label",
        "value",
        lit(n_features).alias("width"),
    )


@query
def scan_dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid 16-dimensional vector in ``token_matrix`` into one row per element."""
    vectors = materialize_valid_lines(
        parse_vector_table(spark, data_dir, "token_matrix"), resolve_rejects_path(spark)
    )
    return explode_vector(vectors, ["line_id"])


@query
def validate_vector_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, skipped and malformed lines in all four vector tables, and quarantine the malformed ones."""
    parsed_inputs = {
        name: parse_vector_table(spark, data_dir, name)
        for name in (*SPARSE_TABLES, *DENSE_WIDTHS)
    }
    return audit_vector_lines(parsed_inputs, scratch_path(spark, "vector-quarantine"))
