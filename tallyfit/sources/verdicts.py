"""Per-line validation verdicts from the vector parsers, and helpers for quarantining rejected lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyfit.runtime import materialize, scratch_path

VALID = "valid"
SKIPPED = "skipped"


def mark_rejected(parsed_df: DataFrame, condition: Column, verdict: str) -> DataFrame:
    """Set ``verdict`` on the valid lines that match ``condition``."""
    should_reject = (col("verdict") == VALID) & condition
    return parsed_df.withColumn(
        "verdict", when(should_reject, verdict).otherwise(col("verdict"))
    )


def is_rejected() -> Column:
    """Return a predicate for lines that are neither valid nor skipped (blank lines and comments)."""
    return ~col("verdict").isin(VALID, SKIPPED)


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed columns of the valid lines."""
    return parsed_df.filter(col("verdict") == VALID).drop("line", "verdict")


def write_rejects(parsed_df: DataFrame, path: str) -> None:
    """Write the ID, verdict and text of every rejected line to a new Parquet directory."""
    parsed_df.filter(is_rejected()).select("line_id", "verdict", "line").write.parquet(
        path
    )


def resolve_rejects_path(spark: SparkSession, path: str | None = None) -> str:
    """Return the output path for rejected lines, defaulting to a new path in the shared scratch directory."""
    return path or scratch_path(spark, "rejected-lines")


def materialize_valid_lines(
    parsed_df: DataFrame, rejects_path: str | None = None, with_text: bool = False
) -> DataFrame:
    """Materialize the valid lines so a multi-pass job parses once, writing rejects to ``rejects_path`` if given.

    The result includes the raw ``line`` column only if ``with_text`` is true.
    """
    is_valid = col("verdict") == VALID
    df = parsed_df.filter(is_valid) if rejects_path is None else parsed_df
    materialized_df = materialize(
        df if with_text else df.withColumn("line", when(is_rejected(), col("line")))
    )
    if rejects_path is not None:
        write_rejects(materialized_df, rejects_path)
    return (
        materialized_df.filter(is_valid).drop("verdict")
        if with_text
        else filter_valid_lines(materialized_df)
    )
