"""Parsing and formatting of dense vectors, stored as lines of numbers separated by single spaces."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, desc, size, split, trim, when

from tallyfit.functions.columns import ColumnOrName, as_column, evaluate_once
from tallyfit.functions.numbers import NUMBER_PATTERN
from tallyfit.functions.vectors import all_finite
from tallyfit.sources.text import read_lines
from tallyfit.sources.verdicts import SKIPPED, VALID

_DENSE_LINE_PATTERN = rf"\A{NUMBER_PATTERN}(?: {NUMBER_PATTERN})*+\z"


def _parse_numbers(line: ColumnOrName) -> Column:
    trimmed = trim(line)
    return when(
        trimmed.rlike(_DENSE_LINE_PATTERN), split(trimmed, " ").cast("array<double>")
    )


def parse_dense(lines: DataFrame, width: int) -> DataFrame:
    """Parse the ``line`` column and add ``vector`` and ``verdict``, ignoring leading and trailing spaces.

    ``verdict`` is the first matching status: ``skipped`` (blank), ``bad_number``, ``bad_width``, ``valid``.
    """
    verdict = (
        when(
            ~all_finite("vector"),
            when(trim("line") == "", SKIPPED).otherwise("bad_number"),
        )
        .when(size("vector") != width, "bad_width")
        .otherwise(VALID)
    )
    return lines.withColumn("vector", evaluate_once(_parse_numbers("line"))).withColumn(
        "verdict", verdict
    )


def infer_vector_width(lines: DataFrame) -> int:
    """Return the most common vector length among the parsable lines."""
    widths = lines.select(
        evaluate_once(array_size(_parse_numbers("line"))).alias("width")
    ).dropna()
    most_common = (
        widths.groupBy("width").count().orderBy(desc("count"), "width").first()
    )
    if most_common is None:
        raise ValueError("no line holds a vector")
    return most_common["width"]


def read_dense(spark: SparkSession, path: str, width: int | None = None) -> DataFrame:
    """Read the files at ``path`` and parse each line with :func:`parse_dense`.

    If ``width`` is omitted, an extra pass over the data infers it from the most common vector length.
    """
    lines = read_lines(spark, path).drop("file_name")
    return parse_dense(lines, infer_vector_width(lines) if width is None else width)


def format_dense(vector: ColumnOrName) -> Column:
    """Format a vector as a line that round-trips exactly through :func:`parse_dense`."""
    return array_join(as_column(vector).cast("array<string>"), " ")
