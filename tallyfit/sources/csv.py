"""CSV I/O with a header and an explicit schema. Malformed cells become null without affecting the rest of the row.

Cells map to schema fields by position. They are read as strings and then cast strictly, because Spark's CSV parser
accepts ``NaN``, ``1f`` and padded numbers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    from_csv,
    inline,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallyfit.functions.columns import evaluate_once
from tallyfit.functions.numbers import finite, parse_integer, parse_number
from tallyfit.sources.files import require_paths_absent

# Quotes inside quoted cells are escaped by doubling. There is no other escape character, and whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FLOATING_TYPES = (FloatType, DoubleType)


def _to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, StringType()) for name in schema.names])


def _cast_cell(field: StructField) -> Column:
    cell = col(field.name)
    if isinstance(field.dataType, IntegralType):
        return parse_integer(cell, field.dataType)
    if isinstance(field.dataType, _FLOATING_TYPES):
        return parse_number(cell, field.dataType)
    return when(cell != "", cell.try_cast(field.dataType))


def split_cells(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse rows of ``line_no`` and ``line`` into one string column per field, skipping headers and blank lines."""
    data_lines = lines.filter((col("line_no") != 1) & (trim("line") != ""))
    cells = from_csv("line", _to_string_schema(schema).toDDL(), _CSV_OPTIONS)
    return data_lines.select(*keep, evaluate_once(cells).alias("cells")).select(
        *keep, "cells.*"
    )


def cast_cells(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their schema types; missing, empty and malformed values become null."""
    return raw_df.withColumns({field.name: _cast_cell(field) for field in schema})


def audit_cells(
    raw_df: DataFrame, schema: StructType, by: Sequence[str] = ()
) -> DataFrame:
    """Count the missing, malformed and valid values in each string column per group, in a single pass."""
    count_exprs = [
        struct(
            lit(field.name).alias("column_name"),
            count_if(col(field.name) != "").alias("n_filled"),
            count(_cast_cell(field)).alias("n_good"),
        )
        for field in schema
    ]
    totals = raw_df.groupBy(*by).agg(
        count("*").alias("n_lines"), array(*count_exprs).alias("columns")
    )
    return totals.select(*by, "n_lines", inline("columns")).select(
        *by,
        "column_name",
        "n_lines",
        (col("n_lines") - col("n_filled")).alias("n_missing"),
        (col("n_filled") - col("n_good")).alias("n_malformed"),
        "n_good",
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read CSV files that each start with a header.

    ``multi_line`` allows line breaks inside quoted cells and requires LF-terminated records, as written by
    :func:`write_csv`. Multiline files are not splittable, so each is read by a single task.
    """
    reader = spark.read.schema(_to_string_schema(schema)).options(
        header=True, **_CSV_OPTIONS
    )
    if multi_line:
        reader = reader.options(multiLine=True, lineSep="\n")
    return cast_cells(reader.csv(path), schema)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header to a new directory; nulls, empty strings and non-finite numbers become empty cells.

    With ``single_file``, upstream stages still run in parallel and only the write runs as a single task.
    """
    require_paths_absent(df.sparkSession, path)
    float_columns = [
        field.name for field in df.schema if isinstance(field.dataType, _FLOATING_TYPES)
    ]
    output_df = df.withColumns({name: finite(name) for name in float_columns})
    if single_file:
        output_df = output_df.repartition(1)
    output_df.write.options(
        header=True, emptyValue="", lineSep="\n", **_CSV_OPTIONS
    ).csv(path)
