"""Parsing and formatting of labelled sparse vectors in LIBSVM format (``label index:value ...``).

A parsed vector, or point, has three columns: ``label``, ``indices`` (1-based, strictly increasing) and ``values``.
"""

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    explode,
    get,
    lit,
    ltrim,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tallyfit.functions.columns import ColumnOrName, evaluate_once
from tallyfit.functions.numbers import NUMBER_PATTERN, parse_number
from tallyfit.functions.vectors import all_finite, sparse_vector
from tallyfit.sources.text import read_lines
from tallyfit.sources.verdicts import SKIPPED, VALID

_BLANK_OR_COMMENT_PATTERN = r"\A *+(?:#|\z)"
_LIBSVM_LINE_PATTERN = rf"\A *+[^ ]++(?: ++[0-9]++:{NUMBER_PATTERN})*+ *+\z"


def parse_libsvm(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column and add ``label``, ``indices``, ``values`` and ``verdict``.

    ``verdict`` is the first matching status: ``skipped`` (blank or a comment), ``bad_label``, ``bad_entry`` (an entry
    is not ``digits:number``), ``bad_index`` (indices are not strictly increasing within 1 to 2^31 - 1), ``valid``.
    """
    line = col("line")
    # Adding zero normalizes a label of -0.0 to 0.0.
    label = parse_number(substring_index(ltrim(line), " ", 1)) + 0.0
    fields = struct(
        label.alias("label"),
        regexp_extract_all(line, lit(" ([0-9]++):"))
        .try_cast("array<int>")
        .alias("indices"),
        when(
            line.rlike(_LIBSVM_LINE_PATTERN), regexp_extract_all(line, lit(":([^ ]++)"))
        )
        .cast("array<double>")
        .alias("values"),
    )
    indices = col("indices")
    has_valid_indices = (get(indices, 0) >= 1) & (
        indices == sort_array(array_distinct(indices))
    )
    verdict = (
        when(
            col("label").isNull(),
            when(line.rlike(_BLANK_OR_COMMENT_PATTERN), SKIPPED).otherwise("bad_label"),
        )
        .when(~all_finite("values"), "bad_entry")
        .when((size(indices) == 0) | has_valid_indices, VALID)
        .otherwise("bad_index")
    )
    parsed_df = lines.withColumn("point", evaluate_once(fields)).select(
        *lines.columns, "point.*"
    )
    return parsed_df.withColumn("verdict", evaluate_once(verdict))


def read_libsvm(spark: SparkSession, path: str) -> DataFrame:
    """Read the LIBSVM files at ``path`` and parse each line with :func:`parse_libsvm`."""
    return parse_libsvm(read_lines(spark, path).drop("file_name"))


def get_max_feature_index(points: DataFrame) -> int:
    """Return the largest feature index (the vector width), or 0 if the points have no entries."""
    return points.agg(F.max(try_element_at("indices", lit(-1)))).first()[0] or 0


def collect_feature_indexes(points: DataFrame) -> np.ndarray:
    """Collect the sorted distinct feature indices. The result is smaller than any MLlib model fitted on the points."""
    return np.sort(points.select(explode("indices")).distinct().toArrow()[0].to_numpy())


def with_features(points: DataFrame, feature_indices: ArrayLike) -> DataFrame:
    """Replace ``indices`` and ``values`` with an MLlib ``features`` vector that has one dimension per training index.

    Training cost therefore scales with the number of distinct indices rather than the largest index.
    """
    # MLlib requires at least one dimension. Index 0 is a safe placeholder because no entry uses it.
    features = sparse_vector(
        "indices", "values", feature_indices if len(feature_indices) else [0]
    )
    return points.withColumn("features", features).drop("indices", "values")


def format_libsvm(label: Column, entries: ColumnOrName) -> Column:
    """Build a LIBSVM line from a label and an array of ``(item, n)`` structs in ascending index order."""
    formatted_entries = transform(
        entries, lambda entry: concat_ws(":", entry["item"], entry["n"])
    )
    return concat_ws(" ", label, formatted_entries)
