"""Unit tests for column expressions using inline test data."""

from math import inf, nan

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col

from tallyfit.functions.columns import array_literal, count_items
from tallyfit.functions.numbers import parse_integer, parse_number
from tallyfit.functions.sampling import assign_split
from tallyfit.functions.text import split_words, tokens
from tallyfit.functions.vectors import all_finite, sparse_vector
from tallyfit.sources.inline import from_rows
from tests.odd_tables import TEXTS


def assert_expression_results(spark, expression, schema, cases):
    """Check an expression against cases given as tuples of input values followed by the expected result."""
    rows = (
        from_rows(spark, [case[:-1] for case in cases], schema)
        .select(expression)
        .collect()
    )
    assert [row[0] for row in rows] == [case[-1] for case in cases]


def test_split_words_drops_only_trailing_empty_strings(spark):
    cases = [
        ("test ", ["test"]),
        (" a  b  ", ["", "a", "", "b"]),
        ("", [""]),
        ("   ", []),
        ("a\tB", ["a\tB"]),
    ]
    assert_expression_results(
        spark, split_words("text"), "text string", [*cases, (None, None)]
    )


def test_tokens_match_mllib_tokenizer(spark):
    texts_df = from_rows(
        spark,
        [(text,) for text in [*TEXTS, "\t\n", "İ ΟΔΟΣ\x0bÅ\f\r\n"]],
        "text string",
    )
    for row in (
        Tokenizer(inputCol="text", outputCol="theirs")
        .transform(texts_df)
        .select("*", tokens("text"))
        .collect()
    ):
        assert row[2] == row["theirs"]


def test_numbers_are_parsed_strictly(spark):
    valid_cases = [("1", 1.0), ("+.5", 0.5), ("-2.", -2.0), ("1E-2", 0.01)]
    invalid_inputs = [
        "",
        " 1",
        "1\n",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1,5",
        "1e",
        "1e999",
        ".",
        "١",
        None,
    ]
    assert_expression_results(
        spark,
        parse_number("text"),
        "text string",
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_integers_are_parsed_strictly(spark):
    cases = [
        ("+07", 7),
        ("-2147483648", -(2**31)),
        ("2147483648", None),
        ("1.0", None),
        ("1 ", None),
        ("-", None),
    ]
    assert_expression_results(spark, parse_integer("text", "int"), "text string", cases)


def test_all_finite(spark):
    invalid_inputs = [[1.0, None], [nan, 1.0], [inf], [-inf, 1.0], [None], None]
    cases = [
        ([], True),
        ([-1e308, 1e308], True),
        *((values, False) for values in invalid_inputs),
    ]
    assert_expression_results(
        spark, all_finite("values"), "values array<double>", cases
    )


def test_count_items(spark):
    cases = [([], []), (["b", "", "b", "a", "b"], [("", 1), ("a", 1), ("b", 3)])]
    assert_expression_results(spark, count_items("items"), "items array<string>", cases)


def test_sparse_vector_preserves_precision_and_drops_unknown_indexes(spark):
    cases = [
        (
            [1, 3, 7, 8],
            [0.1, 5.0, -1e-300, 9.0],
            Vectors.sparse(3, [0, 2], [0.1, -1e-300]),
        ),
        ([], [], Vectors.sparse(3, [], [])),
    ]
    assert_expression_results(
        spark,
        sparse_vector("i", "v", [1, 2, 7]),
        "i array<int>, v array<double>",
        cases,
    )


def test_array_literal_preserves_precision(spark):
    values = [[1 / 3, -inf], [5e-324, 1e308]]
    assert spark.range(1).select(
        array_literal(values), array_literal([2**62 + 1], "bigint")
    ).first() == (
        values,
        [2**62 + 1],
    )


def test_assign_split_respects_weights(spark):
    weights = {"a": 1, "never": 0, "b": 2, "c": 1}
    cases = [(0.0, "a"), (0.25, "b"), (0.74, "b"), (0.75, "c")]
    assert_expression_results(
        spark, assign_split(col("draw"), weights), "draw double", cases
    )
    with pytest.raises(ValueError, match="non-negative"):
        assign_split(col("draw"), {"a": 2, "b": -1})
