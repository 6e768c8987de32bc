"""Strict numeric parsing and checks for missing or non-finite values."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_sum, when
from pyspark.sql.types import DataType

from tallyfit.functions.columns import ColumnOrName, as_column

# A plain decimal with an optional exponent. Possessive quantifiers keep matching linear on long lines.
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
INTEGER_PATTERN = r"[+-]?+[0-9]++"


def is_finite(*columns: ColumnOrName) -> Column:
    """Return true if no column is null, NaN or infinite; otherwise false or null."""
    return reduce(operator.and_, (F.abs(column) < math.inf for column in columns))


def finite(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(column), as_column(column))


def parse_number(text: ColumnOrName, data_type: DataType | str = "double") -> Column:
    """Parse a decimal, returning null if invalid. Unlike a cast, this rejects padding, ``NaN`` and overflow."""
    text = as_column(text)
    number = text.try_cast(data_type)
    return when(text.rlike(rf"\A{NUMBER_PATTERN}\z") & is_finite(number), number)


def parse_integer(text: ColumnOrName, data_type: DataType | str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null if it is malformed or overflows ``data_type``."""
    text = as_column(text)
    return when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast(data_type))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sum_of_totals(column: ColumnOrName) -> Column:
    """Sum integer subtotals. Null marks an overflow, in a subtotal or in the sum, and propagates to the result."""
    return when(count(column) == count("*"), try_sum(column))
