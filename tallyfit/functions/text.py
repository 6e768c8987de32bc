"""Column expressions for word tokenization.

Other delimiters are replaced with spaces before splitting: Spark has a fast path for splitting on a single space,
but recompiles any other pattern for every row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    lower,
    regexp_replace,
    rtrim,
    split,
    when,
)

from tallyfit.functions.columns import ColumnOrName, as_column

# Patterns for word delimiters other than the space.
LINE_BREAKS = r"[\n\r]"
ASCII_CONTROL_SPACE = r"[\t\n\x0B\f\r]"


def _normalize_case_and_whitespace(text: ColumnOrName) -> Column:
    return regexp_replace(lower(text), ASCII_CONTROL_SPACE, " ")


def _split_on_spaces(text: ColumnOrName, has_only_delimiters: Column) -> Column:
    return when(has_only_delimiters, array()).otherwise(split(rtrim(text), " "))


def split_words(text: ColumnOrName) -> Column:
    """Split on each space and drop trailing empty tokens.

    Other empty tokens are preserved. An empty string yields one empty token; a string of only spaces yields none.
    """
    return _split_on_spaces(text, (rtrim(text) == "") & (as_column(text) != ""))


def non_empty_words(text: ColumnOrName, delimiter_pattern: str | None = None) -> Column:
    """Split on spaces and ``delimiter_pattern``, dropping empty tokens and preserving case and punctuation."""
    normalized = (
        text
        if delimiter_pattern is None
        else regexp_replace(text, delimiter_pattern, " ")
    )
    return array_remove(split(normalized, " "), "")


def tokens(text: ColumnOrName) -> Column:
    """Lowercase the text and split on ASCII whitespace, following the rules of :func:`split_words`."""
    return _split_on_spaces(
        _normalize_case_and_whitespace(text), as_column(text).rlike(r"\A\s++\z")
    )


def terms(text: ColumnOrName) -> Column:
    """Return the non-empty :func:`tokens`."""
    return non_empty_words(_normalize_case_and_whitespace(text))
