"""Row keys for document tables, robust to duplicate or null ids and to column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, xxhash64

from tallyfit.operators.lookup import estimate_salt_factor, salted_join

ROW_KEY = ("order_id", "text_hash")
_MAX_ID = 2**63 - 1


def evaluate_columns_once(**columns: Column) -> Column:
    """Project the columns so that each is evaluated once per row, even if later steps reuse or explode it."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def with_row_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Pack each row into a ``row`` struct, alongside its ``text`` and ``ROW_KEY`` columns.

    Keys are never null and sort by id, with null ids last. Rows share a key only if both id and text are equal.
    """
    key = evaluate_columns_once(
        order_id=coalesce(col(id_col).cast("bigint"), lit(_MAX_ID)),
        text_hash=xxhash64(text_col),
    )
    return docs.select(struct("*").alias("row"), col(text_col).alias("text"), key)


def join_classes(df: DataFrame, classes: DataFrame, *join_keys: str) -> DataFrame:
    """Left-join materialised rows to a table with one row per equivalence class, salting the keys to handle skew."""
    return salted_join(df, classes, join_keys, estimate_salt_factor(df, join_keys))
