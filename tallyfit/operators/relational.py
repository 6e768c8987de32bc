"""Table unions and top-N rows per group."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyfit.functions.columns import ColumnOrName


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null.

    The first column, ``source_col``, holds the name of each row's source table.
    """
    tagged_dfs = (
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``pos``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark limits every group to ``n`` rows
    per task before the shuffle, so no single task receives all rows of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("pos", row_number).filter(col("pos") <= n)
