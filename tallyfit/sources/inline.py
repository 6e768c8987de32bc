"""DataFrames built from driver-side values: literal rows, integer ranges and fitted model parameters."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_rows(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: StructType | str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Create a DataFrame from literal rows. They are sent to the JVM via Arrow, so reads need no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
    return df if n_partitions is None else df.repartition(n_partitions)


def from_range(
    spark: SparkSession, values: range, n_partitions: int | None = None
) -> DataFrame:
    """Generate an integer range on the executors as a DataFrame with a single ``value`` column."""
    return spark.range(values.start, values.stop, values.step, n_partitions).toDF(
        "value"
    )
