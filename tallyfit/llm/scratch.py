"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyfit.runtime import temporary_path

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write_and_reread(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table that is retained so that lazily evaluated results can read it later."""
    return _write_and_reread(rows, temporary_path(rows.sparkSession, "table"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


class ScratchDirectory:
    """Context manager for a temporary directory of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = temporary_path(spark, "scratch")
        self._n_tables = 0

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a table that is readable until the context exits."""
        self._n_tables += 1
        return _write_and_reread(rows, f"{self._folder}/{self._n_tables}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)
