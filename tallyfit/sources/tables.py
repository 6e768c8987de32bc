"""Read and write Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.runtime import count_cores, count_partitions
from tallyfit.sources.files import get_file_size

_MIN_BYTES_PER_TASK = 128 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_spread_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning by its first column if it would underuse the cores.

    Spark sizes scan tasks by compressed bytes, so a few megabytes of text end up on a single core. A table with
    scan tasks for more than half of the cores, as any large table has, is returned without a shuffle.
    """
    df = read_table(spark, data_dir, name)
    n_cores = count_cores(spark)
    n_scan_tasks = count_partitions(df)
    if 2 * n_scan_tasks > n_cores:
        return df
    n_tasks = min(
        n_cores,
        sum(get_file_size(spark, uri) for uri in df.inputFiles())
        // _MIN_BYTES_PER_TASK,
    )
    return df.repartition(n_tasks, df.columns[0]) if n_tasks > n_scan_tasks else df
