"""Run a streaming job on the available data, or backfill it from a stored table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.runtime import count_cores, count_partitions, scratch_path
from tallyfit.sources import files

N_BATCHES = 3

type StreamingJob = Callable[[DataFrame, str], DataStreamWriter]


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def batch_by_hash(key_col: str, n_batches: int = N_BATCHES) -> Column:
    """Assign batch IDs by hashing ``key_col``, giving batches of roughly equal size."""
    return pmod(xxhash64(key_col), lit(n_batches))


def batch_by_day(df: DataFrame, day_col: str, n_batches: int = N_BATCHES) -> Column:
    """Assign batch IDs by ranges of whole days, giving fewer than ``n_batches`` if there are too few days."""
    days = sorted(row[day_col] for row in df.select(day_col).distinct().collect())
    start_days = {days[len(days) * i // n_batches] for i in range(n_batches) if days}
    return sum(
        ((col(day_col) >= start_day).cast("int") for start_day in sorted(start_days)),
        lit(0),
    )


def write_batches(df: DataFrame, batch_id: Column, folder: str) -> list[str]:
    """Write ``df`` in one pass as Parquet partitioned by ``batch_id``, and return the partition paths in order."""
    spark = df.sparkSession
    n_cores = count_cores(spark)
    if count_partitions(df) <= n_cores:
        # Repartition small tables so that each batch has enough files to use all cores.
        df = df.repartition(n_cores, df.columns[0])
    df.withColumn("delivery", batch_id).write.partitionBy("delivery").parquet(folder)
    partition_names = sorted(
        files.list_names(spark, folder), key=lambda name: int(name.partition("=")[2])
    )
    return [f"{folder}/{name}" for name in partition_names]


def replay(df: DataFrame, batch_id: Column, job: StreamingJob) -> str:
    """Replay all rows of ``df``, unchanged, through a job as a file stream in ascending ``batch_id`` order.

    The job is stopped after each batch and restarted from its checkpoint, as a scheduled job would be.
    Returns the new directory that holds the job's checkpoint and output.
    """
    spark = df.sparkSession
    root = scratch_path(spark, "replay")
    input_dir = f"{root}/inbox"
    job_dir = f"{root}/job"
    files.make_folder(spark, input_dir)
    stream = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )
    for i, batch_path in enumerate(write_batches(df, batch_id, f"{root}/pending")):
        files.move(spark, batch_path, f"{input_dir}/{i}")
        run_available_now(job(stream, job_dir))
    return job_dir
