"""Sinks that apply every micro-batch exactly once.

After a restart, Spark can replay the last batch with the same batch ID. Sinks that merge a batch into earlier
results stay idempotent by committing the ID atomically with the results and skipping batches already applied.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.sources import files
from tallyfit.sources.inline import from_rows
from tallyfit.sources.state import State, StateLog
from tallyfit.sources.totals import TotalsSpec, TotalsTable


def _build_checkpointed_writer(stream: DataFrame, folder: str) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")


def get_totals_table(spark: SparkSession, folder: str, spec: TotalsSpec) -> TotalsTable:
    """Return the table that :func:`upsert_totals` maintains in a job's directory."""
    return TotalsTable(spark, f"{folder}/totals", spec)


def upsert_totals(
    stream: DataFrame,
    folder: str,
    spec: TotalsSpec,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Aggregate each micro-batch and upsert the result into a totals table.

    The table is the only state. Keys never expire and late data is never dropped, yet executors hold no state
    between batches.
    """
    table = get_totals_table(stream.sparkSession, folder, spec)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.progress.get("batch", -1):
            table.upsert(aggregate_fn(batch_df), {"batch": batch_id})

    return _build_checkpointed_writer(stream, folder).foreachBatch(process_batch)


def get_model_state_log(spark: SparkSession, folder: str) -> StateLog:
    """Return the state log that :func:`update_model` maintains in a job's directory."""
    return StateLog(spark, f"{folder}/model")


def update_model(
    stream: DataFrame,
    folder: str,
    update_fn: Callable[[State | None, DataFrame], State | None],
) -> DataStreamWriter:
    """Save ``update_fn(latest_state, batch_df)`` after each micro-batch, unless it returns None for no change."""
    state_log = get_model_state_log(stream.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_log.latest is None or batch_id > state_log.latest["batch"]:
            if (state := update_fn(state_log.latest, batch_df)) is not None:
                state_log.append(state | {"batch": batch_id})

    return _build_checkpointed_writer(stream, folder).foreachBatch(process_batch)


def append_rows(
    stream: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Append to a Parquet table using Spark's file sink, which hides uncommitted files from readers."""
    return (
        _build_checkpointed_writer(stream, folder)
        .format("parquet")
        .option("path", f"{folder}/table")
        .partitionBy(*partition_by)
    )


def read_appended(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the rows committed by :func:`append_rows`, with columns in ``schema`` order."""
    empty_df = from_rows(spark, [], schema)
    if not files.list_names(spark, f"{folder}/table"):
        return empty_df
    return (
        spark.read.schema(schema).parquet(f"{folder}/table").select(*empty_df.columns)
    )
