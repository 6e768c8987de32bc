"""Streaming word counts over incoming text files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.catalog import command, query
from tallyfit.plans.words import WORD_WEIGHT, word_totals
from tallyfit.sources.tables import read_table
from tallyfit.sources.text import read_line_stream
from tallyfit.sources.totals import TotalsSpec
from tallyfit.streaming.replay import batch_by_hash, replay, run_available_now
from tallyfit.streaming.sinks import get_totals_table, upsert_totals

WORD_TOTALS_SPEC = TotalsSpec(
    "word string, total bigint", keys=["word"], merges={"total": F.sum}
)


def keep_word_totals(
    lines: DataFrame, folder: str, weight: int = 1
) -> DataStreamWriter:
    """Upsert the weighted word counts of each micro-batch into the totals table."""
    return upsert_totals(
        lines, folder, WORD_TOTALS_SPEC, partial(word_totals, weight=weight)
    )


@command
def follow_word_files(
    spark: SparkSession, input_path: str, folder: str, weight: int = 1
) -> DataFrame:
    """Process the text files added since the last run and return the updated word totals."""
    run_available_now(
        keep_word_totals(read_line_stream(spark, input_path), folder, weight)
    )
    return get_totals_table(spark, folder, WORD_TOTALS_SPEC).read()


@query
def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``text_lines`` into a word totals table with a weight of 2, and return the final totals."""
    job = partial(keep_word_totals, weight=WORD_WEIGHT)
    folder = replay(
        read_table(spark, data_dir, "text_lines"), batch_by_hash("line_id"), job
    )
    return get_totals_table(spark, folder, WORD_TOTALS_SPEC).read()
