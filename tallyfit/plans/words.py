"""Word counts over text files and documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, posexplode, try_divide

from tallyfit.catalog import command, query
from tallyfit.functions.text import LINE_BREAKS, non_empty_words, split_words
from tallyfit.operators.ordering import with_running_totals
from tallyfit.operators.sketches import estimate_frequent_items
from tallyfit.operators.words import by_frequency, count_words
from tallyfit.sources.tables import read_spread_table
from tallyfit.sources.text import read_lines

# Weight of each word occurrence in the word count queries.
WORD_WEIGHT = 2
MIN_WORD_FREQUENCY = 0.001


def word_totals(lines: DataFrame, weight: int = 1) -> DataFrame:
    """Return each space-separated ``word`` with its count multiplied by ``weight`` as ``total``."""
    counts = count_words(lines, split_words("line"))
    return counts.select("word", (col("n_occurrences") * weight).alias("total"))


@command
def count_word_files(
    spark: SparkSession, input_path: str, weight: int = 1
) -> DataFrame:
    """Count words in text files, applying a constant weight to each occurrence."""
    return word_totals(read_lines(spark, input_path), weight)


@query
def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in ``text_lines`` with a weight of 2 per occurrence, preserving case and punctuation."""
    return word_totals(read_spread_table(spark, data_dir, "text_lines"), WORD_WEIGHT)


@query
def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line of ``text_lines`` on spaces, and return the words with their 1-based positions."""
    lines = read_spread_table(spark, data_dir, "text_lines")
    words = lines.select(
        "line_id", posexplode(split_words("line")).alias("pos", "word")
    )
    return words.withColumn("pos", col("pos") + 1)


@query
def word_frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words in ``documents`` by frequency, with their cumulative share of occurrences."""
    counts = count_words(
        read_spread_table(spark, data_dir, "documents"),
        non_empty_words("text", LINE_BREAKS),
    )
    ranked_df = with_running_totals(counts, by_frequency(), ["n_occurrences"])
    coverage = try_divide("running_n_occurrences", "total_n_occurrences")
    return ranked_df.select("word", "n_occurrences", "pos", coverage.alias("coverage"))


@query
def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words in ``text_lines`` have a frequency of at least 0.1%, using bounded memory."""
    words = read_spread_table(spark, data_dir, "text_lines").select(
        explode(non_empty_words("line")).alias("word")
    )
    return estimate_frequent_items(words, "word", MIN_WORD_FREQUENCY).withColumnRenamed(
        "n_rows", "n_words"
    )
