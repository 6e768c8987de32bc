"""Word counts, vocabularies and term-count vectors."""

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    explode_outer,
    inline,
    lit,
    unwrap_udt,
)

from tallyfit.functions.columns import ColumnOrName, count_items, evaluate_once
from tallyfit.functions.text import terms, tokens
from tallyfit.operators.lookup import lookup_join
from tallyfit.operators.ordering import with_row_numbers


def count_words(df: DataFrame, words: Column) -> DataFrame:
    """Return ``word`` and ``n_occurrences`` for an array column, with partial aggregation before the shuffle."""
    return (
        df.select(explode(words).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n_occurrences"))
    )


def by_frequency() -> list[Column]:
    """Return the vocabulary sort order: descending frequency, with ties broken in code point order."""
    return [desc("n_occurrences"), asc("word")]


def build_vocabulary(df: DataFrame, text_col: ColumnOrName) -> DataFrame:
    """Return each distinct ``term`` with its ``term_index`` (1-based, by frequency) and ``n_occurrences``."""
    ranked_df = with_row_numbers(count_words(df, terms(text_col)), by_frequency())
    return ranked_df.select(
        col("word").alias("term"), col("pos").alias("term_index"), "n_occurrences"
    )


def count_indexed_terms(
    df: DataFrame,
    id_cols: Sequence[str],
    text_col: ColumnOrName,
    vocabulary_df: DataFrame,
) -> DataFrame:
    """Return ``term_counts`` for each document.

    This is a possibly empty array of ``(item, n)`` structs of term index and count, in ascending index order.
    """
    terms_df = df.select(*id_cols, explode_outer(terms(text_col)).alias("term"))
    indexed_df = lookup_join(
        terms_df, vocabulary_df.select("term", "term_index"), ["term"]
    )
    doc_terms_df = indexed_df.groupBy(*id_cols).agg(
        collect_list("term_index").alias("term_counts")
    )
    return doc_terms_df.withColumn("term_counts", count_items("term_counts"))


def get_top_terms(df: DataFrame, text_col: ColumnOrName, n_terms: int) -> list[str]:
    """Return the ``n_terms`` most frequent terms, or all terms if there are fewer."""
    return [
        row["word"]
        for row in count_words(df, terms(text_col))
        .orderBy(*by_frequency())
        .take(n_terms)
    ]


def with_normalized_term_vectors(
    df: DataFrame, text_col: ColumnOrName, vocabulary: Sequence[str]
) -> DataFrame:
    """Add ``n_counted``, the total occurrences of vocabulary terms, and ``vector``, their L2-normalized counts.

    A document with no vocabulary terms gets a zero vector.
    """
    # Terms are never empty, so the "" placeholder for an empty vocabulary yields a single all-zero feature.
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(vocabulary) or [""], "_terms", "_counts"
    )
    counts_df = vectorizer.transform(
        df.withColumn("_terms", coalesce(terms(text_col), array()))
    )
    normalized_df = Normalizer(inputCol="_counts", outputCol="vector").transform(
        counts_df
    )
    n_counted = aggregate(
        unwrap_udt("_counts")["values"], lit(0.0), lambda total, n: total + n
    )
    new_cols = {
        "n_counted": n_counted.cast("bigint"),
        "vector": vector_to_array("vector"),
    }
    return normalized_df.withColumns(new_cols).drop("_terms", "_counts")


def hash_tokens(
    df: DataFrame, tokens_col: str, n_buckets: int, output_col: str = "features"
) -> DataFrame:
    """Add a sparse vector of token counts by feature hashing into ``n_buckets`` buckets. Needs no vocabulary."""
    return HashingTF(
        numFeatures=n_buckets, inputCol=tokens_col, outputCol=output_col
    ).transform(df)


def with_tokens(df: DataFrame, text_col: ColumnOrName) -> DataFrame:
    """Add a ``tokens`` array column, which is empty for null text."""
    return df.withColumn("tokens", evaluate_once(coalesce(tokens(text_col), array())))


def with_hashed_counts(
    df: DataFrame, text_col: ColumnOrName, n_buckets: int
) -> DataFrame:
    """Add ``features``, one sparse vector of hashed token counts per document."""
    return hash_tokens(with_tokens(df, text_col), "tokens", n_buckets).drop("tokens")


def explain_hashed_counts(
    df: DataFrame, id_col: str, text_col: ColumnOrName, n_buckets: int
) -> DataFrame:
    """Return the count, hash bucket and bucket total of each distinct token per document, without a shuffle."""
    features_df = hash_tokens(with_tokens(df, text_col), "tokens", n_buckets)
    token_counts_df = features_df.withColumn(
        "vector", evaluate_once(unwrap_udt("features"))
    ).select(id_col, "vector", inline(count_items("tokens")).alias("token", "n_token"))
    hashed_tokens_df = hash_tokens(
        token_counts_df.withColumn("alone", array("token")), "alone", n_buckets
    )
    token_buckets_df = hashed_tokens_df.withColumn(
        "bucket", unwrap_udt("features")["indices"][0]
    )
    bucket_position = array_position("vector.indices", col("bucket")).cast("int")
    bucket_count = element_at("vector.values", bucket_position).cast("bigint")
    return token_buckets_df.select(
        id_col, "token", "n_token", "bucket", bucket_count.alias("bucket_count")
    )
