"""Least squares with one weight per term, fitted by full-batch gradient descent with one pass per step.

The intercept is the weight of a null term that is added to every text.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyfit.operators.batches import pack, sum_over_batches
from tallyfit.operators.entries import with_marker
from tallyfit.operators.lookup import (
    estimate_salt_factor,
    estimate_table_bytes,
    salted_join,
)
from tallyfit.runtime import get_broadcast_threshold, cached, materialize


def fit_term_weights(
    texts_df: DataFrame, id_column: str, rate: float = 0.1, n_steps: int = 30
) -> DataFrame:
    """Fit on texts with a ``terms`` array and a numeric ``label``, returning ``term``, ``n_texts`` and ``weight``.

    Terms are deduplicated within each text. If the vocabulary fits within the broadcast threshold, the weights are
    sent to the executors and only gradients are shuffled. Otherwise, the weights stay in a DataFrame and the
    text-term entries are partitioned and cached once, so each step shuffles only weights and sums.
    """
    texts_df = materialize(
        texts_df.select(
            id_column, "label", with_marker(array_distinct("terms")).alias("terms")
        )
    )
    vocabulary_df = materialize(
        texts_df.select(explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n_texts"))
    )
    if estimate_table_bytes(vocabulary_df) <= get_broadcast_threshold(
        texts_df.sparkSession
    ):
        return _fit_with_weight_vector(texts_df, vocabulary_df.toArrow(), rate, n_steps)
    return _fit_with_weight_table(texts_df, id_column, vocabulary_df, rate, n_steps)


def _fit_with_weight_vector(
    texts_df: DataFrame, vocabulary: pa.Table, rate: float, n_steps: int
) -> DataFrame:
    weights = np.zeros(vocabulary.num_rows)
    if vocabulary.num_rows:
        n_texts = vocabulary["n_texts"].to_numpy().max()
        with pack(_encode_terms(texts_df, vocabulary["term"])) as encoded_df:
            for _ in range(n_steps):
                weights = weights - rate / n_texts * _compute_gradient(
                    encoded_df, weights
                )
    return texts_df.sparkSession.createDataFrame(
        vocabulary.append_column("weight", pa.array(weights))
    )


def _encode_terms(texts_df: DataFrame, vocabulary_terms: pa.ChunkedArray) -> DataFrame:
    """Replace ``terms`` with ``slots``, their indexes in the weight vector."""

    @arrow_udf("array<int>")
    def index_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        term_to_index = {
            term: index for index, term in enumerate(vocabulary_terms.to_pylist())
        }
        for terms in batches:
            encoded = terms.values.dictionary_encode(null_encoding="encode")
            term_indexes = pa.array(
                [term_to_index[term] for term in encoded.dictionary.to_pylist()],
                pa.int32(),
            )
            yield pa.ListArray.from_arrays(
                terms.offsets, term_indexes.take(encoded.indices)
            )

    return texts_df.select("label", index_terms("terms").alias("slots"))


def _compute_gradient(encoded_df: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute each term's gradient as the sum of prediction errors over the texts that contain it."""

    def compute_batch_gradient(batch: pa.RecordBatch) -> np.ndarray:
        term_indexes = batch["slots"].flatten().to_numpy()
        lengths = batch["slots"].value_lengths().to_numpy()
        errors = (
            np.add.reduceat(weights[term_indexes], np.cumsum(lengths) - lengths)
            - batch["label"].to_numpy()
        )
        return np.bincount(term_indexes, np.repeat(errors, lengths), len(weights))

    return sum_over_batches(encoded_df, compute_batch_gradient, weights.shape)


def _fit_with_weight_table(
    texts_df: DataFrame,
    id_column: str,
    vocabulary_df: DataFrame,
    rate: float,
    n_steps: int,
) -> DataFrame:
    n_texts, n_entries = vocabulary_df.agg(F.max("n_texts"), F.sum("n_texts")).first()
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = ceil(col("n_texts") / n_entries * n_partitions)
    term_index_df = materialize(
        vocabulary_df.withColumns(
            {"slot": monotonically_increasing_id(), "n_copies": n_salts}
        )
    )
    entries_df = materialize(
        _explode_and_salt_terms(texts_df, id_column, term_index_df)
    )

    def cache_partitioned(
        df: DataFrame, *keys: str
    ) -> AbstractContextManager[DataFrame]:
        return cached(df.repartition(n_partitions, *keys).sortWithinPartitions(*keys))

    encoded_df = entries_df.groupBy("text", "label").agg(
        collect_list("slot").alias("slots")
    )
    weights = term_index_df.select("slot", "n_copies", lit(0.0).alias("weight"))
    with cache_partitioned(
        entries_df.drop("label"), "slot", "copy"
    ) as by_slot, cache_partitioned(encoded_df, "text") as by_text:
        # Spark only uses a cached table's partitioning and sort order once the cache is materialized.
        by_slot.count()
        by_text.count()
        for _ in range(n_steps):
            weights = materialize(_step(weights, by_slot, by_text, rate / n_texts))
    return term_index_df.join(weights, "slot").select("term", "n_texts", "weight")


def _explode_and_salt_terms(
    texts_df: DataFrame, id_column: str, term_index_df: DataFrame
) -> DataFrame:
    """Return one ``(text, label, slot, copy)`` row for each term in each text.

    ``copy`` is the salt. Each term gets as many salt values as the number of partitions its rows would fill.
    """
    terms_df = texts_df.select(
        col(id_column).alias("text"), "label", explode("terms").alias("term")
    )
    # Wrap the join key in a struct to make the join null-safe for the intercept's null term.
    entries_df, lookup_df = (
        df.withColumn("key", struct("term")).drop("term")
        for df in (terms_df, term_index_df)
    )
    indexed_df = salted_join(
        entries_df, lookup_df, ["key"], estimate_salt_factor(entries_df, ["key"])
    )
    return indexed_df.select(
        "text", "label", "slot", pmod(xxhash64("text"), col("n_copies")).alias("copy")
    )


def _step(
    weights: DataFrame, by_slot: DataFrame, by_text: DataFrame, step_size: float
) -> DataFrame:
    salted_df = weights.withColumn(
        "copy", explode(sequence(lit(0), col("n_copies") - 1))
    )
    predictions_df = (
        by_slot.join(salted_df.hint("merge"), ["slot", "copy"])
        .groupBy("text")
        .agg(F.sum("weight").alias("sum"))
    )
    delta = step_size * (col("label") - col("sum"))
    deltas_df = by_text.join(predictions_df.hint("merge"), "text").select(
        explode("slots").alias("slot"), delta.alias("weight")
    )
    grouped = weights.unionByName(deltas_df, allowMissingColumns=True).groupBy("slot")
    return grouped.agg(
        F.max("n_copies").alias("n_copies"), F.sum("weight").alias("weight")
    )
