"""Queries that run each operator with its production settings on a full table in a data directory.

Large outputs are summarized as counts and checksums that can be compared between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
    transform_values,
)

from tallyfit.llm.bpe import Vocabulary, round_trip, tokenizer_file
from tallyfit.llm.documents import evaluate_columns_once
from tallyfit.llm.embedding_dedup import group_similar_vectors
from tallyfit.llm.language import LanguageModel
from tallyfit.llm.line_dedup import drop_repeated_lines
from tallyfit.llm.main_text import extract_main_text
from tallyfit.llm.packing import list_pieces, pack_along_curve
from tallyfit.llm.secret_scan import RANDOM, RULES, find_secrets
from tallyfit.llm.sharding import ShardLayout, reshard
from tallyfit.llm.simhash import as_hex
from tallyfit.llm.simhash_dedup import group_near_duplicates
from tallyfit.runtime import scratch_path
from tallyfit.sources.tables import read_spread_table

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
SEQUENCE_LENGTH = 1024
N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
N_FOLDS = 5


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of each document piece."""
    vocabulary = Vocabulary.from_json(tokenizer_file(TOKENIZER_FILE))
    sequences = pack_along_curve(
        read_spread_table(spark, data_dir, "documents"), vocabulary, SEQUENCE_LENGTH
    )
    return list_pieces(sequences).drop("ids")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least 0.95 and pick one representative per group."""
    return group_similar_vectors(
        read_spread_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_spread_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of the token ids and decoded text."""
    round_trip_col = round_trip(
        "text", Vocabulary.from_ranks(tokenizer_file(RANK_FILE))
    )
    round_trip_df = read_spread_table(spark, data_dir, "documents").select(
        "doc_id", round_trip_col.alias("trip")
    )
    return round_trip_df.select(
        "doc_id",
        size("trip.ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("trip.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on an 80% split and predict the language of every document."""
    is_held_out = crc32(col("doc_id").cast("string")) % N_FOLDS == 0
    docs = read_spread_table(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.filter(~is_held_out))
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.identify("text").alias("found")
    )
    shares = to_json(
        transform_values("found.shares", lambda _, share: F.round(share, 4))
    ).alias("shares")
    return predictions.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        shares,
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    docs = read_spread_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, count_col="n_removed")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the documents into 40 shards of nearly equal byte size and return each document's shard assignment."""
    source_layout = ShardLayout.of_table(spark, f"{data_dir}/documents.parquet")
    output_dir = scratch_path(spark, "shards")
    new_layout = reshard(
        spark,
        source_layout,
        N_SHARDS,
        output_dir,
        stored_bytes(col("text")),
        keep_together=col("text"),
    )
    return new_layout.read(spark).select(
        "row.doc_id",
        stored_bytes(col("row.text")).alias("size"),
        crc32(coalesce("row.text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively by SimHash of three-word shingles, with a maximum Hamming distance of 2."""
    groups = group_near_duplicates(
        read_spread_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", as_hex("fingerprint"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in each document, both regex rule matches and tokens classified as random."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda s: format_string("%s:%d:%d", s.kind, s.start, s.end)
            ),
            ",",
        )

    scanned_df = find_secrets(read_spread_table(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id", evaluate_columns_once(spans=col("secrets"))
    ).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in RULES),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != RANDOM)), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(RANDOM),
    )


def stored_bytes(text: Column) -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its text plus a fixed row overhead."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES
