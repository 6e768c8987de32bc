"""CLI commands that run the operators on Parquet files. Documents have the columns ``doc_id`` and ``text``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfit.cli import build_parser, dispatch
from tallyfit.llm import bpe
from tallyfit.llm.embedding_dedup import group_similar_vectors
from tallyfit.llm.fingerprints import Fingerprinter, count_neighbours
from tallyfit.llm.language import LanguageModel
from tallyfit.llm.line_dedup import LineMatching, drop_repeated_lines
from tallyfit.llm.main_text import extract_main_text
from tallyfit.llm.packing import pack_along_curve
from tallyfit.llm.queries import stored_bytes
from tallyfit.llm.scratch import store
from tallyfit.llm.secret_scan import find_secrets, redact_secrets
from tallyfit.llm.sharding import ShardLayout, reshard
from tallyfit.llm.simhash_dedup import drop_near_duplicates
from tallyfit.sources.inline import from_rows


def extract_pages(
    spark: SparkSession, input_path: str, html_col: str = "html"
) -> DataFrame:
    """Extract the main text from web pages and drop the HTML column."""
    return extract_main_text(spark.read.parquet(input_path), html_col).drop(html_col)


def identify_languages(
    spark: SparkSession, labelled_path: str, input_path: str, label_col: str = "lang"
) -> DataFrame:
    """Fit a language classifier on labelled texts and add each input document's primary language and language mix."""
    model = LanguageModel.fit(spark.read.parquet(labelled_path), label_col=label_col)
    return spark.read.parquet(input_path).withColumn("language", model.identify("text"))


def dedup_lines(
    spark: SparkSession,
    input_path: str,
    min_similarity: float = LineMatching.min_similarity,
    blocks: int = LineMatching.n_blocks,
    key_blocks: int = LineMatching.key_blocks,
) -> DataFrame:
    """Remove duplicate and near-duplicate lines from documents, keeping the first occurrence."""
    match_config = LineMatching(min_similarity, n_blocks=blocks, key_blocks=key_blocks)
    return drop_repeated_lines(
        spark.read.parquet(input_path), match_config, count_col="n_removed"
    )


def dedup_documents(
    spark: SparkSession, input_path: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate documents, keeping one from each group of near duplicates."""
    return drop_near_duplicates(
        spark.read.parquet(input_path), shingle_words, max_distance
    )


def dedup_embeddings(
    spark: SparkSession, input_path: str, threshold: float = 0.95
) -> DataFrame:
    """Group ``(vec_id, embedding)`` rows by cosine similarity and flag one row to keep per group."""
    return group_similar_vectors(spark.read.parquet(input_path), threshold)


def fingerprint_documents(
    spark: SparkSession, input_path: str, radius: int = 3
) -> DataFrame:
    """Fingerprint each document and count its neighbours within a Hamming radius."""
    docs = spark.read.parquet(input_path)
    return count_neighbours(
        store(
            docs.select(
                "doc_id", Fingerprinter.fit(docs).of("text").alias("fingerprint")
            )
        ),
        radius,
    )


def scan_secrets(
    spark: SparkSession, input_path: str, redact: bool = False
) -> DataFrame:
    """Add the spans of detected secrets to each document, or redact the secrets from its text."""
    return (redact_secrets if redact else find_secrets)(spark.read.parquet(input_path))


def encode_documents(
    spark: SparkSession, input_path: str, vocabulary_file: str
) -> DataFrame:
    """Encode each document as token ids with character offsets."""
    encoded = bpe.encode("text", _vocabulary(vocabulary_file)).alias("encoded")
    return (
        spark.read.parquet(input_path)
        .select("doc_id", encoded)
        .select("doc_id", "encoded.*")
    )


def decode_documents(
    spark: SparkSession, input_path: str, vocabulary_file: str
) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows back into documents."""
    text = bpe.decode_text("ids", _vocabulary(vocabulary_file))
    return spark.read.parquet(input_path).select("doc_id", text.alias("text"))


def pack_documents(
    spark: SparkSession,
    input_path: str,
    vocabulary_file: str,
    length: int = 1024,
    separator_id: int = 0,
) -> DataFrame:
    """Pack documents into training sequences, keeping similar documents adjacent."""
    docs = spark.read.parquet(input_path)
    return pack_along_curve(
        docs, _vocabulary(vocabulary_file), length, separator_id=separator_id
    )


def reshard_documents(
    spark: SparkSession,
    input_path: str,
    folder: str,
    n_shards: int,
    from_layout: bool = False,
) -> DataFrame:
    """Reshard a table or an existing shard layout into shards of equal byte size, and list their files."""
    source = (
        ShardLayout.load(spark, input_path)
        if from_layout
        else ShardLayout.of_table(spark, input_path)
    )
    target = reshard(spark, source, n_shards, folder, stored_bytes(col("text")))
    return from_rows(spark, target.files, "shard int, uri string, n_rows bigint")


def _vocabulary(path: str) -> bpe.Vocabulary:
    return (
        bpe.Vocabulary.from_json(path)
        if path.endswith(".json")
        else bpe.Vocabulary.from_ranks(path)
    )


COMMANDS = (
    extract_pages,
    identify_languages,
    dedup_lines,
    dedup_documents,
    dedup_embeddings,
    fingerprint_documents,
    scan_secrets,
    encode_documents,
    decode_documents,
    pack_documents,
    reshard_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command specified by ``argv``."""
    dispatch(
        build_parser(
            "tallyfit.llm", {command.__name__: command for command in COMMANDS}
        ),
        argv,
    )
