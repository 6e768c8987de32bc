"""Pack documents into training sequences in Hilbert-curve order, so that similar documents share a context window."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, inline, substring
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfit.functions.columns import array_literal
from tallyfit.llm.arrays import binary_array, map_texts, offsets_of
from tallyfit.llm.bpe import Encoder, Vocabulary
from tallyfit.llm.hilbert import hilbert_keys
from tallyfit.llm.ranges import range_index, compute_range_boundaries
from tallyfit.llm.scratch import store
from tallyfit.runtime import DEFAULT_SEED

_HASH_BUCKETS = 1024
_ROWS_PER_BATCH = 500
_CURVE_ORDER = ("curve_key", "doc_id")
_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset", "curve_key")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)


class Curve:
    """Maps documents to Hilbert curve keys using a random projection of their hashed token counts."""

    def __init__(self, vocab_size: int, dimensions: int, seed: int):
        if not 1 <= dimensions <= 63:
            raise ValueError(f"the curve needs 1 to 63 dimensions, got {dimensions}")
        rng = np.random.default_rng(seed)
        self._bucket_of = rng.integers(_HASH_BUCKETS, size=vocab_size, dtype=np.int16)
        self._directions = rng.standard_normal((dimensions, _HASH_BUCKETS))
        # Center the projection vectors: long documents fill every bucket and would otherwise share the same bias.
        self._directions -= self._directions.mean(axis=1, keepdims=True)
        self._bits = min(16, 63 // dimensions)

    def keys(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each document's Hilbert key, given the concatenated token ids and per-document token counts."""
        flat_indices = (
            np.repeat(np.arange(len(lengths)) * _HASH_BUCKETS, lengths)
            + self._bucket_of[token_ids]
        )
        counts = np.bincount(
            flat_indices, minlength=len(lengths) * _HASH_BUCKETS
        ).reshape(-1, _HASH_BUCKETS)
        unit_vectors = np.sqrt(counts / np.maximum(lengths, 1)[:, None])
        projections = np.einsum("db,kb->dk", unit_vectors, self._directions)
        # Projections are roughly standard normal, so this approximate normal CDF makes them near-uniform on [0, 1].
        coordinates = 1 / (1 + np.exp(-1.7 * projections))
        return hilbert_keys(np.rint(coordinates * (2**self._bits - 1)), self._bits)


@dataclass(frozen=True)
class _Packer:
    """Packs each range of tokenized documents into sequences. Input must be sorted in curve order."""

    length: int
    pad_id: int
    stored_type: np.dtype

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        docs = (doc for chunk in chunks for doc in chunk.to_pylist())
        sequences = (
            {"sequence_id": sequence_id, **sequence}
            for first_sequence_id, range_docs in groupby(
                docs, itemgetter("first_sequence")
            )
            for sequence_id, sequence in enumerate(
                self._fill(range_docs), first_sequence_id
            )
        )
        for rows in batched(sequences, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), _SEQUENCE_SCHEMA)

    def _fill(self, docs: Iterable[dict]) -> Iterator[dict]:
        buffer = np.empty(self.length, "<u4")
        pieces = []
        n_filled = 0
        for doc in docs:
            token_ids = np.frombuffer(doc["ids"], self.stored_type)
            start = 0
            while start < len(token_ids):
                size = min(len(token_ids) - start, self.length - n_filled)
                buffer[n_filled : n_filled + size] = token_ids[start : start + size]
                pieces.append(
                    (
                        doc["doc_id"],
                        start,
                        size,
                        len(token_ids),
                        n_filled,
                        doc["curve_key"],
                    )
                )
                start, n_filled = start + size, n_filled + size
                if n_filled == self.length:
                    yield {
                        "n_tokens": n_filled,
                        "ids": buffer.tobytes(),
                        "pieces": pieces,
                    }
                    pieces, n_filled = [], 0
        if n_filled:
            buffer[n_filled:] = self.pad_id
            last_sequence = buffer[:n_filled] if n_filled.bit_count() == 1 else buffer
            yield {
                "n_tokens": n_filled,
                "ids": last_sequence.tobytes(),
                "pieces": pieces,
            }


def pack_along_curve(
    docs: DataFrame,
    vocabulary: Vocabulary,
    seq_length: int = 1024,
    *,
    separator_id: int = 0,
    pad_id: int = 0,
    dimensions: int = 6,
    range_tokens: int = 1 << 23,
    seed: int = DEFAULT_SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``separator_id``, and pack the documents into sequences in Hilbert-curve order.

    Returns ``sequence_id`` (consecutive from 0), ``n_tokens`` (excluding padding), ``ids`` (little-endian uint32)
    and ``pieces``. Each piece is a slice of ``length`` tokens out of the ``doc_tokens`` tokens of ``doc_id``,
    beginning at ``start`` in the document and at ``offset`` in the sequence.

    Texts are tokenized once and their token ids shuffled once. Each task packs one range of about ``range_tokens``
    tokens. Only the last sequence of a range can be short; it is padded to ``seq_length`` unless its length is a
    power of two. Document ids break ties between curve keys, so duplicate texts can be spread across ranges, and the
    result is independent of the input partitioning.

    A null or empty text yields only the separator, and a long text spans as many sequences as needed. Duplicate rows
    are each packed, null ids are preserved, other columns are ignored, and empty input yields no sequences.
    """
    if seq_length < 1:
        raise ValueError(f"a sequence must hold at least one token, got {seq_length}")
    storage_dtype = np.min_scalar_type(
        max(len(vocabulary.tokens) - 1, separator_id)
    ).newbyteorder("<")
    curve = Curve(len(vocabulary.tokens), dimensions, seed)
    encoded_col = _encode_with_curve_key(
        col(text_col), Encoder(vocabulary), curve, separator_id, storage_dtype
    )
    nested_df = docs.select(
        col(id_col).cast("bigint").alias("doc_id"), encoded_col.alias("located")
    )
    encoded_df = store(nested_df.select("doc_id", "located.*"))

    boundaries = compute_range_boundaries(
        encoded_df, _CURVE_ORDER, "n_tokens", range_tokens
    )
    ranged_df = encoded_df.withColumn(
        "range", range_index(boundaries, *map(col, _CURVE_ORDER))
    )
    tokens_per_range = dict(ranged_df.groupBy("range").sum("n_tokens").collect())
    n_sequences = np.array(
        [
            -(-tokens_per_range.get(i, 0) // seq_length)
            for i in range(max(1, len(boundaries)))
        ]
    )
    sorted_df = ranged_df.repartitionById(
        len(n_sequences), "range"
    ).sortWithinPartitions(*_CURVE_ORDER, "ids")
    first_sequence_id = array_literal(offsets_of(n_sequences), "bigint")[col("range")]
    input_df = sorted_df.select(
        *_CURVE_ORDER, "ids", first_sequence_id.alias("first_sequence")
    )
    return input_df.mapInArrow(
        _Packer(seq_length, pad_id, storage_dtype).pack,
        from_arrow_schema(_SEQUENCE_SCHEMA),
    )


def _encode_with_curve_key(
    text: Column, encoder: Encoder, curve: Curve, separator_id: int, dtype: np.dtype
) -> Column:
    def encode_batch(texts: pa.Array) -> pa.Array:
        token_ids, offsets = encoder.ids(texts)
        lengths = np.diff(offsets)
        id_bytes = binary_array(
            np.insert(token_ids.astype(dtype), offsets[1:], separator_id),
            offsets_of(lengths + 1),
        )
        columns = [
            pa.array(curve.keys(token_ids, lengths)),
            pa.array(lengths + 1),
            id_bytes,
        ]
        return pa.StructArray.from_arrays(columns, ["curve_key", "n_tokens", "ids"])

    return map_texts(
        text, encode_batch, "struct<curve_key bigint, n_tokens bigint, ids binary>"
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its slice of ``ids`` and the checksum ``ids_crc32``."""
    piece_token_ids = substring("ids", 4 * col("offset") + 1, 4 * col("length"))
    pieces = sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", piece_token_ids
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )
