"""Tests for Hilbert curve keys and lossless sequence packing."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from tallyfit.llm.hilbert import hilbert_keys
from tallyfit.llm.packing import list_pieces, pack_along_curve
from tallyfit.llm.queries import packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_edge_case_rows_is_lossless_and_partition_independent(
    spark, vocabulary, tokenizer
):
    duplicates = [(doc_id, generate_text(20, 0)) for doc_id in range(100, 160)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (7, "same id"),
        (50, "twice"),
        (50, "twice"),
        *duplicates,
    ]
    rows.append((99, generate_text(20_000, 1)))
    docs = with_conflicting_columns(documents(spark, rows))
    packed, packed_repartitioned = (
        sorted(
            pack_along_curve(df, vocabulary, 64, pad_id=9, range_tokens=500).collect()
        )
        for df in (docs, docs.repartition(3))
    )
    assert packed == packed_repartitioned
    assert [sequence.sequence_id for sequence in packed] == list(range(len(packed)))

    restored = []
    for sequence in packed:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            if piece.start == 0:
                restored.append((piece.doc_id, []))
            assert (piece.offset, piece.start) == (offset, len(restored[-1][1]))
            restored[-1][1].extend(ids[offset : offset + piece.length])
            offset += piece.length
        assert sequence.n_tokens == offset and ids[offset:] == (
            [] if offset.bit_count() == 1 else [9] * (64 - offset)
        )
    expected = Counter(
        (doc_id, (*tokenizer.encode(text or "").ids, 0)) for doc_id, text in rows
    )
    assert Counter((doc_id, tuple(ids)) for doc_id, ids in restored) == expected


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        list_pieces(pack_along_curve(documents(spark, []), vocabulary)).collect() == []
    )


def test_sample_is_densely_packed_with_similar_documents_adjacent(
    spark, sample, tokenizer
):
    docs = {doc["doc_id"]: doc for doc in read_sample_rows(sample, "documents")}
    ids = {
        doc_id: np.array([*tokenizer.encode(doc["text"]).ids, 0], "<u4")
        for doc_id, doc in docs.items()
    }
    pieces = packed_pieces(spark, sample).orderBy("sequence_id", "offset").collect()
    token_counts = defaultdict(int)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert pieces[-1].sequence_id == (sum(token_counts.values()) - 1) // 1024
    assert all(
        earlier.curve_key <= later.curve_key for earlier, later in pairwise(pieces)
    )

    languages = [docs[doc_id]["lang"] for doc_id in token_counts]
    random_baseline = sum(
        (count / len(languages)) ** 2 for count in Counter(languages).values()
    )
    assert (
        np.mean([earlier == later for earlier, later in pairwise(languages)])
        > random_baseline + 0.2
    )
