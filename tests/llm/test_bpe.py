"""Tests that compare byte-level BPE with the tiktoken and tokenizers libraries."""

import base64
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.llm import bpe
from tallyfit.llm.queries import RANK_FILE, token_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WHITESPACE_CHARS = [
    character for character in map(chr, range(0x3001)) if character.isspace()
]


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, bpe.tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_all(encoder: bpe.Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.ids(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module", params=[RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    return bpe.Encoder(
        bpe.Vocabulary.from_ranks(bpe.tokenizer_file(request.param))
    ), build_tiktoken_encoding(request.param)


@settings(database=None, deadline=None, max_examples=150)
@given(
    st.lists(
        st.text()
        | st.text([*" \n .,'sé日1", *WHITESPACE_CHARS])
        | st.text(" \n.,'alst1"),
        max_size=6,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(encoders, texts):
    encoder, reference_encoder = encoders
    assert encode_all(encoder, texts) == list(
        map(reference_encoder.encode_ordinary, texts)
    )


def test_cache_overflow_does_not_affect_encoding(vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_BITS", 3)
    monkeypatch.setattr(bpe, "_REMEMBERED_IDS", 500)
    encoder = bpe.Encoder(vocabulary)
    for seed in range(8):
        texts = [
            generate_text(100, seed % 3),
            f"a sixteenletterword{seed} sixteenletterwo sixteenletterwor",
        ]
        assert encode_all(encoder, texts) == [
            tokenizer.encode(text).ids for text in texts
        ]


def test_edge_case_texts_round_trip_with_offsets(spark, vocabulary, tokenizer):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(100_000, 1)]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    encoded_df = docs_df.select("text", bpe.encode("text", vocabulary).alias("encoded"))
    rows = encoded_df.select(
        "text", "encoded", bpe.decode_text("encoded.ids", vocabulary)
    ).collect()
    assert len(rows) == len(texts)
    for text, (ids, starts, ends), decoded in rows:
        expected = tokenizer.encode(text or "")
        assert (ids, list(zip(starts, ends, strict=True)), decoded) == (
            expected.ids,
            expected.offsets,
            text or "",
        )


def test_decodes_partial_characters_and_unknown_ids(spark, vocabulary, tokenizer):
    ids = tokenizer.encode("a🎉").ids
    ids_df = spark.createDataFrame(
        zip([ids[:-1], ids[-1:], [64, None, -1, 10**6, 50256], None]), "ids array<int>"
    )
    decoded_df = ids_df.select(
        bpe.decode_bytes("ids", vocabulary), bpe.decode_text("ids", vocabulary)
    )
    head, tail, unknown, null = decoded_df.collect()
    assert head[0] + tail[0] == "a🎉".encode()
    assert [head[1], tail[1], unknown[1], null[1]] == [
        "a\ufffd",
        "\ufffd",
        "a\ufffd\ufffd\ufffd<|endoftext|>",
        "",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        documents(spark, []).select(bpe.round_trip("text", vocabulary)).collect() == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_json(bpe.tokenizer_file("word_bpe_49k.json"))


def test_token_digests_match_reference_in_single_pass(spark, sample):
    encoding = build_tiktoken_encoding(RANK_FILE)
    expected = []
    for doc in read_sample_rows(sample, "documents"):
        ids = encoding.encode_ordinary(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    result_df = token_digests(spark, sample)
    assert get_physical_plan(result_df).count("over_chunks(") == 1
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
