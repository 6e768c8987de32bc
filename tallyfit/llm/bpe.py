"""Column expressions for byte-level BPE encoding and decoding, using ``tokenizers`` on Arrow batches.

The library operates on characters, so each byte is mapped to a printable character. Each task caches the token ids
of recent words and tokenizes only cache misses. Decoding inverts the byte mapping and concatenates the bytes of all
tokens before decoding them as UTF-8, because a token may contain only part of a character.

All functions are row-wise, so they are unaffected by other columns, duplicate rows and empty tables. Texts are never
truncated. Null is treated as empty, and special token strings are encoded as ordinary text.
"""

import base64
import json
import os
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyfit.functions.columns import ColumnOrName, as_column
from tallyfit.llm.arrays import (
    CHUNK_BYTES,
    binary_array,
    flat_bytes,
    int_lists,
    map_texts,
    offsets_of,
    run_indexes,
    slice_by_weight,
)

_MEMO_BITS = 20
_REMEMBERED_IDS = 1 << 23
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES_PER_CALL = 1 << 13
_WORDS_PER_STRING = 64
# A character outside the byte mapping. It has an id but no merge rule, which prevents merges across joined words.
_WORD_SEPARATOR = "\u0200"
_ENCODING_FIELDS = "ids array<int>, starts array<int>, ends array<int>"


def byte_characters() -> list[str]:
    """Map each byte to a character: itself if printable and not a space, otherwise the next unused from U+0100."""
    unused = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(unused))
        for byte in range(256)
    ]


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and the bytes of each id. Serialized with the job, so executors need no file.

    The standard byte-level regex pre-tokenizes texts into contractions, letters, digits, symbols and whitespace.
    """

    definition: str
    tokens: pa.Array

    @classmethod
    def from_json(cls, path: str | Path) -> Self:
        """Load a byte-level BPE tokenizer saved by the ``tokenizers`` library."""
        return cls._of(Tokenizer.from_str(Path(path).read_text(encoding="utf-8")))

    @classmethod
    def from_ranks(cls, path: str | Path) -> Self:
        """Load a file with one base64 token and rank per line. Merges are ordered by the merged token's rank."""
        byte_to_char = dict(enumerate(byte_characters()))
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {
            base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
            for token, rank in lines
        }
        merges = [
            (token[:split_pos], token[split_pos:])
            for token in sorted(ranks, key=ranks.get)
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls._of(tokenizer)

    @classmethod
    def _of(cls, tokenizer: Tokenizer) -> Self:
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if (
            not is_byte_level
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer is not None
        ):
            raise ValueError(
                "the tokenizer must be byte-level, without a normalizer or an added first space"
            )
        definition = json.loads(tokenizer.to_str()) | {
            "added_tokens": [],
            "padding": None,
            "truncation": None,
        }
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_characters())
        }
        entries = definition["model"]["vocab"].items()
        tokens = {
            token_id: token.translate(char_to_byte).encode("latin-1", "replace")
            for token, token_id in entries
        }
        tokens |= {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        definition["model"]["vocab"][_WORD_SEPARATOR] = max(tokens) + 1
        return cls(
            json.dumps(definition),
            pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary()),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. A null list is treated as empty; a null or unknown id becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        data, token_offsets = flat_bytes(tokens.fill_null("\ufffd".encode()))
        return binary_array(
            data, token_offsets[offsets_of(ids.value_lengths().fill_null(0).to_numpy())]
        )


class Encoder:
    """Encodes chunks of texts within one task, using a bounded cache of token ids per word."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._token_lengths = (
            pc.binary_length(vocabulary.tokens).fill_null(0).to_numpy()
        )
        self._characters = np.array(
            [ord(character) for character in byte_characters()], "<u2"
        )
        self._memo = self._ids = None

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._vocabulary.definition)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._memo is None or len(self._ids) > _REMEMBERED_IDS:
            self._memo, self._ids = np.zeros((1 << _MEMO_BITS, 3), np.uint64), np.zeros(
                0, np.int32
            )
        data, text_offsets = flat_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        starts, lengths = (
            self._look_up(data, word_offsets).view(np.int32).reshape(-1, 2).T
        )
        return (
            self._ids[run_indexes(starts, lengths)],
            offsets_of(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def encodings(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ``ids`` with their character offsets, ``starts`` and ``ends``."""
        ids, offsets = self.ids(texts)
        data, text_offsets = flat_bytes(texts)
        char_offsets = offsets_of((data & 0xC0) != 0x80)
        text_char_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(offsets))
        token_offsets = offsets_of(self._token_lengths[ids])
        starts = char_offsets[token_offsets[:-1] + 1] - 1 - text_char_starts
        ends = char_offsets[token_offsets[1:]] - text_char_starts
        columns = [int_lists(values, offsets) for values in (ids, starts, ends)]
        return pa.StructArray.from_arrays(columns, ["ids", "starts", "ends"])

    def _look_up(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return each word's run of ids. A cache slot holds the bytes and run of the last short word hashed to it."""
        head, tail, is_cacheable = _pack_word_prefixes(data, word_offsets)
        slots = (
            ((head * _HASH_MULTIPLIER + tail) * _HASH_MULTIPLIER) >> (64 - _MEMO_BITS)
        ).view(np.int64)
        cached_head, cached_tail, runs = self._memo.take(slots, axis=0).T
        misses = np.flatnonzero(
            (cached_head != head) | (cached_tail != tail) | ~is_cacheable
        )
        uncached_words = (
            binary_array(data, word_offsets).take(misses).dictionary_encode()
        )
        runs = runs.copy()
        runs[misses] = self._encode_words(uncached_words.dictionary)[
            uncached_words.indices.to_numpy()
        ]
        to_cache = misses[is_cacheable[misses]]
        self._memo[slots[to_cache]] = np.column_stack(
            [head[to_cache], tail[to_cache], runs[to_cache]]
        )
        return runs

    def _encode_words(self, words: pa.Array) -> np.ndarray:
        """Append the words' ids to the cache and return each word's run as a packed 32-bit start and 32-bit length."""
        texts = words.cast(pa.string())
        is_letters = pc.match_substring_regex(texts, r"^ ?\pL+$")
        is_token = pc.is_in(words, self._vocabulary.tokens)
        is_merge_only = pc.and_not(is_letters, is_token).to_numpy(zero_copy_only=False)
        runs = np.empty((len(words), 2), np.int32)
        for mask, tokenize in (
            (is_merge_only, self._merge),
            (~is_merge_only, self._split_and_merge),
        ):
            if mask.any():
                ids = tokenize(selected_texts := texts.filter(mask))
                offsets = np.searchsorted(
                    offsets_of(self._token_lengths[ids]), flat_bytes(selected_texts)[1]
                )
                runs[mask] = np.column_stack(
                    [len(self._ids) + offsets[:-1], np.diff(offsets)]
                )
                self._ids = np.concatenate([self._ids, ids])
        return runs.ravel().view(np.uint64)

    def _split_and_merge(self, words: pa.Array) -> np.ndarray:
        chunks = slice_by_weight(pc.binary_length(words).to_numpy(), _BYTES_PER_CALL)
        return _encode_to_flat_ids(
            self._tokenizer, (words[chunk].to_pylist() for chunk in chunks)
        )

    def _merge(self, words: pa.Array) -> np.ndarray:
        """Encode words that the regex would not split, skipping pre-tokenization, which costs more than merging."""
        data, offsets = flat_bytes(words)
        joined = (
            np.insert(self._characters[data], offsets[1:], ord(_WORD_SEPARATOR))
            .tobytes()
            .decode("utf-16-le")
        )
        bounds = [
            *(offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_STRING].tolist(),
            len(joined),
        ]
        ids = _encode_to_flat_ids(
            Tokenizer(self._tokenizer.model),
            ([joined[start:end]] for start, end in pairwise(bounds)),
        )
        return ids[ids != len(self._vocabulary.tokens)]


def _encode_to_flat_ids(
    tokenizer: Tokenizer, word_lists: Iterable[list[str]]
) -> np.ndarray:
    encodings = (
        tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )[0]
        for words in word_lists
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )


def _pack_word_prefixes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack each word's first 16 bytes into two uint64s, padded with 0xFF (unused in UTF-8); flag words that fit."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    windows = np.ndarray(len(data) + 8, "<u8", padded, strides=1)
    padding_masks = np.array(
        [2**64 - 256 ** min(max(length, 0), 8) for length in range(-8, 17)], np.uint64
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    head = windows[starts] | padding_masks[8:].take(lengths, mode="clip")
    tail = windows[8:][starts] | padding_masks.take(lengths, mode="clip")
    return head, tail, lengths <= 16


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no pre-tokenizer match crosses, so the segments between them can be encoded independently.

    Boundaries fall before a space or newline not preceded by whitespace, and between a lowercase letter and "," or ".".
    """
    prev2 = data[:-2]
    prev = data[1:-1]
    byte = data[2:]
    # Non-ASCII whitespace ends in a byte from 0x80 to 0xAF preceded by 0x80, 0x81, 0x9A or 0xC2.
    is_space_prefix = (prev2 >> 1 == 0x40) | (prev2 == 0x9A) | (prev2 == 0xC2)
    follows_space = (prev <= ord(" ")) | (
        is_space_prefix & (prev >= 0x80) & (prev <= 0xAF)
    )
    follows_letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = ((byte == ord(" ")) | (byte == ord("\n"))) & ~follows_space
    is_boundary[2:-1] |= ((byte == ord(",")) | (byte == ord("."))) & follows_letter
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def encode(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Encode text as a struct of token ``ids`` and their code point offsets, ``starts`` and exclusive ``ends``.

    If a character is split across tokens, each of those tokens spans the whole character.
    """
    return map_texts(text, Encoder(vocabulary).encodings, f"struct<{_ENCODING_FIELDS}>")


def decode_bytes(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode an array of ids to raw bytes. A null array is treated as empty; a null or unknown id becomes U+FFFD."""

    def decode(id_lists: pa.Array) -> pa.Array:
        chunks = slice_by_weight(
            id_lists.value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES
        )
        return pa.chunked_array(
            [vocabulary.decode(id_lists[chunk]) for chunk in chunks], pa.binary()
        ).combine_chunks()

    return arrow_udf(decode, "binary")(as_column(ids))


def decode_text(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode an array of ids to text. Partial characters at either end are replaced with U+FFFD."""
    return make_valid_utf8(decode_bytes(ids, vocabulary).cast("string"))


def round_trip(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Return the :func:`encode` struct plus the bytes ``decoded`` from its ids, computed in a single Python UDF."""
    encoder = Encoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encodings = encoder.encodings(texts)
        columns = [*encodings.flatten(), vocabulary.decode(encodings.field("ids"))]
        return pa.StructArray.from_arrays(
            columns, [field.name for field in encodings.type] + ["decoded"]
        )

    return map_texts(
        text, encode_and_decode, f"struct<{_ENCODING_FIELDS}, decoded binary>"
    )
