"""Language identification for multilingual documents (based on Lui, Lau and Baldwin 2014).

Each language is modelled as a distribution over hashed character n-grams of length 1 to 4. A document is split into
16-character spans, each assumed to be monolingual. Expectation-maximisation (EM) estimates each language's share from
the span likelihoods. Languages are then selected greedily in descending order of share while the log-likelihood gain
exceeds a penalty. A uniform background distribution accounts for text that matches no known language.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    make_valid_utf8,
    map_filter,
    map_values,
)

from tallyfit.functions.columns import ColumnOrName
from tallyfit.llm.arrays import map_texts, offsets_of, run_indexes, text_chunks
from tallyfit.operators.batches import sum_over_batches
from tallyfit.sources import files

UNDETERMINED = "und"
_CHUNK_BYTES = 1 << 18
_MAX_ORDER = 4
_SPAN_LENGTH = 16
_EM_STEPS = 10
_UNSEEN_SHARE = 0.1
# The model is shipped to every task, so cap it at 2 ** 24 float32 values.
_MODEL_BITS = 24
_MIN_HASH_BITS = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_RESULT_SCHEMA = "struct<lang string, score double, shares map<string, double>>"


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase letter code points, with a 0 after each word, and the code count per text."""
    terminated = [
        text + " " if any(map(str.isalpha, text)) else " " for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(terminated).encode("utf-32-le"), np.uint32)
    lookup = np.bincount(code_points).astype(np.uint32)
    present = np.flatnonzero(lookup)
    lookup[present] = [_normalize_character(chr(code_point)) for code_point in present]
    codes = lookup.take(code_points)
    mask = codes != 0
    mask[1:] |= codes[:-1] != 0
    return codes[mask], np.add.reduceat(
        mask, offsets_of([len(text) for text in terminated])[:-1], dtype=np.int64
    )


def _ngram_buckets(codes: np.ndarray, hash_bits: int) -> Iterator[np.ndarray]:
    """Yield, per order, the hash bucket of the n-gram ending at each position. N-grams never span multiple words."""
    follows_letter = np.roll(codes, 1) != 0
    hashes = np.zeros_like(codes)
    for order in range(1, _MAX_ORDER + 1):
        context = np.roll(hashes ^ (hashes >> 15), 1) * follows_letter
        hashes = (context + codes + np.uint32(order << 21)) * _HASH_MULTIPLIER
        yield (hashes >> (32 - hash_bits)).astype(np.intp)


def fit_shares(
    likelihoods: np.ndarray, n_spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of documents and return the shares (languages x documents) and per-document log-likelihoods.

    ``likelihoods`` has one column per span, with each document's spans stored contiguously.
    """
    starts = offsets_of(n_spans)[:-1]
    shares = np.full((len(likelihoods), len(n_spans)), 1 / len(likelihoods))
    for _ in range(_EM_STEPS if len(likelihoods) > 1 else 0):
        joint = likelihoods * np.repeat(shares, n_spans, axis=1)
        shares = np.add.reduceat(joint / joint.sum(axis=0), starts, axis=1) / n_spans
    return shares, np.add.reduceat(
        np.log((likelihoods * np.repeat(shares, n_spans, axis=1)).sum(axis=0)), starts
    )


def select_shares(
    likelihoods: np.ndarray, n_spans: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit shares by forward selection, penalising each language by ``penalty + ln(spans) / 2``; 0 if unselected."""
    ranking = np.argsort(-fit_shares(likelihoods, n_spans)[0], axis=0, kind="stable")
    selected = np.zeros(ranking.shape)
    best_scores = np.full(len(n_spans), -np.inf)
    starts = offsets_of(n_spans)
    active_docs = np.arange(len(n_spans))
    for n_languages in range(1, len(likelihoods) + 1):
        languages = ranking[:n_languages, active_docs]
        counts = n_spans[active_docs]
        top_likelihoods = likelihoods[
            np.repeat(languages, counts, axis=1),
            run_indexes(starts[active_docs], counts),
        ]
        shares, scores = fit_shares(top_likelihoods, counts)
        scores -= n_languages * (penalty + np.log(counts) / 2)
        improved = scores > best_scores[active_docs]
        active_docs = active_docs[improved]
        if not len(active_docs):
            break
        selected[languages[:, improved], active_docs], best_scores[active_docs] = (
            shares[:, improved],
            scores[improved],
        )
    return selected


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-likelihood ratios of each n-gram bucket, relative to a uniform distribution."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        label_col: str = "lang",
        hash_bits: int = 16,
    ) -> Self:
        """Train on labelled rows containing a letter, counting n-grams in ``2 ** hash_bits`` buckets per language.

        Above 256 languages, the bucket count is reduced to keep the model within 64 MiB. If no rows qualify, the
        model has no languages. Duplicate rows are each counted.
        """
        label = col(label_col).cast("string")
        text = make_valid_utf8(text_col)
        labelled = docs.select(label.alias("label"), text.alias("text")).filter(
            col("label") != UNDETERMINED
        )
        max_labels = 1 << (_MODEL_BITS - _MIN_HASH_BITS)
        labels = sorted(
            row.label
            for row in labelled.select("label").distinct().take(max_labels + 1)
        )
        if len(labels) > max_labels:
            raise ValueError(
                f"{label_col} has over {max_labels} values; are they languages?"
            )
        hash_bits = min(hash_bits, _MODEL_BITS - (len(labels) - 1).bit_length())
        shape = (len(labels), 1 << hash_bits)

        def count_ngrams(batch: pa.RecordBatch) -> np.ndarray:
            counts = np.zeros(shape)
            for language in batch["label"].unique().to_pylist():
                for texts in text_chunks(
                    batch["text"].filter(pc.equal(batch["label"], language)),
                    _CHUNK_BYTES,
                ):
                    for buckets in _ngram_buckets(_encode_letters(texts)[0], hash_bits):
                        counts[labels.index(language)] += np.bincount(
                            buckets, minlength=shape[1]
                        )
            return counts

        counts = sum_over_batches(labelled, count_ngrams, shape)
        trained_indices = np.flatnonzero(counts.any(axis=1))
        ratios = counts[trained_indices] / counts[trained_indices].mean(
            axis=1, keepdims=True
        )
        log_ratios = np.log(_UNSEEN_SHARE + (1 - _UNSEEN_SHARE) * ratios).astype(
            np.float32
        )
        return cls(tuple(labels[i] for i in trained_indices), log_ratios)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        for i, log_ratios in enumerate(self.log_ratios):
            files.write_json(spark, f"{path}/{i}.json", log_ratios.tolist())
        files.write_json(spark, f"{path}/languages.json", self.languages)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        languages = tuple(files.read_json(spark, f"{path}/languages.json"))
        rows = [
            np.float32(files.read_json(spark, f"{path}/{i}.json"))
            for i in range(len(languages))
        ]
        return cls(languages, np.array(rows))

    def identify(self, text: ColumnOrName, penalty: float = 4.0) -> Column:
        """Return a struct of each full text's language ``shares``, its dominant ``lang`` and that share as ``score``.

        Shares sum to less than 1 if part of the text matches no known language. If none of it matches, ``lang`` is the
        most likely language and the score is 0. Ties are broken by language sort order. Null texts and texts without
        letters return ``und`` with score 0, as do all texts if the model has no languages.
        """
        chunk_bytes = _CHUNK_BYTES // (1 + len(self.languages) // 64)

        def identify_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._identify(chunk, penalty)
                    for chunk in text_chunks(texts, chunk_bytes)
                ]
            )

        return map_texts(text, identify_texts, _RESULT_SCHEMA)

    def _identify(self, texts: pa.Array, penalty: float) -> pa.Array:
        codes, lengths = _encode_letters(texts)
        names = pa.array([*self.languages, UNDETERMINED])
        shares = np.zeros((len(texts), len(names)))
        best = np.full(len(texts), len(self.languages))
        if self.languages and len(codes):
            scores, n_spans = self._score_spans(codes, lengths[lengths > 0])
            selected = select_shares(
                np.exp(scores - scores.max(axis=0)), n_spans, penalty
            )[:-1]
            doc_scores = np.add.reduceat(scores[:-1], offsets_of(n_spans)[:-1], axis=1)
            shares[lengths > 0, :-1] = np.minimum(selected.T, 1)
            best[lengths > 0] = np.where(
                selected.any(axis=0), selected, doc_scores
            ).argmax(axis=0)
        doc_indices, lang_indices = np.nonzero(shares)
        offsets = pa.array(offsets_of(np.count_nonzero(shares, axis=1)), pa.int32())
        share_map = pa.MapArray.from_arrays(
            offsets, names.take(lang_indices), shares[doc_indices, lang_indices]
        )
        return pa.StructArray.from_arrays(
            [names.take(best), shares.max(axis=1), share_map],
            ["lang", "score", "shares"],
        )

    def _score_spans(
        self, codes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return span log-likelihoods per language (last row: zeros for the uniform background) and spans per text."""
        n_spans = -(-lengths // _SPAN_LENGTH)
        span_indices = run_indexes(np.zeros_like(n_spans), n_spans)
        starts = (
            np.repeat(offsets_of(lengths)[:-1], n_spans) + _SPAN_LENGTH * span_indices
        )
        scores = np.zeros((len(self.languages) + 1, len(starts)))
        for buckets in _ngram_buckets(codes, self.log_ratios.shape[1].bit_length() - 1):
            for lang_index, log_ratios in enumerate(self.log_ratios):
                scores[lang_index] += np.add.reduceat(log_ratios.take(buckets), starts)
        # All n-gram orders cover the same letters, so average them to avoid overcounting the evidence.
        return scores / _MAX_ORDER, n_spans


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_share: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, where ``languages`` (default: all in the model) total at least ``min_share``.

    Texts that mix those languages are kept. Null, empty, letterless and unknown-script texts are dropped.
    A model with no languages only drops texts without letters. Duplicate rows are all kept or all dropped.
    """
    if not model.languages:
        return docs.filter(col(text_col).rlike(r"\p{L}"))
    allowed = list(model.languages if languages is None else languages)
    shares = map_values(
        map_filter(
            model.identify(text_col)["shares"], lambda lang, _: lang.isin(allowed)
        )
    )
    return docs.filter(
        aggregate(shares, lit(0.0), lambda total, share: total + share) >= min_share
    )
