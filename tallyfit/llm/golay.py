"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh 2000).

The code has 4,096 codewords of 23 bits, each indexed by its upper 12 bits. Every 23-bit segment is within Hamming
distance 3 of exactly one codeword, and within distance 4 of either one or six. Two segments that differ in at most
2 bits share one of these: the codeword nearest to a segment halfway between them.
"""

import json
from itertools import combinations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, shiftright, transform

from tallyfit.functions.columns import array_literal

WORD_BITS = 23
CHECK_BITS = 11
TOLERATED_ERRORS = 2
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR = 0b110001110101


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial. Codewords have syndrome 0."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (_GENERATOR << (bit - CHECK_BITS))
    return words


def _build_syndrome_table() -> list[list[int]]:
    """Map each syndrome to the upper bits of its error patterns of Hamming weight at most 4, lowest weight first."""
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    corrections = [[] for _ in range(1 << CHECK_BITS)]
    for error, syndrome in zip(errors, syndromes(np.array(errors)), strict=True):
        corrections[syndrome].append(error >> CHECK_BITS)
    return corrections


def nearby_codewords(segment: Column) -> Column:
    """Return the indexes of the codewords within Hamming distance 4 of a segment of up to 23 bits, nearest first."""
    data_bits = shiftright(segment, CHECK_BITS).cast("int")
    data_syndromes = array_literal(
        syndromes(np.arange(1 << (WORD_BITS - CHECK_BITS)) << CHECK_BITS), "int"
    )
    syndrome = data_syndromes[data_bits].bitwiseXOR(
        segment.bitwiseAND((1 << CHECK_BITS) - 1).cast("int")
    )
    corrections = from_json(
        lit(json.dumps(_build_syndrome_table())), "array<array<int>>"
    )
    return transform(
        corrections[syndrome], lambda correction: data_bits.bitwiseXOR(correction)
    )
