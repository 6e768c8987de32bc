"""A battery of tests for whether a token was drawn at random from its encoding's alphabet, as built-in expressions.

Each test gives a p-value that is about uniform for random tokens, and small for words, names, paths and counters.
"""

import string
from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    concat,
    create_map,
    exp,
    greatest,
    instr,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_like,
    replace,
    size,
    split,
    sqrt,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from tallyfit.functions.columns import let

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# The symbols of each encoding, the smallest alphabet first.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper_hex": "0123456789ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _BASE62,
    "base64": "+/" + _BASE62,
    "base64url": "-_" + _BASE62,
}
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[aeiou]", "[b-df-hj-np-tv-z]", "[-_+/]")
_MIN_P_VALUE = 1e-300


def infer_encoding(token: Column) -> Column:
    """The name of the smallest alphabet that holds all of a token's characters, or null if none does."""
    return coalesce(
        *(
            when(translate(token, symbols, "") == "", name)
            for name, symbols in ALPHABETS.items()
        )
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """An array of four p-values: uniformity of the symbols, uniformity of their classes, runs, serial correlation."""
    alphabet = create_map(*(lit(part) for item in ALPHABETS.items() for part in item))[
        encoding
    ]

    def run_tests(symbols: Column) -> Column:
        ranks = transform(
            split(token, ""), lambda symbol: instr(symbols, symbol).cast("double")
        )
        uniformity = array(
            _symbol_uniformity_test(token, symbols),
            _class_uniformity_test(token, symbols),
        )
        return concat(
            uniformity,
            let(
                ranks,
                lambda own: array(
                    _runs_test(own, symbols), _serial_correlation_test(own)
                ),
            ),
        )

    return let(alphabet, run_tests)


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """The p-values of the :func:`battery` combined by Fisher's method."""
    evidence = _array_sum(
        transform(
            run_randomness_tests(token, encoding),
            lambda p: -log(greatest(p, lit(_MIN_P_VALUE))),
        )
    )
    return let(
        evidence, lambda x: least(lit(1.0), exp(-x) * (1 + x + x**2 / 2 + x**3 / 6))
    )


def _symbol_uniformity_test(token: Column, symbols: Column) -> Column:
    expected = length(token) / length(symbols)
    counts = transform(
        split(symbols, ""),
        lambda symbol: length(token) - length(replace(token, symbol)),
    )
    statistic = (
        _array_sum(transform(counts, lambda count: (count - expected) ** 2)) / expected
    )
    return _chi_squared_tail(statistic, length(symbols) - 1)


def _class_uniformity_test(token: Column, symbols: Column) -> Column:
    """The same test on digits, capitals, vowels, consonants and signs, which short tokens fill better than symbols."""
    terms, n_classes = [], []
    for pattern in map(lit, _CHARACTER_CLASSES):
        expected = regexp_count(symbols, pattern) / length(symbols) * length(token)
        terms.append(
            coalesce(
                try_divide((regexp_count(token, pattern) - expected) ** 2, expected),
                lit(0.0),
            )
        )
        n_classes.append(regexp_like(symbols, pattern).cast("int"))
    return _chi_squared_tail(reduce(add, terms), reduce(add, n_classes) - 1)


def _runs_test(ranks: Column, symbols: Column) -> Column:
    """A random token changes between the halves of its alphabet at every second step."""
    middle = (length(symbols) + 1) / 2
    n_steps = size(ranks) - 1
    n_changes = _array_sum(
        _map_adjacent_pairs(
            ranks, lambda rank, later: ((rank < middle) != (later < middle)).cast("int")
        )
    )
    return 2 * _normal_tail(F.abs(2 * n_changes - n_steps) / sqrt(n_steps))


def _serial_correlation_test(ranks: Column) -> Column:
    n_symbols = size(ranks)

    def of_centred(centred: Column) -> Column:
        products = _array_sum(
            _map_adjacent_pairs(centred, lambda value, following: value * following)
        )
        correlation = coalesce(
            try_divide(products, _array_sum(transform(centred, lambda x: x * x))),
            lit(1.0),
        )
        return 2 * _normal_tail(F.abs(correlation + 1 / n_symbols) * sqrt(n_symbols))

    return let(
        let(
            _array_sum(ranks) / n_symbols,
            lambda mean: transform(ranks, lambda rank: rank - mean),
        ),
        of_centred,
    )


def _map_adjacent_pairs(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    n_pairs = size(values) - 1
    return zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), combine)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _chi_squared_tail(statistic: Column, degrees: Column) -> Column:
    """By the cube-root approximation of Wilson and Hilferty."""
    return _normal_tail(
        let(
            degrees,
            lambda k: (cbrt(statistic / k) - 1 + 2 / (9 * k)) / sqrt(2 / (9 * k)),
        )
    )


def _normal_tail(score: Column) -> Column:
    """By the approximation of Börjesson and Sundberg, which is within 0.3% however far out."""

    def of_score(z: Column) -> Column:
        outer = (
            0.3989422804
            * exp(-z * z / 2)
            / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z >= 0, outer).otherwise(1 - outer)

    return let(score, of_score)
