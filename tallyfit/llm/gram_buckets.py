"""Locality-sensitive hashing for edit similarity, using only built-in functions.

A string's distinct character n-grams are arranged pseudo-randomly on a hash ring. Each key combines a few adjacent
n-grams on the ring with their relative order in the string (based on Order Min Hash, Marçais et al. 2019). The
probability that two strings share a given key is roughly their Jaccard similarity raised to the number of n-grams per
key, so near-duplicates collide on some of their many keys and unrelated strings rarely on any.

In a large corpus, keys made of common n-grams still produce many false positives. Each key therefore carries the
positions where its n-grams first occur: k edits shift an n-gram by at most k, while a random match can be anywhere.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, combinations, pairwise
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    encode,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyfit.functions.columns import let
from tallyfit.llm.documents import evaluate_columns_once

_DRAWS = 1 << 20
_POSITION_BITS = 8
# Adjacent length ranges both generate keys for lines near their boundary, so enforce a minimum range width.
_MIN_RANGE_RATIO = 1.5


@dataclass(frozen=True)
class _Band:
    """Key parameters for pairs whose shorter string has more than ``above`` and at most ``up_to`` characters."""

    above: int
    up_to: float
    gram_length: int
    grams_per_key: int
    n_keys: int


# One edit changes most of the long n-grams of a short string, and long strings share many short n-grams by chance.
_BANDS = (
    _Band(0, 24, 3, 3, 128),
    _Band(24, 64, 3, 4, 128),
    _Band(64, math.inf, 6, 3, 64),
)
_MAX_POSITIONS = max(band.grams_per_key for band in _BANDS)
_POSITION_SHIFTS = range(64 - _POSITION_BITS * _MAX_POSITIONS, 64, _POSITION_BITS)
_MAX_PADDING = max(band.gram_length for band in _BANDS) - 1


def gram_buckets(
    lines: DataFrame,
    length_counts: Mapping[int, int],
    min_similarity: float,
    max_rows: int,
) -> Iterator[tuple[DataFrame, int]]:
    """Generate ``(node, length, places, bucket)`` for each key of each ``(node, length, line)`` that could match.

    Rows are yielded in batches with disjoint buckets, each with its estimated row count. A batch covers the pairs
    whose shorter line falls in one length range, which is as wide as ``max_rows`` allows.
    """
    lengths = sorted(length_counts)
    cumulative_counts = [0, *accumulate(length_counts[length] for length in lengths)]

    def max_match_length(length: float) -> float:
        return (length + 1e-9) / min_similarity if min_similarity > 0 else math.inf

    def estimate_rows(band: _Band) -> int:
        start, end = (
            bisect_right(lengths, length)
            for length in (band.above, max_match_length(band.up_to))
        )
        return band.n_keys * (cumulative_counts[end] - cumulative_counts[start])

    def split_band(band: _Band) -> Iterator[_Band]:
        band_lengths = [
            length for length in lengths if band.above < length <= band.up_to
        ]
        for length, next_length in pairwise(band_lengths):
            is_wide_enough = length >= _MIN_RANGE_RATIO * max(
                band.above, band_lengths[0]
            )
            if (
                is_wide_enough
                and estimate_rows(replace(band, up_to=next_length)) > max_rows
            ):
                yield replace(band, up_to=length)
                band = replace(band, above=length)
        yield band

    for band in _BANDS:
        for sub_band in filter(estimate_rows, split_band(band)):
            in_range = (col("length") > sub_band.above) & (
                col("length") <= max_match_length(sub_band.up_to)
            )
            yield _generate_bucket_keys(
                lines.filter(in_range), sub_band
            ), estimate_rows(sub_band)


def sketch(positions_col: str = "places") -> Column:
    """Return a bucket entry as a struct of ``node``, ``length`` and positions for :func:`alignment_lower_bound`.

    Unpacking the positions once per entry keeps the per-pair generated code small enough for the JVM to compile.
    """
    length = coalesce("length", lit(0))
    packed = coalesce(positions_col, lit(0))
    bins = (
        shiftright(packed, shift).bitwiseAND(2**_POSITION_BITS - 1)
        for shift in _POSITION_SHIFTS
    )
    unpacked = (
        (bin_index * _position_bin_width(length)).alias(f"place_{i}")
        for i, bin_index in enumerate(bins)
    )
    return struct("node", length.alias("length"), *unpacked)


def alignment_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on the insertions and deletions needed to align two lines' key n-grams and ends.

    Each argument is the :func:`sketch` of an entry in the same bucket. If ``places`` is 0, only the lengths matter.
    """
    fields = [*(f"place_{i}" for i in range(_MAX_POSITIONS)), "length"]
    shifts = [lit(0), *(left[field] - right[field] for field in fields)]
    total_shift = reduce(add, (F.abs(curr - prev) for prev, curr in pairwise(shifts)))
    return total_shift - 2 * _MAX_POSITIONS * (
        _position_bin_width(greatest(left["length"], right["length"])) - 1
    )


def _position_bin_width(length: Column) -> Column:
    """Return the bin width, in characters, used to quantise the positions in a line's ``places``."""
    return shiftright(length + _MAX_PADDING, _POSITION_BITS) + 1


def _gram_hashes(line: Column, gram_length: int) -> Column:
    """Hash each n-gram of a space-padded line. UTF-32 is fixed-width, so each n-gram is sliced in constant time."""
    padding = lit(" " * (gram_length - 1))
    gram_bytes = 4 * gram_length

    def hash_grams(encoded: Column) -> Column:
        starts = sequence(lit(1), F.length(encoded) - gram_bytes + 1, lit(4))
        return transform(
            starts, lambda start: xxhash64(substring(encoded, start, gram_bytes))
        )

    return let(encode(concat(padding, line, padding), "UTF-32"), hash_grams)


def _generate_bucket_keys(lines: DataFrame, band: _Band) -> DataFrame:
    """Generate about ``n_keys`` rows per line. Lines with fewer n-grams than that use multiple hash rings."""
    shingled = lines.select(
        "node",
        "length",
        evaluate_columns_once(grams=_gram_hashes(col("line"), band.gram_length)),
    )
    # Estimating from a prefix of the line gives an upper bound on the ring count. Extra rings produce no keys.
    max_rings = ceil(
        band.n_keys / size(array_distinct(F.slice("grams", 1, band.n_keys * 5 // 4)))
    )
    seeded = shingled.withColumn("seed", explode(sequence(lit(0), max_rings - 1)))
    rehashed = when(
        col("seed") > 0, transform("grams", lambda gram: xxhash64("seed", gram))
    )
    hashed = seeded.select(
        "node",
        "length",
        "seed",
        evaluate_columns_once(grams=rehashed.otherwise(col("grams"))),
    )
    rings = hashed.select(
        "*", evaluate_columns_once(ring=sort_array(array_distinct("grams")))
    )

    starts = rings.select("*", posexplode("ring").alias("start", "gram"))
    sample_rate = band.n_keys / size("ring") - col("seed")
    sampled = starts.filter(col("gram").bitwiseAND(_DRAWS - 1) < sample_rate * _DRAWS)
    window = [
        col("ring")[(col("start") + step) % size("ring")]
        for step in range(band.grams_per_key)
    ]
    first_positions = {
        f"place_{step}": array_position("grams", gram) - 1
        for step, gram in enumerate(window)
    }
    with_positions = sampled.select(
        "node",
        "length",
        evaluate_columns_once(window=xxhash64(*window), **first_positions),
    )
    positions = list(map(col, first_positions))
    key = xxhash64(
        lit(band.above),
        "window",
        *(left < right for left, right in combinations(positions, 2)),
    )
    keyed = with_positions.select(
        "node",
        "length",
        evaluate_columns_once(bucket=key, rising=sort_array(array(*positions))),
    )

    bins = (
        call_function("div", col("rising")[i], _position_bin_width(col("length")))
        for i in range(len(positions))
    )
    shifts = _POSITION_SHIFTS[-len(positions) :]
    return keyed.select(
        "node",
        "length",
        reduce(add, map(shiftleft, bins, shifts)).alias("places"),
        "bucket",
    )
