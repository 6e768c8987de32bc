"""Combine 64-bit feature hashes into a SimHash fingerprint by bitwise majority vote (Charikar 2002)."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, lower, lpad

from tallyfit.functions.columns import ColumnOrName

HASH_SEED = 42
_HASHES_PER_BATCH = 1 << 14


def compute_simhash(hashes: np.ndarray, weights: np.ndarray | None = None) -> int:
    """Return a signed 64-bit SimHash, setting each bit by strict majority of the hashes. Weights must be integers."""
    one_counts = np.zeros(64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        batch = slice(start, start + _HASHES_PER_BATCH)
        bits = np.unpackbits(hashes[batch].view(np.uint8)).reshape(-1, 64)
        one_counts += (
            bits.sum(axis=0, dtype=np.uint16)
            if weights is None
            else np.einsum("h,hb", weights[batch], bits)
        )
    zero_counts = (len(hashes) if weights is None else weights.sum()) - one_counts
    return int(np.packbits(one_counts > zero_counts).view(np.int64)[0])


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), 16, "0")
