"""Random assignment of rows to splits and folds."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyfit.functions.columns import ColumnOrName

_FRACTION_BITS = 53


def deterministic_uniform(key: ColumnOrName, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1) that is reproducible across runs."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 64 - _FRACTION_BITS) / float(
        2**_FRACTION_BITS
    )


def assign_split(random_value: Column, weights: Mapping[str, float]) -> Column:
    """Map a uniform random value to a split name. The weights need not sum to 1."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"split weights must be non-negative and not all zero, got {dict(weights)}"
        )
    *names, last_name = weights
    bounds = accumulate(weights.values())
    cases = [
        when(random_value < bound / total, name) for name, bound in zip(names, bounds)
    ]
    return coalesce(*cases, lit(last_name))


def assign_fold(random_value: Column, n_folds: int) -> Column:
    """Map a uniform random value to a fold index from 0 to ``n_folds - 1``."""
    return floor(random_value * n_folds).cast("int")


def round_robin_group(key: ColumnOrName, n_groups: int) -> Column:
    """Assign integer keys, including negative ones, round-robin to groups 0 to ``n_groups - 1``."""
    return pmod(key, lit(n_groups)).cast("int")
