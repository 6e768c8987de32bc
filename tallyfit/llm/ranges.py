"""Deterministic range partitioning. Boundaries depend only on the data, whereas ``repartitionByRange`` samples it."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    from_json,
    get,
    greatest,
    lit,
    struct,
    when,
)

from tallyfit.operators.ordering import with_running_totals

MAX_RANGES = 200_000


def compute_range_boundaries(
    df: DataFrame, keys: Sequence[str], weight: str, target_weight: int
) -> list[tuple]:
    """Return the ascending start keys of ranges of about ``target_weight`` each, beginning with the minimum key.

    Weights must be positive. Ranges grow beyond ``target_weight`` if their number would exceed ``MAX_RANGES``.
    """
    totals_df = with_running_totals(df.select(*keys, weight), keys, [weight])
    weight_per_range = greatest(
        lit(target_weight), ceil(col(f"total_{weight}") / MAX_RANGES)
    )
    is_range_start = (col(f"running_{weight}") - 1) % weight_per_range < col(weight)
    return [
        tuple(key)
        for _, *key in sorted(
            totals_df.filter(is_range_start).select("pos", *keys).collect()
        )
    ]


def range_index(boundaries: Sequence[Sequence[int | None]], *keys: Column) -> Column:
    """Binary search ascending ``boundaries`` for the index of the last one <= the integer ``keys``, or 0 if none is."""
    field_names = [f"key_{i}" for i in range(len(keys))]
    bounds_json = json.dumps(
        [dict(zip(field_names, boundary, strict=True)) for boundary in boundaries]
    )
    bounds = from_json(
        lit(bounds_json),
        f"array<struct<{', '.join(f'{name} bigint' for name in field_names)}>>",
    )
    row_key = struct(
        *(
            key.cast("bigint").alias(name)
            for key, name in zip(keys, field_names, strict=True)
        )
    )
    strides = [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]
    return aggregate(
        lit(strides),
        lit(0),
        lambda index, stride: when(
            get(bounds, index + stride) <= row_key, index + stride
        ).otherwise(index),
    )
