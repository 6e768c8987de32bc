"""Small building blocks for other column expressions."""

import json
from collections.abc import Callable, Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    create_map,
    explode,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

type ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a select so that downstream filters reuse its result without recomputing it."""
    return explode(array(expression))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for each array element."""
    return transform(array(value), body)[0]


def array_literal(values: ArrayLike, element_type: str = "double") -> Column:
    """Build a constant vector or matrix from a single literal instead of one expression per element."""
    values = np.asarray(values)
    array_type = "array<" * values.ndim + element_type + ">" * values.ndim
    return from_json(lit(json.dumps(values.tolist())), array_type)


def map_lookup(mapping: Mapping, key: ColumnOrName) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    if not mapping:
        return lit(None)
    map_literal = create_map(*(lit(part) for item in mapping.items() for part in item))
    return try_element_at(map_literal, as_column(key))


def count_items(items: ColumnOrName) -> Column:
    """Count each distinct item in a row's array, returning ``(item, n)`` structs in ascending item order."""

    def run_length_encode(sorted_items: Column) -> Column:
        run_ends = array_compact(
            transform(
                sorted_items,
                lambda item, i: when(~item.eqNullSafe(get(sorted_items, i + 1)), i),
            )
        )
        return let(
            run_ends,
            lambda ends: transform(
                ends,
                lambda end, i: struct(
                    sorted_items[end].alias("item"),
                    (end - coalesce(get(ends, i - 1), lit(-1)))
                    .cast("bigint")
                    .alias("n"),
                ),
            ),
        )

    return let(sort_array(items), run_length_encode)
