"""Helpers for building small tables and comparing results."""

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyfit.plans.vector_files_sql import dense_lines_sql

_LINE_SCHEMA = {"line_id": pa.int64(), "line": pa.string()}
_PASSENGER_SCHEMA = {
    "passenger_id": pa.int64(),
    "survived": pa.int32(),
    "pclass": pa.int32(),
    "full_name": pa.string(),
    "sex": pa.string(),
    "age": pa.float32(),
    "sibsp": pa.int32(),
    "parch": pa.int32(),
    "ticket": pa.string(),
    "fare": pa.float32(),
    "cabin": pa.string(),
    "embarked": pa.string(),
}
TABLE_SCHEMAS = {
    "access_log": _LINE_SCHEMA | {"site": pa.string(), "log_day": pa.date32()},
    "text_lines": _LINE_SCHEMA | {"file_name": pa.string()},
    "short_texts": {
        "text_id": pa.int64(),
        "body": pa.string(),
        "class_label": pa.float64(),
    },
    "passengers_train": _PASSENGER_SCHEMA,
    "passengers_test": {
        name: dtype for name, dtype in _PASSENGER_SCHEMA.items() if name != "survived"
    },
    "passenger_csv": _LINE_SCHEMA
    | {"dataset": pa.string(), "file_name": pa.string(), "line_no": pa.int64()},
    "svm_counts": _LINE_SCHEMA,
    "svm_forest": _LINE_SCHEMA | {"dataset": pa.string()},
    "token_matrix": _LINE_SCHEMA,
    "mixture_points": _LINE_SCHEMA,
    "keyed_pairs": {
        "pair_key": pa.int64(),
        "sort_key": pa.string(),
        "pair_value": pa.int32(),
    },
    "observations": {
        "obs_id": pa.int64(),
        "x1": pa.float64(),
        "x2": pa.float64(),
        "y": pa.float64(),
    },
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
}


def sample_dir(scale: str = "sf0.01") -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_tables(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write all tables as Parquet and return the directory. Unspecified tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_line_rows(lines: Sequence[str], *constants, start: int = 1) -> list[tuple]:
    """Build ``(line_id, line, *constants)`` rows with sequential ids beginning at ``start``."""
    return [(line_id, line, *constants) for line_id, line in enumerate(lines, start)]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding errors."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_doubles_last = sorted(
        actual.schema, key=lambda field: field.type == pa.float64()
    )
    sort_keys = [(field.name, "ascending") for field in fields_doubles_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_doubles_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame matches the result of the reference SQL query."""
    assert_same_rows(df.toArrow(), run_sql(data_dir, sql))


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files in ``output_dir``."""
    return [
        line
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def pairwise_auc(scores: Sequence[float], labels: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels)
    return float(
        np.mean((np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2)
    )


def load_dense_matrix(
    data_dir: str, table: str, width: int
) -> tuple[list[int], np.ndarray]:
    """Return the ids and vectors of a table's valid dense lines, in ascending id order."""
    valid_rows = run_sql(
        data_dir,
        f"SELECT * FROM {dense_lines_sql(table, width)} WHERE verdict = 'valid' ORDER BY line_id",
    )
    return valid_rows["line_id"].to_pylist(), np.array(
        valid_rows["vector"].to_pylist()
    ).reshape(-1, width)


def sq_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point (row) to each centre (column)."""
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def total_sum_of_squares(points: np.ndarray) -> float:
    """Return the sum of squared distances to the overall mean."""
    return ((points - points.mean(axis=0)) ** 2).sum()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark session config within a ``with`` block and restore it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
