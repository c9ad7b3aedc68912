"""Helpers for running a job's SQL in DuckDB and comparing tables regardless of row order."""

from __future__ import annotations

import math
import tomllib
from pathlib import Path

import duckdb
import pyarrow as pa

import tallywatch

SQL_STATEMENTS = {
    file.stem: file.read_text()
    for file in sorted(Path(tallywatch.__file__).parent.glob("*/sql/*.sql"))
}
RESULT_COLUMNS = {
    job: [tuple(column.split()) for column in columns.split(",")]
    for job, columns in tomllib.loads(
        Path(__file__).with_name("result_columns.toml").read_text()
    ).items()
}


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a statement with each Parquet file or directory in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_mask = [pa.types.is_floating(dtype) for dtype in actual.schema.types]

    def sort_rows(table: pa.Table) -> list[tuple]:
        rows = zip(*(column.to_pylist() for column in table.columns))
        return sorted(
            rows,
            key=lambda row: repr(
                [v for v, is_float in zip(row, float_mask) if not is_float]
            ),
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}: {actual_row} != {expected_row}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-8)
    return found == wanted
