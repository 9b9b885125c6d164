"""Test helpers for comparing results and running SQL definitions on DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from civiclake import definitions


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def run_definition(name: str, data_dir: str) -> pa.Table:
    return run_sql(definitions.build_sql_statement(name), data_dir)


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def records(table: DataFrame | pa.Table) -> list[dict]:
    return _as_arrow(table).to_pylist()


def index_by_key(table: DataFrame | pa.Table, *key_columns: str) -> dict:
    """Index rows by key, asserting uniqueness. Single-column keys are scalars; composite keys are tuples."""
    rows = records(table)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[k] for k in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def _sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value + 0.0:.5e}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    schemas = [
        [(field.name, str(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], [
        pair for pair in zip(*schemas) if pair[0] != pair[1]
    ]
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        *(sorted(records(t), key=_sort_key) for t in (actual, expected))
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"found and expected {mismatches} in {expected_row}"


def read_rows(data_dir: str, table: str) -> list[dict]:
    return run_sql(f"SELECT * FROM {table}", data_dir).to_pylist()


def file_states(folder: Path) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of every file under ``folder``, for detecting changes."""
    files = (path for path in folder.rglob("*") if path.is_file())
    states = {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in files}
    assert states, f"{folder} holds no files"
    return states


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_args, **_options):
    raise SimulatedJobFailure("stopped halfway")
