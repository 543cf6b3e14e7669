"""Helpers for comparing Spark results with reference SQL results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a directory."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by the non-float columns."""
    return list(zip(*(column.to_pylist() for column in _sort_table(table).columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    if _sort_table(actual).columns == _sort_table(expected).columns:
        return
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all non-float columns, since floats may differ by rounding error."""
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in table.schema
            if not pa.types.is_floating(field.type)
        ]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
