"""Helpers for comparing query results regardless of row order."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rimewatch.queries.registry import build_sql_statement
from rimewatch.sources.catalog import SCHEMAS
from tests.support import brute_force

Record = Mapping[str, object]


def to_records(rows: DataFrame | pa.Table | Iterable[Record]) -> list[Record]:
    """Convert rows to dictionaries with timezone-aware timestamps."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    tuples = (tuple(record.values()) for record in to_records(df.select(*columns)))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def by_key(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns as a key-value mapping, asserting that the keys are unique."""
    pairs = values(df, key_column, value_column)
    assert len(dict(pairs)) == len(pairs), f"{key_column} repeats"
    return dict(pairs)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats approximately."""
    actual, expected = (
        sorted(to_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            k: (actual_row[k], expected_row[k])
            for k in actual_row
            if not _values_match(actual_row[k], expected_row[k])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {actual_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: pa.Table, query_name: str, data_dir: str) -> None:
    """Assert that a query's result matches its SQL statement run in DuckDB on the same tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        expected = pa.table(connection.sql(build_sql_statement(query_name)))
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)


def assert_matches_brute_force(result, query_name: str, data_dir: str) -> None:
    """Assert that the brute-force reference result is non-empty and matches the query's result."""
    expected = brute_force.QUERIES[query_name](data_dir)
    assert expected
    assert_same_rows(
        *map(brute_force.with_canonical_json, (to_records(result), expected))
    )


def _sort_key(record: Record) -> tuple[list[str], list[float]]:
    ordered_values = [record[name] for name in sorted(record)]
    non_float_values = [
        str(value) for value in ordered_values if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in ordered_values if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
