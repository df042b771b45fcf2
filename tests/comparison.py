"""Helpers for comparing Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tallyhouse.definitions import definition
from tallyhouse.schema import STAGED_FEEDS

TABLE_NAMES = ("feed_files", "feed_records", *(feed.staged_as for feed in STAGED_FEEDS))


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving row order and avoiding time zone conversion."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples sorted by the non-floating-point columns, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(
        collect_tuples(table),
        key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices],
    )


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows (duplicates included, in any order), with a tolerance for floats."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected), strict=True
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_reference_sql(
    actual: DataFrame | pa.Table, data_dir: str | Path, query_name: str
) -> None:
    """Assert that ``actual`` matches the result of the named reference SQL query."""
    assert_same_rows(actual, run_sql(data_dir, definition(query_name)))
