"""Helpers for comparing results with each other and with the reference SQL."""

from pathlib import Path

import duckdb
import pytest

from rentmart import plain_sql
from rentmart.sources.schemas import SCHEMAS


def collect_records(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(df, key, *columns):
    """Collect one or more ``columns`` into a dictionary indexed by ``key``, which must be unique."""
    records = collect_records(df)
    values = {
        row[key]: (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
        for row in records
    }
    assert len(values) == len(records), f"{key} is not unique"
    return values


def run_reference_sql(name, folder):
    """Run the reference query ``name`` in DuckDB on the source tables in ``folder`` and return its records."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(str(Path(folder) / f"{table}.parquet")).create_view(
                table
            )
        result = connection.sql(plain_sql.build_statement(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_records(actual, expected):
    """Assert that the records are equal, ignoring order and floating-point rounding error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row):
        return [
            (row[name] is not None, row[name])
            for name in sorted(row.keys() - float_columns)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        approx_columns = [
            name for name in float_columns if expected_row.get(name) is not None
        ]
        approx_values = {
            name: pytest.approx(expected_row[name], rel=1e-9, abs=1e-9)
            for name in approx_columns
        }
        assert (
            actual_row == expected_row | approx_values
        ), f"{actual_row} instead of {expected_row}"
