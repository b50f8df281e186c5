"""Helpers for collecting and comparing Spark and DuckDB results."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from clipledger.queries.sql import load_statements
from clipledger.sources.dataset import TABLES

STATEMENTS = load_statements()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, with nulls first."""
    return _sort_rows(
        tuple(row.values()) for row in collect_dicts(df.select(*columns or df.columns))
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(df, column)]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> list[dict]:
    return run_sql(STATEMENTS[name], data_dir).to_pylist()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, within floating-point tolerance."""
    actual, expected = df.toArrow(), run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in float_columns:
        assert actual[name].is_null() == expected[name].is_null(), name
        assert actual[name].drop_null().to_pylist() == pytest.approx(
            expected[name].drop_null().to_pylist(), rel=1e-12
        )
