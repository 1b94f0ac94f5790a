"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return pa.table(connection.sql(query))


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Return the result of `run_sql` as a list of tuples."""
    return _to_tuples(run_sql(query, data_dir))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns, types and rows match, ignoring row order and rounding error in doubles."""
    actual = _normalize_types(df.toArrow())
    expected = _normalize_types(run_sql(query, data_dir))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    is_double = [field.type == pa.float64() for field in actual.schema]
    for got, wanted in zip(_to_sorted_tuples(actual), _to_sorted_tuples(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted, is_double)
        ), f"{got} != {wanted}"
    assert actual.num_rows == expected.num_rows


def _normalize_types(table: pa.Table) -> pa.Table:
    """Cast timestamp columns to UTC microseconds and list columns to a canonical list type."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us", "UTC")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    sort_key_indices = [
        i for i, field in enumerate(table.schema) if field.type != pa.float64()
    ]
    return sorted(
        _to_tuples(table), key=lambda row: repr([row[i] for i in sort_key_indices])
    )


def _values_match(got: object, wanted: object, is_double: bool) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        tolerance = 1e-9 if is_double else 0.0
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=tolerance, abs_tol=tolerance
        )
    return got == wanted
