"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_reference_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir``, each a Parquet file or directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a result matches a reference query, comparing doubles to nine digits."""
    assert_tables_equal(result.toArrow(), run_reference_sql(data_dir, query))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, got, wanted)
        ), f"{actual.column_names}\n{got}\n{wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def to_python_values(column: pa.ChunkedArray) -> list:
        is_temporal = pa.types.is_temporal(column.type)
        return (
            column.cast(f"int{column.type.bit_width}") if is_temporal else column
        ).to_pylist()

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*map(to_python_values, table.columns)), key=sort_key)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
