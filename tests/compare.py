"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(source: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in filter(Path.is_file, Path(source).glob("*.parquet")):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(table: pa.Table | DataFrame) -> Counter:
    return Counter(to_tuples(table))


def get_shuffle_partitionings(df: DataFrame) -> list[str]:
    """Return the partitioning of each shuffle in the physical plan."""
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return re.findall(r"\bExchange (.*)", plan.getvalue())


def assert_rows(actual: DataFrame, expected: list[tuple]) -> None:
    assert to_multiset(actual) == Counter(expected)


def assert_matches_sql(result: DataFrame | pa.Table, source: str, sql: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the query, with a small tolerance for floats."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(source, sql)
    assert [(field.name, _normalise_type(field.type)) for field in actual.schema] == [
        (field.name, _normalise_type(field.type)) for field in expected.schema
    ]
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows = to_multiset(actual.drop_columns(float_cols))
    expected_rows = to_multiset(expected.drop_columns(float_cols))
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], []), "unexpected rows, and missing ones"
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_cols
    ]
    for name in float_cols:
        for a, b in zip(
            actual.sort_by(sort_keys)[name].to_pylist(),
            expected.sort_by(sort_keys)[name].to_pylist(),
        ):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (
                name,
                a,
                b,
            )


def _normalise_type(data_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).removeprefix("large_")
    )
