"""Helpers for building small test input tables. Rows only need to specify the columns relevant to the test."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from acreline.model import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(day_offset: float) -> datetime:
    """Return the UTC timestamp `day_offset` days after 2025-01-01."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


_DEFAULT_VALUES = {
    "dataset": "ponds",
    "collection": "water",
    "environment": "production",
    "typology": "geography",
    "organisation": "east",
    "resource": "r1",
    "entity": 1,
    "entry_number": 1,
    "endpoint": 1,
    "field": "name",
    "issue_type": "invalid",
    **dict.fromkeys(
        [
            "collected_at",
            "landed_at",
            "fetched_at",
            "logged_at",
            "started_at",
            "modified_at",
        ],
        at(0),
    ),
}
_AUTO_INCREMENT_COLUMNS = ["row_no", "fetch_id", "run_id", "object_id"]


def arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, ddl.split(", "))
        ]
    )


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    rows_with_defaults = [
        _DEFAULT_VALUES | dict.fromkeys(_AUTO_INCREMENT_COLUMNS, row_no) | row
        for row_no, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, arrow_schema(SCHEMAS[table_name]))


def write_source(source_dir: Path, **tables: list[dict]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.pop(name, [])), source_dir / f"{name}.parquet"
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(source_dir)


def append_table_file(source_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows as a new Parquet file in the table's directory."""
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_files(base_dir: Path, contents: dict[str, str]) -> str:
    for path, content in contents.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(content.encode())
    return str(base_dir)


def make_dataframe(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
