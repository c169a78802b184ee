import csv
import json
from contextlib import nullcontext
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from acreline.sources import database
from tests.compare import assert_rows, to_multiset
from tests.tables import make_dataframe

EDGE_CASE_STRINGS = [
    ' a,"b" \\ ',
    "one\r\ntwo\nthree\rfour\r",
    "#🌳",
    '""',
    "\\",
    "\\N",
    "null",
    "x" * 70_000,
    "\t",
    "a\x00\rb",
]
CATALOG = [
    {"dataset": "ponds"},
    {"dataset": "lakes"},
    {"dataset": "barns", "collection": "farms"},
]


def get_file_mtimes(folder: str) -> dict:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


@pytest.fixture
def edition(source_of):
    """Return a factory for sources in which every dataset has one entity with the given name."""
    return lambda name: source_of(
        dataset_catalog=CATALOG, fact_store=[row | {"value": name} for row in CATALOG]
    )


@pytest.mark.parametrize("faulty_loads", range(1, database.STAGING_ATTEMPTS + 2))
def test_duplicates_from_task_retries_are_never_published(spark, output, faulty_loads):
    serving_db = database.open_database(spark, None, output)
    old_df = spark.range(-2, 0)
    new_df = spark.range(0, 40, numPartitions=20)
    serving_db.replace_table(old_df, "numbers")
    original_append = serving_db._append
    batch_sizes = []

    def append_first_partition_twice(df, table):
        original_append(df, table)
        batch_sizes.append(df.count())
        if len(batch_sizes) <= faulty_loads:
            original_append(df.filter("id < 2"), table)

    retries_exhausted = faulty_loads > database.STAGING_ATTEMPTS
    with patch.object(serving_db, "_append", append_first_partition_twice):
        with (
            pytest.raises(RuntimeError, match="could not stage")
            if retries_exhausted
            else nullcontext()
        ):
            serving_db.replace_table(new_df, "numbers")
    assert to_multiset(serving_db.read("numbers")) == to_multiset(
        old_df if retries_exhausted else new_df
    )
    assert set(batch_sizes[2:]) <= {2}


def test_database_read_uses_configured_partition_count_and_includes_extreme_values(
    spark, output
):
    session = spark.newSession()
    entity_ids = [-(2**63), -1, 0, 5, 2**62, 2**63 - 1]
    session.conf.set(database.READERS_SETTING, "3")
    serving_db = database.open_database(session, None, output)
    serving_db.replace_table(
        make_dataframe(session, "entity bigint", [(n,) for n in entity_ids]),
        "numbers",
        indexes=[["entity"]],
    )
    df = serving_db.read("numbers", split_by="entity")
    assert_rows(
        df.selectExpr("entity", "spark_partition_id()"),
        list(zip(entity_ids, [0, 1, 1, 1, 2, 2])),
    )
