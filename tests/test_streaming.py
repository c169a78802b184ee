"""Test streaming jobs with late, duplicate and out-of-order data, restarting each query between input batches."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from acreline.operators.entities import current_values
from acreline.sources.tables import read_table
from acreline.streaming import ingest, jobs, sinks
from tests.compare import assert_rows, to_multiset
from tests.stops import crash_before_commit
from tests.tables import at, append_table_file, write_files


def remove_last_commit(checkpoint_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    last_batch_id = max(
        int(path.name)
        for path in (checkpoint_dir / "commits").iterdir()
        if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def test_resource_is_emitted_once_regardless_of_file_age(
    spark, empty_source, tmp_path, output
):
    folder = write_files(tmp_path / "landing", {"water/ponds/east/a.csv": "first"})
    jobs.stream_new_resources(spark, empty_source, output, landing_folder=folder)
    second_batch = {
        "water/ponds/west/again.csv": "first",
        "water/_lakes/.e/a.csv": "first",
        "water/ponds/east/old.csv": "x",
    }
    write_files(tmp_path / "landing", second_batch)
    os.utime(f"{folder}/water/ponds/east/old.csv", (86400, 86400))
    emitted_df = jobs.stream_new_resources(
        spark, empty_source, output, landing_folder=folder
    ).select("path")
    assert_rows(
        emitted_df,
        [
            ("water/ponds/east/a.csv",),
            ("water/_lakes/.e/a.csv",),
            ("water/ponds/east/old.csv",),
        ],
    )


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, tmp_path, output
):
    append_table_file(tmp_path, "fetch_log", [{}])
    jobs.stream_daily_fetch_health(spark, str(tmp_path), output)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "output/fetch_health/checkpoint/offsets/0").read_text()
    )
    assert [spark.conf.get(name, None) for name in sinks.STATE_SETTINGS] == [None, None]


def test_crash_between_fact_and_issue_commits_creates_no_duplicates(
    spark, tmp_path, output
):
    record = {"name": "Mill", "units": "many", "notes": " "}
    append_table_file(
        tmp_path, "transform_runs", [{"resource": "finished", "status": "done"}]
    )
    append_table_file(
        tmp_path, "source_records", [record, record, record | {"resource": "finished"}]
    )
    with crash_before_commit("issue"), pytest.raises(StreamingQueryException):
        jobs.stream_transform_records(spark, str(tmp_path), output)
    assert_rows(
        jobs.stream_transform_records(spark, str(tmp_path), output),
        [("ponds", "r1", 1, 1, 1, 1)],
    )
    remove_last_commit(tmp_path / "output/transformed/checkpoint")
    append_table_file(
        tmp_path,
        "source_records",
        [record, {"entry_number": 2}, {"entry_number": 3, "name": "Weir"}],
    )
    assert_rows(
        jobs.stream_transform_records(spark, str(tmp_path), output),
        [("ponds", "r1", 3, 2, 1, 1)],
    )


def test_upsert_keeps_highest_ranked_fact_across_deltas_and_snapshots(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(ingest, "LARGE_TABLE_FOLD", 2)
    for value, year, expected in [
        ("a", 2020, "a"),
        ("b", 2022, "b"),
        ("c", None, "b"),
        ("d", 2021, "b"),
        ("e", 2023, "e"),
    ]:
        append_table_file(
            tmp_path,
            "fact_store",
            [{"value": value, "entry_date": year and date(year, 1, 1)}] * 2,
        )
        assert_rows(
            jobs.stream_entity_upserts(spark, str(tmp_path), output).select("value"),
            [(expected,)],
        )


def test_late_rows_update_daily_aggregates_and_replays_are_idempotent(
    spark, tmp_path, output
):
    first_fetch = {"fetch_id": 1, "status": 200, "n_bytes": 5, "logged_at": at(1)}
    append_table_file(
        tmp_path,
        "fetch_log",
        [
            first_fetch,
            {"fetch_id": 2, "fetched_at": at(30), "logged_at": at(30), "n_bytes": 9},
        ],
    )
    with crash_before_commit("snapshot"), pytest.raises(StreamingQueryException):
        jobs.stream_daily_fetch_health(spark, str(tmp_path), output)
    jobs.stream_daily_fetch_health(spark, str(tmp_path), output)
    remove_last_commit(tmp_path / "output/fetch_health/checkpoint")
    append_table_file(
        tmp_path,
        "fetch_log",
        [
            first_fetch,
            {"fetch_id": 3, "status": 200, "n_bytes": 7, "logged_at": at(40)},
        ],
    )
    assert_rows(
        jobs.stream_daily_fetch_health(spark, str(tmp_path), output),
        [
            ("water", date(2025, 1, 1), 2, 0, 12, 1),
            ("water", date(2025, 1, 31), 1, 1, 0, 0),
        ],
    )


def test_late_success_clears_only_earlier_failures(spark, tmp_path, output):
    def ingest_fetches(status: int, *days: int):
        append_table_file(
            tmp_path,
            "fetch_log",
            [
                {"fetch_id": day, "fetched_at": at(day), "status": status}
                for day in days
            ],
        )
        return jobs.stream_endpoint_state(spark, str(tmp_path), output)

    assert_rows(ingest_fetches(404, 1, 2, 4, 5), [(1, at(5), None, None, 4, True)])
    assert_rows(ingest_fetches(200, 0, 3), [(1, at(5), at(3), "r1", 2, False)])
    assert_rows(ingest_fetches(404, 2, 5, 6), [(1, at(6), at(3), "r1", 3, True)])


def test_transform_lag_handles_run_arriving_before_its_fetch(spark, tmp_path, output):
    append_table_file(
        tmp_path, "transform_runs", [{"status": "done", "started_at": at(2)}]
    )
    append_table_file(tmp_path, "fetch_log", [{"status": 200, "resource": "waiting"}])
    pending_row = ("ponds", "waiting", at(0), None, None, True)
    assert_rows(jobs.stream_transform_lag(spark, str(tmp_path), output), [pending_row])
    append_table_file(
        tmp_path, "fetch_log", [{"fetch_id": 2, "status": 200, "fetched_at": at(1)}]
    )
    assert_rows(
        jobs.stream_transform_lag(spark, str(tmp_path), output),
        [pending_row, ("ponds", "r1", at(1), at(2), 86400, False)],
    )


def test_streams_single_file_and_partitioned_tables(
    spark, unruly_source, tmp_path, output
):
    facts_df = read_table(spark, unruly_source, "fact_store")
    facts_df.write.parquet(str(tmp_path / "fact_store.parquet"), partitionBy="dataset")
    for i, source in enumerate([unruly_source, str(tmp_path)]):
        assert to_multiset(
            jobs.stream_entity_upserts(spark, source, f"{output}/{i}")
        ) == to_multiset(current_values(facts_df))
