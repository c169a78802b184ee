from collections import defaultdict
from pathlib import Path
from random import Random

import pytest

from acreline.operators.storage import MIB
from acreline.plans import maintenance, maintenance_sql
from acreline.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows, to_multiset, to_tuples
from tests.tables import at


def test_compaction_groups_meet_size_bounds_and_ignore_row_order(
    spark, source_of, spread_out
):
    rng = Random(9)
    sizes = [
        0,
        1,
        32 * MIB - 1,
        32 * MIB - 1,
        32 * MIB,
        *rng.sample(range(32 * MIB), 5),
    ]
    folders = ["hot"] * 20 + ["a", "b/d=1"]
    listing = [
        {
            "object_id": i,
            "path": f"tables/{folder}/{i}.parquet",
            "n_bytes": rng.choice(sizes),
            "is_live": i % 9 > 0,
        }
        for i, folder in enumerate([*rng.choices(folders, k=1500), "lonely"])
    ]
    source = source_of(storage_files=listing)
    plan_df = maintenance.plan_compaction(spark, source)
    assert_matches_sql(
        plan_df.drop("group_no"), source, maintenance_sql.FILES_TO_COMPACT
    )
    group_sizes_by_folder = defaultdict(list)
    for folder, _, size in to_tuples(
        plan_df.groupBy("folder", "group_no").sum("n_bytes")
    ):
        group_sizes_by_folder[folder].append(size)
    for group_sizes in group_sizes_by_folder.values():
        assert (
            max(group_sizes) <= 128 * MIB
            and sum(size < 64 * MIB for size in group_sizes) <= 1
        )
    assert to_multiset(
        maintenance.plan_compaction(spark, source_of(storage_files=listing[::-1] * 2))
    ) == to_multiset(plan_df)


def test_maintenance_lists_files_with_custom_root_and_retention(
    spark, source_of, output
):
    def make_file_record(name: str, **overrides) -> dict:
        return {"path": f"lake/x/task/{name}", "n_bytes": 10} | overrides

    source = source_of(
        storage_files=[
            make_file_record("_log/1"),
            make_file_record("a.parquet", is_live=True),
            make_file_record("back.parquet", is_live=True),
            make_file_record("back.parquet", superseded_at=at(0)),
            make_file_record("old.parquet", superseded_at=at(8.9)),
            make_file_record("at-cutoff.parquet", superseded_at=at(9)),
        ]
    )
    summary_df = maintenance.maintain_tables(
        spark, source, output, root="lake/x/", as_of=at(10), retention_hours=24
    )
    assert_rows(summary_df, [("task", 2, 2, 20, 1, 1, 10)])
    assert_rows(
        spark.read.parquet(f"{output}/maintenance/rewrite").select("object_id"),
        [(2,), (3,)],
    )
    assert_rows(
        spark.read.parquet(f"{output}/maintenance/expire").select("object_id"), [(5,)]
    )
    with pytest.raises(ValueError, match="negative"):
        maintenance.expired_files(spark, source, retention_hours=-1)


def test_compaction_preserves_rows_and_does_not_modify_source(
    spark, unruly_source, tmp_path, output
):
    source = tmp_path / "source"
    facts_df = read_table(spark, unruly_source, "fact_store")
    for _ in range(2):
        facts_df.repartition(6).write.parquet(
            f"{source}/fact_store.parquet", mode="append", partitionBy="dataset"
        )
    original_files = {
        path: path.read_bytes() for path in source.rglob("*.snappy.parquet")
    }

    summary = maintenance.compact_fact_table(
        spark, str(source), output, rows_per_file=200
    ).collect()
    assert to_multiset(read_table(spark, output, "fact_store")) == to_multiset(
        facts_df.union(facts_df)
    )
    assert {
        path: path.read_bytes() for path in source.rglob("*.snappy.parquet")
    } == original_files
    assert sum(row.files_before for row in summary) == len(original_files)
    assert sum(row.files_after for row in summary) == len(
        list(Path(output).rglob("*.snappy.parquet"))
    )
    for row in summary:
        min_files = -(-row.n_rows // 200)
        assert min_files <= row.files_after <= min(2 * min_files, row.files_before)
    with pytest.raises(ValueError, match="location apart"):
        maintenance.compact_fact_table(spark, str(source), str(source))
