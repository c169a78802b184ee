from datetime import timedelta
from pathlib import Path

import pytest

from acreline.plans.maintenance import weekly_maintenance_run
from tests.compare import assert_rows, to_multiset
from tests.tables import at, make_dataframe


def read_file_contents(folder: str) -> dict:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_compaction_preserves_schema_partitions_and_rows_of_unknown_tables(
    spark, tmp_path, output
):
    root = str(tmp_path / "tables")
    schema = "resource string, content binary, dataset string"
    df = make_dataframe(
        spark,
        schema,
        [("a", b"\xff\x00", "007"), ("a", None, "a/b"), (None, b"", None)],
    ).coalesce(1)
    for batch in range(3):
        df.write.parquet(f"{root}/landing/kept", mode="append", partitionBy="dataset")
        spark.range(0, 2, 1, 1).toDF(f"column.{batch % 2}").write.parquet(
            f"{root}/plain.parquet", mode="append"
        )
    spark.range(0).write.parquet(f"{root}/empty")
    spark.range(1).write.parquet(f"{root}/_temporary/half")
    original_files = read_file_contents(root)

    for _ in range(2):
        summary_df = weekly_maintenance_run(
            spark, root, output, as_of=at(0), retention_hours=12
        )
    assert_rows(
        summary_df,
        [("landing/kept", 9, 1, 6, 9, 3), ("plain.parquet", 6, None, None, 3, 1)],
    )
    assert read_file_contents(root) == original_files
    for table, table_schema in [
        ("landing/kept", schema),
        ("plain.parquet", "`column.0` bigint, `column.1` bigint"),
    ]:
        original_df, compacted_df = (
            spark.read.schema(table_schema).parquet(f"{folder}/{table}")
            for folder in (root, output)
        )
        assert to_multiset(compacted_df) == to_multiset(original_df)
    assert Path(output, "landing/kept/dataset=007").is_dir()
    replaced_df = spark.read.parquet(f"{output}/maintenance/replaced_file")
    assert_rows(
        replaced_df.select("retained_until"), [(at(0) + timedelta(hours=12),)] * 13
    )


def test_large_folder_is_compacted_into_multiple_files(
    spark, tmp_path, output, spread_out
):
    spark.range(0, 4000, 1, 40).write.parquet(f"{tmp_path}/tables/numbers")
    n_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    (row,) = weekly_maintenance_run(
        spark, f"{tmp_path}/tables", output, file_bytes=n_bytes // 4 + 1
    ).collect()
    assert row.n_rows == 4000 and 1 < row.files_after <= 4


def test_rejects_in_place_compaction(spark, tmp_path):
    with pytest.raises(ValueError, match="apart"):
        weekly_maintenance_run(spark, str(tmp_path), f"{tmp_path}/compacted")
