import json
from pathlib import Path

import pytest
from acreline.plans.batching import (
    assign_resource_batches,
    plan_transform_batches,
    state_counts,
    write_collection_state,
)
from tests.compare import assert_rows


def test_state_files_are_strictly_validated(spark, source_of):
    # The malformed documents are synthetic test data.
    cases = {
        '{"transform_count_by_dataset": {"d0": -4, "x": null}}': ("ok", -4),
        '{\n "note": 1,\n "note": 2,\n "transform_count_by_dataset": {"d1": 9007199254740993}\n}': (
            "ok",
            2**53 + 1,
        ),
        '{"transform_count_by_dataset": {"d2": 1, "d2": 2, "\\":\\n": 3}}': ("ok", 2),
        '{"transform_count_by_dataset": {"d0": 5}}': ("ok", 0),
        '{"transform_count_by_dataset": null}': ("ok", 0),
        '{"Transform_Count_By_Dataset": 7}': ("ok", 0),
        '{"transform_count_by_dataset": {"x": 1.0}}': ("malformed", None),
        '{"transform_count_by_dataset": {"x": "1"}}': ("malformed", None),
        '{"transform_count_by_dataset": {"x": true}}': ("malformed", None),
        '{"transform_count_by_dataset": "{}"}': ("malformed", None),
        '{"transform_count_by_dataset": {"x": 1e2}}': ("malformed", None),
        '{"transform_count_by_dataset": {"x": {}}}': ("malformed", None),
        '{"transform_count_by_dataset": ""}': ("malformed", None),
        '{"transform_count_by_dataset": []}': ("malformed", None),
        '{"transform_count_by_dataset": {}': ("malformed", None),
        "{} {}": ("malformed", None),
        "null": ("malformed", None),
    }
    source = source_of(
        dataset_catalog=[
            {"dataset": f"d{i}", "collection": f"c{i}"} for i in range(len(cases))
        ],
        state_files=[
            {"path": f"c{i}-collection/state.json", "content": text}
            for i, text in enumerate(cases)
        ],
    )
    expected = [
        (f"d{i}", f"c{i}", *status_and_count)
        for i, status_and_count in enumerate(cases.values())
    ]
    assert_rows(state_counts(spark, source), expected)


def test_invalid_batch_size_assigns_positions_but_no_batches(spark, source_of, output):
    source = source_of(
        fetch_log=[{"status": 200}], collection_settings=[{"transform_batch_size": -1}]
    )
    assert_rows(
        assign_resource_batches(spark, source, output),
        [("water", "ponds", "r1", 0, None)],
    )
    assert_rows(
        spark.read.parquet(f"{output}/problem/batch_size"),
        [("water", "batch size -1 is below 1")],
    )


def test_rerun_overwrites_state_files_without_path_traversal(spark, source_of, output):
    fetches = [
        {"status": 200},
        {"status": 200, "resource": "r2"},
        {"status": 404, "collection": "../up"},
    ]
    write_collection_state(spark, source_of(fetch_log=fetches), output)
    write_collection_state(
        spark, source_of(fetch_log=fetches, transform_runs=[{"status": "done"}]), output
    )
    state = json.loads(Path(output, "water-collection/state.json").read_text())
    assert state == {"transform_count_by_dataset": {"ponds": 1}}
    assert [path.name for path in Path(output).parent.iterdir()] == ["output"]


def test_state_files_are_written_by_collection_name_and_used_to_plan_batches(
    spark, source_of, output
):
    safe_names = ["green belt", "forêt", "_a+b [1] 100%"]
    unsafe_names = ["../up", "..%2Fup", "a:b"]
    rows = [
        {"dataset": name, "collection": name, "status": 200}
        for name in safe_names + unsafe_names
    ]
    source = source_of(dataset_catalog=rows, fetch_log=rows)
    paths = dict(
        write_collection_state(spark, source, output)
        .select("collection", "state_path")
        .collect()
    )
    assert sorted(paths) == sorted(safe_names + unsafe_names) and all(
        Path(output, paths[name]).is_file() for name in safe_names
    )
    batches_df = plan_transform_batches(spark, source, state_folder=output)
    assert_rows(
        batches_df, [(name, name, 0, 0, 200) for name in safe_names + unsafe_names]
    )
