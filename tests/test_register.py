import json
from pathlib import Path

import pytest
from acreline.plans.register import organisation_collection_run
from tests.compare import assert_rows
from tests.tables import write_files

MEMBERS = [
    {"dataset": name, "collection": "organisation", "typology": "organisation"}
    for name in ("shire", "park")
]


def to_json_lines(*rows: tuple) -> str:
    return "".join(
        json.dumps(dict(zip(("row_no", "organisation", "name"), row))) + "\n"
        for row in rows
    )


@pytest.fixture
def source(source_of) -> str:
    stored_rows = [
        {"dataset": "shire", "name": "Stored"},
        {"dataset": "park", "organisation": "moor", "name": "Moor"},
    ]
    landed_file = {
        "path": "organisation/shire/east/a.jsonl",
        "content": to_json_lines(("1", "east", "Tonight")).encode(),
    }
    return source_of(
        dataset_catalog=MEMBERS,
        organisation_rows=stored_rows,
        landed_files=[landed_file],
    )


def test_nightly_package_includes_files_ingested_in_same_run(
    spark, source, tmp_path, output
):
    def run_nightly(files: dict[str, str]):
        folder = write_files(tmp_path / "landing" / "organisation", files)
        package_df = organisation_collection_run(
            spark, source, output, landing_folder=str(Path(folder).parent)
        )
        return package_df.select("organisation", "name", "n_rows", "change_type")

    shires_jsonl = to_json_lines(
        ("1", "east", " Éast "), ("2", "west", None), ("3", "", "No code")
    )
    assert_rows(
        run_nightly({"shire/x/a.jsonl": shires_jsonl}),
        [("east", " Éast ", 1, "inserted"), ("west", None, 1, "inserted")],
    )
    # The truncated file is synthetic test data.
    second_batch = {
        "shire/x/b.jsonl": shires_jsonl,
        "park/x/a.jsonl": to_json_lines(("10", "west", "")),
        "park/x/cut.jsonl": shires_jsonl[:-5],
    }
    assert_rows(
        run_nightly(second_batch),
        [("east", " Éast ", 1, "unchanged"), ("west", "", 2, "updated")],
    )
    expected_quarantine = [
        ("organisation/park/x/cut.jsonl", "a line that is not an object of strings")
    ]
    assert_rows(
        spark.read.parquet(f"{output}/register/quarantine").select("path", "problem"),
        expected_quarantine,
    )
    assert spark.read.parquet(f"{output}/landing/log").count() == 4
