"""Schema-conforming edge-case input tables with ties, nulls, duplicates, unusual names and malformed files.

All data, including the deliberately corrupted text, is synthetic test data.
"""

import csv
import hashlib
import io
import json
from datetime import date
from random import Random

from acreline.model import FIELDS, FIELD_TYPES
from tests.tables import at

DATASETS = [
    "plot-outline",
    "plot-outline",
    "ponds",
    "Ponds",
    "007",
    "é 🌳 a=b%20c",
    "x/y: *",
    "",
    "consolidated",
]
COLLECTIONS = [
    "water",
    "water",
    "Water",
    "organisation",
    "_odd [name]",
    "../up",
    "12",
    "",
]
ORGANISATIONS = ["east", "east", "west", "West", "north", "ﬁrth", "🌳", "", None]
RESOURCES = ["r1", "r1", "r2", "r3", "r4", "R4", "ﬁ", "🌳", ""]
DATES = [
    None,
    date(2024, 1, 1),
    date(2024, 1, 1),
    date(2024, 6, 1),
    date(2025, 2, 2),
    date(2090, 1, 1),
]
TIMES = [
    at(day)
    for day in (
        -20,
        -1e-9,
        0,
        5,
        5,
        14.99999,
        30.5,
        31,
        33,
        40,
        45,
        53 + 13 / 24,
        58,
        61,
        62,
    )
]
MIB = 1024 * 1024

AREAS = [
    "POLYGON ((0 0, 0.2 0, 0.2 0.2, 0 0.2, 0 0), (0.05 0.05, 0.05 0.1, 0.1 0.1, 0.1 0.05, 0.05 0.05))",
    "POLYGON ((0.2 0.2, 0.3 0.2, 0.3 0.3, 00.20 0.200000))",
    "POLYGON ((0.1 0, 0.3 0.1, 0.3 0, 0.1 0.1, 0.1 -0))",
    "MULTIPOLYGON (((0.07 0.07, 0.0701 0.07, 0.07 0.0701, 0.07 0.07)), ((-0.1 0, -0.1 0.1, -0.2 0, -0.1 0)))",
    "POLYGON ((179.9 89, 180 89, 180.000 90, 179.9 89))",
]
POINTS = [
    f"POINT ({coords})"
    for coords in ("0 0", "0.07 0.07", "0.05 0.07", "0.2 0.2", "0.05 0.28", "-180 -90")
]
VALUES = {
    "text": [
        "Mill",
        "mill",
        "MILL ",
        "TBC",
        "tbc",
        "É",
        "é",
        "ﬁ",
        "🌳",
        'a,"b"\\',
        "two\r\nlines\rand\nmore",
        "\xa0",
        "#x",
    ],
    "integer": [
        "1",
        "2",
        "3",
        "04",
        "5",
        "6",
        "-0",
        "99",
        "+1",
        "1.0",
        "１",
        "9" * 18,
        "9" * 19,
        "3\n",
    ],
    "decimal": [
        "1",
        "0.5",
        "-12.345678",
        ".5",
        "5.",
        "1e3",
        "0.1234567",
        "9" * 12 + ".5",
        "9" * 13,
    ],
    "date": [
        "2024-02-29",
        "2023-02-29",
        "0001-01-01",
        "0000-01-01",
        "1500-02-28",
        "9999-12-31",
        "2024-1-1",
        "2024",
    ],
    "geometry": [
        *AREAS,
        *POINTS,
        "POLYGON ((0 0, 1 0, 1 1, 0 1))",
        "POLYGON ((0 0, 1 0, 0 0))",
        "POINT (180.000001 0)",
        "POINT(1 1)",
        "point (0 0)",
    ],
}
MALFORMED_FILES = [
    b"",
    b"\n\n",
    b"entity,name\n1,\xff\xfe\n",
    b'entity,name\n1,"cut off',
    b'entity,name\n1,in"side\n',
    b'entity,name\n1,"after"wards\n',
    b"entity,name\r1,old line ends\r",
    b"entity,name\n1\n",
    b"entity,name\n1,a\n \n",
    b"entity,Entity \n1,2\n",
    b"entity,,name\n1,2,3\n",
    b"name\nno entity\n",
    b"entity\n",
    b'entity\n""\n\n7',
    b'{"entity": 1}\n',
    b'{"entity": "1", "entity": "2"}\n',
    b'{"entity": "1"} {}\n',
    b"{'entity': '1'}\n",
    b'{}\r\n\r\n{"Entity": "1", "name": null, "a.b": "\\u00e9\\n"}',
    b'["entity"]\n',
]
STATES = [
    '{"transform_count_by_dataset": {"ponds": 401, "Ponds": -1, "007": null, "plot-outline": 7, "consolidated": 3}}',
    '\n {"other": [1], "transform_count_by_dataset" :\n {"plot-outline": 200, "ponds": 1, "007": 9}}\n',
    '{"transform_count_by_dataset": null}',
    '{"transform_count_by_dataset": {"ponds": 1.5}}',
    '{"transform_count_by_dataset": {"ponds": "1"}}',
    '{"transform_count_by_dataset": [1]}',
    '{"transform_count_by_dataset": "{}"}',
    '{"transform_count_by_dataset": {"ponds": 1}} trailing',
    "[{}]",
    "",
]
ATTRIBUTES = [
    None,
    "{}",
    '{"seats": 12, "website": ""}',
    '{"Remit": "a", "remit": null}',
    '{"seats": "1"',
    '{"seats": "1"} x',
]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice

    def random_rows(n: int, **column_values: list) -> list[dict]:
        return [
            {name: choice(options) for name, options in column_values.items()}
            for _ in range(n)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    def random_value(field: str) -> str:
        return choice([*VALUES[FIELD_TYPES.get(field, "text")], ""])

    def random_cell(field: str) -> str | None:
        return choice(
            [
                None,
                random_value(field),
                random_value(field),
                f" {random_value(field)}\t\r\n",
            ]
        )

    def random_patch(field: str) -> dict:
        return {
            "dataset": choice(DATASETS),
            "field": field,
            "pattern": random_cell(field),
            "replacement": random_cell(field),
        }

    def to_csv(records: list[dict]) -> str:
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=choice(["\n", "\r\n", "\n\n"]),
            quoting=choice([0, 1]),
        )
        writer.writerows(
            [
                [choice([name, f" {name.upper()}"]) for name in records[0]],
                *map(dict.values, records),
            ]
        )
        return choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()

    def random_file_content(extension: str) -> bytes:
        fields = rng.sample([*FIELDS, "größe"], 5)
        base_rows = random_rows(
            4,
            entity=["1", " 2 ", "3", "12", "", "x"],
            entry_date=["2025-03-01", " 2024-01-01", "2024-02-30"],
        )
        records = [
            row | {field: random_cell(field) for field in fields} for row in base_rows
        ]
        return (
            to_csv(records)
            if extension == "csv"
            else "\n".join(map(json.dumps, records))
        ).encode()

    contents = [
        (extension, random_file_content(extension))
        for extension in ["csv", "jsonl"] * 8
    ]
    contents += [
        (extension, malformed)
        for malformed in MALFORMED_FILES
        for extension in ("csv", "jsonl")
    ]
    folders = (
        ["water/ponds/east"] * 4
        + ["x/plot-outline/west"] * 4
        + ["water/007/🌳", "water/ponds", "a//b", "a/b/c/d"]
    )
    landed_files = [
        {
            "path": f"{choice(folders)}/{choice(['f'] * 8 + ['_', '.'])}{i}.{choice([extension] * 9 + ['CSV'])}",
            "landed_at": choice(TIMES),
            "content": content,
        }
        for i, (extension, content) in enumerate(contents * 2)
    ]
    hashes = [hashlib.sha256(content).hexdigest() for _, content in contents[:4]]
    source_columns = {
        "dataset": DATASETS,
        "resource": RESOURCES,
        "organisation": ORGANISATIONS,
        "entry_number": [1, 1, 2],
    }
    store_columns = source_columns | {
        "resource": RESOURCES * 2 + hashes,
        "collected_at": TIMES,
    }
    entities = list(range(-1, 11))

    facts = random_rows(
        900,
        **store_columns,
        entity=entities,
        entry_date=DATES,
        field=[*FIELDS, "geometry", "replaced_by", "Name"],
    )
    records = random_rows(
        70,
        **source_columns,
        entity=[*entities, None, None, None, None],
        entry_date=DATES,
    )
    fetches = random_rows(
        260,
        endpoint=[1, 1, 1, 2, 3, 4, 5],
        collection=COLLECTIONS,
        dataset=DATASETS,
        organisation=ORGANISATIONS,
        fetched_at=TIMES,
        logged_at=TIMES,
        status=[200, 200, 200, 404, None],
        resource=[*RESOURCES, None],
        n_bytes=[None, 0, 10, 2**40],
        elapsed_ms=[None, 5, 50],
    )
    fetches += [
        {"status": 200, "resource": f"daily {i}", "fetched_at": choice(TIMES)}
        for i in range(70)
    ]
    lookup_columns = {
        "dataset": DATASETS,
        "organisation": ORGANISATIONS,
        "reference": VALUES["text"],
        "entity": ["1", " 01", "2", ""],
    }
    lookup_csvs = [to_csv(random_rows(150, **lookup_columns)) for _ in range(4)] + [
        content.decode(errors="replace") for content in MALFORMED_FILES
    ]
    patch_csvs = [
        to_csv([dict.fromkeys(columns, "v")])
        for columns in (["path", "a.b", "`"], ["row_no", "a b", "x" * 200])
    ]
    folders = [
        "tables/a",
        "tables/a",
        "tables/a/d=1",
        "tables/b",
        "tables/_c",
        "tables//d",
        "tables/a/_x",
        "tables",
    ]
    paths = [
        f"{folder}/{name}.parquet"
        for folder in folders
        for name in [*"fghijklmn", ".f"]
    ]
    paths += [
        "tables/a/_log/1",
        "tables/_c/_log/1",
        "tables/b/x/_log/1",
        "tables/e/_log/",
        "stray.sqlite3",
    ]
    paths += [
        f"{collection}-collection/dataset/ponds.sqlite3" for collection in COLLECTIONS
    ]
    storage_objects = random_rows(
        200,
        path=paths,
        n_bytes=[0, 1, 20 * MIB, 32 * MIB - 1, 32 * MIB],
        modified_at=TIMES,
        superseded_at=[None, *TIMES],
        is_live=[True, False, None],
    )
    flags = [None, None, False, True]
    settings_columns = {
        "cpu": [None, 0],
        "transform_batch_size": [None, -1, 0, 3, 3],
        "schedule_rrule": [
            None,
            None,
            "",
            "FREQ=WEEKLY",
            "FREQ=WEEKLY;INTERVAL=2",
            "FREQ=MONTHLY;BYDAY=1MO",
        ],
        "priority_rank": [None, None, 1, 1, -5],
        **dict.fromkeys(
            [
                "force_reprocessing",
                "incremental_loading_override",
                "regenerate_log_override",
            ],
            flags,
        ),
        **dict.fromkeys(["listed", "large_run", "skip_package"], flags),
    }
    return {
        "dataset_catalog": random_rows(
            60,
            dataset=DATASETS + list("abcdefg"),
            collection=[*COLLECTIONS, None],
            environment=["production"] * 8
            + ["staging", "development", "Production", None],
            typology=["geography"] * 4 + ["Geography", None],
            realm=["dataset", None],
            description=[*VALUES["text"], "", None],
        )
        + [
            {"dataset": "plot-outline", "collection": "plots"},
            {"dataset": "a", "collection": "organisation"},
        ],
        "collection_settings": [
            {"collection": name} | random_rows(1, **settings_columns)[0]
            for name in dict.fromkeys(COLLECTIONS)
        ],
        "state_files": [
            {
                "path": f"{name}-collection/state.json",
                "content": choice(STATES[:2] * 3 + STATES),
            }
            for name in dict.fromkeys(["plots", *COLLECTIONS[:-2]])
        ],
        "organisation_rows": random_rows(
            30,
            dataset=list("aabc"),
            organisation=ORGANISATIONS,
            name=VALUES["text"] + [None],
            parent=ORGANISATIONS + ["unknown"],
            boundary=AREAS * 2
            + [
                "POLYGON ((-180 -90, 180 -90, 0 0.07, -180 -90))",
                POINTS[0],
                "broken",
                None,
            ],
            attributes=ATTRIBUTES,
        ),
        "landed_files": landed_files,
        "config_files": [
            {
                "path": f"{choice(COLLECTIONS)}-collection/config/{table}/{i}.csv",
                "content": text,
            }
            for table, texts in {
                "lookup": lookup_csvs,
                "Patch (old)": patch_csvs * 2,
            }.items()
            for i, text in enumerate(texts)
        ],
        "fetch_log": add_duplicates(
            [fetch | {"fetch_id": i} for i, fetch in enumerate(fetches)]
        ),
        "transform_runs": random_rows(
            110,
            dataset=DATASETS,
            resource=RESOURCES + hashes,
            started_at=TIMES,
            status=["done", "Done", "failed", "started"],
            n_bytes=[None, -1, 0, 500],
            seconds_taken=[None, 0.0, 1.5, 30.0, float("nan"), float("inf")],
        ),
        "source_records": add_duplicates(
            [
                record | {field: random_cell(field) for field in FIELDS}
                for record in records * 2
            ]
        ),
        "fact_store": add_duplicates(
            [
                fact | {"value": random_value(fact["field"])}
                for fact in facts + facts[:200]
            ]
        ),
        "issue_store": add_duplicates(
            random_rows(
                300,
                **store_columns,
                entity=[1, 2, None],
                field=["units", "entity"],
                issue_type=["invalid", "missing"],
                value=["n/a", "N/A", "", None],
            )
        ),
        "storage_files": add_duplicates(
            [
                storage_object | {"object_id": i}
                for i, storage_object in enumerate(storage_objects)
            ]
        ),
        "patch_files": [
            {
                "path": f"plots-collection/config/patch/{i}.csv",
                "content": to_csv(list(map(random_patch, FIELDS * 3))),
            }
            for i in range(8)
        ],
        "batch_runs": random_rows(
            60,
            batch_id=[1, 2, 3],
            dataset=DATASETS,
            resource=RESOURCES,
            status=["done", "Done"],
        ),
        "batch_facts": add_duplicates(
            [
                fact | {"batch_id": choice([1, 2, 3, 4]), "value": random_value("name")}
                for fact in facts
            ]
        ),
        "batch_issues": add_duplicates(
            random_rows(
                200,
                **store_columns,
                batch_id=[1, 2, 3],
                entity=[1, None],
                value=["n/a", None],
            )
        ),
    }
