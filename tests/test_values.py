import re
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from acreline.functions.text import ascii_lower, digest, fingerprint, trim
from acreline.functions.times import seconds_between, utc_date, week_start
from acreline.functions.values import is_valid, try_cast_field
from tests.compare import assert_rows, to_tuples
from tests.tables import at, make_dataframe


def evaluate(spark, column_fn, texts) -> dict:
    df = make_dataframe(spark, "text string", [(text,) for text in texts])
    return dict(to_tuples(df.select("text", column_fn(F.col("text")))))


@pytest.mark.parametrize(
    ("field_type", "valid", "invalid"),
    [
        (
            "integer",
            {"0": 0, "-007": -7, "9" * 18: 10**18 - 1},
            ["", "+1", "1.0", "9" * 19, "１２", " 1", "1\n"],
        ),
        (
            "decimal",
            {"1": 1, "-0.000001": Decimal("-0.000001")},
            [".5", "5.", "1e3", "0.1234567", "1" * 13, "1,5"],
        ),
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                "0001-01-01": date(1, 1, 1),
                "1582-10-10": date(1582, 10, 10),
            },
            [
                "2023-02-29",
                "1900-02-29",
                "0000-01-01",
                "2024-1-1",
                "2024-13-01",
                "2024-01-01T00:00",
                "2024",
            ],
        ),
    ],
)
def test_try_cast_field_parses_strict_formats_and_returns_null_otherwise(
    spark, field_type, valid, invalid
):
    expected = valid | dict.fromkeys([*invalid, None])
    assert (
        evaluate(spark, lambda col: try_cast_field(col, field_type), expected)
        == expected
    )


def is_geometry(wkt: str) -> bool:
    """Validate a WKT geometry using a plain Python reference implementation of the rules."""
    rings = [
        [position.split(" ") for position in ring.split(", ")]
        for ring in re.findall(r"\(([^()]+)\)", wkt)
    ]
    positions = [position for ring in rings for position in ring]
    if not all(
        len(p) == 2 and all(re.fullmatch(r"-?\d{1,12}(\.\d{1,6})?", n) for n in p)
        for p in positions
    ):
        return False
    if any(abs(Decimal(lon)) > 180 or abs(Decimal(lat)) > 90 for lon, lat in positions):
        return False
    structure = re.sub(r"\([^()]+\)", "R", wkt)
    if structure == "POINT R":
        return len(positions) == 1
    rings_closed = all(
        len(ring) >= 4 and list(map(Decimal, ring[0])) == list(map(Decimal, ring[-1]))
        for ring in rings
    )
    return rings_closed and bool(
        re.fullmatch(
            r"POLYGON S|MULTIPOLYGON \(S(, S)*\)",
            re.sub(r"\(R(, R)*\)", "S", structure),
        )
    )


def test_geometry_validation_matches_reference_implementation(spark):
    rng = Random(3)
    coord_literals = [
        ["0", "-0", "0.0", "-00.000", "000000000000", "0.000001"],
        ["10", "010", "10.0", "1", "100", "1.0"],
        ["-0.5", "-0.50", "-00.500000", "0.5", "-0.05", "-5"],
        [
            "90",
            "90.000",
            "90.000001",
            "180",
            "180.1",
            "-180.0",
            "179.999999",
            "89.9",
            "0000000000001",
            "1.1234567",
        ],
    ]

    def generate_ring() -> str:
        lon_literals, lat_literals = rng.choices(coord_literals, [5, 5, 5, 1], k=2)
        endpoints = [
            f"{rng.choice(lon_literals)} {rng.choice(lat_literals)}" for _ in range(2)
        ]
        return f"({', '.join([endpoints[0], *['1 2'] * rng.choice([1, 2, 2, 3]), endpoints[1]])})"

    def generate_wkt() -> str:
        point = " ".join(rng.choice(rng.choice(coord_literals)) for _ in range(2))
        candidates = [
            f"POINT ({point})",
            f"POLYGON ({generate_ring()})",
            f"MULTIPOLYGON (({generate_ring()}), ({generate_ring()}, {generate_ring()}))",
        ]
        wkt = rng.choice(candidates)
        drop_index = rng.randrange(len(wkt) * 6)
        return wkt[:drop_index] + wkt[drop_index + 1 :]

    geometries = {generate_wkt() for _ in range(6000)}
    validity = evaluate(spark, lambda col: is_valid(col, "geometry"), geometries)
    assert sum(validity.values()) > 300
    assert validity == {wkt: is_geometry(wkt) for wkt in geometries}


def test_multi_megabyte_geometry_is_fully_validated(spark):
    coords = ", ".join(f"{i % 170}.123456 {i % 80}.654321" for i in range(200_000))
    geometries = [
        f"POLYGON ((0 0, {coords}, {suffix}))" for suffix in ("0 0", "0 1", "0 91, 0 0")
    ]
    assert evaluate(spark, lambda col: is_valid(col, "geometry"), geometries) == dict(
        zip(geometries, [True, False, False])
    )


def test_trim_and_ascii_lower_affect_only_ascii_characters(spark):
    assert evaluate(spark, trim, [" \t\r\na b\n", "\xa0a\x0b"]) == {
        " \t\r\na b\n": "a b",
        "\xa0a\x0b": "\xa0a\x0b",
    }
    assert evaluate(spark, ascii_lower, ["ÉTÉ Z🌳"]) == {"ÉTÉ Z🌳": "ÉtÉ z🌳"}


def test_digest_and_fingerprint_distinguish_nulls_empty_strings_and_column_positions(
    spark,
):
    df = make_dataframe(
        spark,
        "a string, b string",
        [(None, "x"), ("x", None), ("", "x"), ("x", ""), ('","b":"', "")],
    )
    assert df.select(digest("a", "b")).distinct().count() == 5
    assert df.select(fingerprint("a", "b")).distinct().count() == 5


def test_time_functions_ignore_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")
    df = make_dataframe(
        spark, "a timestamp, b timestamp", [(at(4.99), at(4.99 - 0.5 / 86400))]
    )
    result_df = df.select(
        utc_date("a"), week_start(utc_date("a")), seconds_between("a", "b")
    )
    assert_rows(result_df, [(date(2025, 1, 5), date(2024, 12, 30), -1)])
