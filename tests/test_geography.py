"""Compare spatial results with brute-force implementations and JTS, the geometry library bundled with Spark."""

import math
import re
from collections import defaultdict
from random import Random

import pytest
from acreline.operators.drawing import EXTENT, GRID_STEP, clip_to_tiles
from tests.tables import make_dataframe

FEATURES_SCHEMA = "dataset string, entity bigint, geometry string"


@pytest.fixture(scope="module")
def read_shape(spark):
    return spark._jvm.org.locationtech.jts.io.WKTReader().read


def parse_rings(wkt: str) -> list[list[tuple]]:
    return [
        [tuple(map(float, p.split())) for p in ring.split(",")]
        for ring in re.findall(r"\(([^()]+)\)", wkt)
    ]


def signed_area(ring: list[tuple]) -> float:
    (x0, y0), edges = ring[0], zip(ring, ring[1:])
    return (
        sum(
            (ax - x0) * (by - y0) - (bx - x0) * (ay - y0)
            for (ax, ay), (bx, by) in edges
        )
        / 2
    )


def is_inside(wkt: str, x: float, y: float) -> bool:
    edges = [
        edge for ring in parse_rings(wkt) for edge in zip(ring, ring[1:] + ring[:1])
    ]
    crossings = [
        ax + (y - ay) / (by - ay) * (bx - ax)
        for (ax, ay), (bx, by) in edges
        if (ay > y) != (by > y)
    ]
    return sum(crossing > x for crossing in crossings) % 2 == 1


def test_clipped_area_matches_feature_intersection_with_each_tile(spark, read_shape):
    circle = [
        f"{20 * math.cos(i / 100):.6f} {20 * math.sin(i / 100):.6f}" for i in range(628)
    ]
    geometries = [
        f"POLYGON (({', '.join(circle + circle[:1])}))",
        "POLYGON ((-50 -40, 50 -40, 50 40, -50 40, -50 -40), (-30 -30, 30 -30, 30 30, -30 30, -30 -30))",
        "MULTIPOLYGON (((1 1, 60 2, 2 3, 1 50, 1 1)), ((5 5, 5 9, 9 9, 5 5)))",
        "POLYGON ((7 7, 7.00001 7, 7 7.00001, 7 7))",
        "POINT (180 -90)",
    ]
    clipped_rows = clip_to_tiles(
        make_dataframe(
            spark, FEATURES_SCHEMA, [("d", i, wkt) for i, wkt in enumerate(geometries)]
        ),
        4,
    ).collect()
    tiles_by_entity_zoom = defaultdict(dict)
    for row in clipped_rows:
        assert all(
            0 <= coord <= EXTENT
            for ring in parse_rings(row.geometry)
            for point in ring
            for coord in point
        )
        tiles_by_entity_zoom[row.entity, row.z][row.x, row.y] = row
    assert len(tiles_by_entity_zoom) == 25 and sum(
        map(len, tiles_by_entity_zoom.values())
    ) == len(clipped_rows)
    assert {row.geometry_type for row in clipped_rows if row.entity >= 3} == {"POINT"}
    assert tiles_by_entity_zoom[0, 0][0, 0].n_positions < len(circle) / 2

    def project_geometry(wkt: str, zoom: int):
        def project_point(match: re.Match) -> str:
            lon, lat = map(float, match.groups())
            mercator_coords = (lon + 180) / 360, (
                1 - math.asinh(math.tan(math.radians(lat))) / math.pi
            ) / 2
            return " ".join(str(coord * 2**zoom * EXTENT) for coord in mercator_coords)

        return read_shape(re.sub(r"([-\d.]+) ([-\d.]+)", project_point, wkt))

    for entity, zoom in [(entity, zoom) for entity in range(3) for zoom in (0, 4)]:
        projected = project_geometry(geometries[entity], zoom)
        for x, y in [(x, y) for x in range(2**zoom) for y in range(2**zoom)]:
            tile_ring = [
                f"{(x + dx) * EXTENT} {(y + dy) * EXTENT}"
                for dx, dy in [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
            ]
            intersection = projected.intersection(
                read_shape(f"POLYGON (({', '.join(tile_ring)}))")
            )
            row = tiles_by_entity_zoom[entity, zoom].get((x, y))
            assert (row is not None) == (intersection.getArea() > 0)
            if row:
                area = sum(map(signed_area, parse_rings(row.geometry)))
                assert area == pytest.approx(
                    intersection.getArea(), abs=intersection.getLength() * GRID_STEP / 2
                )


SELF_INTERSECTING_POLYGON = "POLYGON ((1 50, 1.2 50.2, 1.2 50, 1 50.2, 1 50))"


def test_clipping_preserves_both_lobes_of_self_intersecting_polygon(spark):
    bbox = "POLYGON ((1 50, 1.2 50, 1.2 50.2, 1 50.2, 1 50))"
    areas = defaultdict(float)
    for row in (
        clip_to_tiles(
            make_dataframe(
                spark,
                FEATURES_SCHEMA,
                [("d", 0, SELF_INTERSECTING_POLYGON), ("d", 1, bbox)],
            )
        )
        .filter("z >= 5")
        .collect()
    ):
        assert row.geometry_type != "POINT"
        areas[row.z, row.entity] += sum(map(signed_area, parse_rings(row.geometry)))
    assert [areas[z, 0] / areas[z, 1] for z in range(5, 15)] == pytest.approx(
        [0.5] * 10, abs=0.01
    )
