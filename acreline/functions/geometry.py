"""Expressions for well-known text (WKT) POINT, POLYGON and MULTIPOLYGON geometries in longitude and latitude.

Coordinates have at most six decimal places, so integer microdegrees represent them exactly, and the cross product
of two differences fits in a bigint. The patterns use possessive quantifiers, which the JVM matches iteratively,
so long rings cannot cause a stack overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from acreline.functions.rings import signed_area, vertex

MICRO = 1_000_000
METRES_PER_DEGREE = 111_320

_DECIMAL = r"-?(?=[0-9]{1,12}(?![0-9]))0*"
_LON = _DECIMAL + r"(?:(?:[0-9]{1,2}|1[0-7][0-9])(?:\.[0-9]{1,6})?|180(?:\.0{1,6})?)"
_LAT = _DECIMAL + r"(?:[1-8]?[0-9](?:\.[0-9]{1,6})?|90(?:\.0{1,6})?)"
_POSITION = rf"{_LON} {_LAT}(?=[,)])"
_OPEN_RING = r"\(([^(),]++), (?:[^(),]++, )*+(?!\1\))"
_REDUNDANT_DIGITS = r"(?<![0-9.])0+(?=[0-9])|\.0+(?![0-9])|(?<=\.[0-9]{1,5})0+(?![0-9])|-(?=[0.]+(?![0-9.]))"


def _list_pattern(item_pattern: str, min_items: int = 1) -> str:
    return rf"\({item_pattern}(?:, {item_pattern}){{{min_items - 1},}}+\)"


def has_polygon_syntax(wkt: Column, min_positions: int = 4) -> Column:
    """Check for POLYGON or MULTIPOLYGON syntax with in-range coordinates. Ring closure is not checked."""
    polygon_pattern = _list_pattern(_list_pattern(_POSITION, min_positions))
    return wkt.rlike(
        rf"\A(?:POLYGON {polygon_pattern}|MULTIPOLYGON {_list_pattern(polygon_pattern)})\z"
    )


def has_open_ring(wkt: Column) -> Column:
    """Check whether any ring is unclosed. Coordinates are compared by numeric value, so 1.50 equals 01.5."""
    return wkt.rlike(_OPEN_RING) & F.regexp_replace(wkt, _REDUNDANT_DIGITS, "").rlike(
        _OPEN_RING
    )


def is_valid_polygon(wkt: Column) -> Column:
    """Check for a valid POLYGON or MULTIPOLYGON. Rings may have either winding order and may self-intersect."""
    return has_polygon_syntax(wkt) & ~has_open_ring(wkt)


def is_valid_geometry(wkt: Column) -> Column:
    return wkt.rlike(rf"\APOINT \({_POSITION}\)\z") | is_valid_polygon(wkt)


def geometry_type(geometry: Column) -> Column:
    return F.substring_index(geometry, " ", 1)


def to_microdegrees(degrees: Column) -> Column:
    return F.rint(degrees * MICRO).cast("bigint")


def extract_coordinates(wkt: Column) -> tuple[Column, Column]:
    """Return the longitudes and latitudes of a geometry or ring as two arrays."""
    lons = F.regexp_extract_all(wkt, F.lit(r"([-0-9.]++) [-0-9.]++"))
    lats = F.regexp_extract_all(wkt, F.lit(r"[-0-9.]++ ([-0-9.]++)"))
    return lons.try_cast("array<double>"), lats.try_cast("array<double>")


def bounding_box(geometry: Column) -> dict[str, Column]:
    """Return the minimum and maximum longitude and latitude, keyed by column name."""
    lons, lats = extract_coordinates(geometry)
    return {
        "min_lon": F.array_min(lons),
        "min_lat": F.array_min(lats),
        "max_lon": F.array_max(lons),
        "max_lat": F.array_max(lats),
    }


def first_position(geometry: Column) -> tuple[Column, Column]:
    """Return the first longitude and latitude, used as a feature's location when it is treated as a point."""
    lon, lat = (
        F.regexp_extract(geometry, r"([-0-9.]++) ([-0-9.]++)", group)
        for group in (1, 2)
    )
    return lon.try_cast("double"), lat.try_cast("double")


def count_positions(geometry: Column) -> Column:
    return (F.regexp_count(geometry, F.lit(",")) + 1).cast("bigint")


def extract_polygons(geometry: Column) -> Column:
    """Split a POLYGON or MULTIPOLYGON into one WKT fragment per polygon."""
    return F.split(geometry, r"(?<=\)\)), ")


def polygons_to_wkt(polygons_text: Column, is_multi: Column) -> Column:
    """Build a POLYGON or MULTIPOLYGON from a comma-separated string of polygons, each in parentheses."""
    multipolygon = F.concat(F.lit("MULTIPOLYGON ("), polygons_text, F.lit(")"))
    return F.when(is_multi, multipolygon).otherwise(
        F.concat(F.lit("POLYGON "), polygons_text)
    )


def extract_rings(geometry: Column) -> Column:
    """Return each ring's coordinate string without parentheses. A point yields an empty array."""
    return F.regexp_extract_all(geometry, F.lit(r"(?<!POINT )\(([^()]++)\)"))


def vertices(ring: Column) -> Column:
    """Parse a ring's coordinate string into an array of (x, y) vertices in microdegrees."""
    return F.zip_with(
        *extract_coordinates(ring),
        lambda lon, lat: vertex(to_microdegrees(lon), to_microdegrees(lat)),
    )


def area_m2(geometry: Column, reference_lat: Column) -> Column:
    """Compute the area in square metres, excluding holes, using a planar approximation at the given latitude."""

    def sum_ring_areas(ring_pattern: str) -> Column:
        rings = F.transform(
            F.regexp_extract_all(geometry, F.lit(ring_pattern)), vertices
        )
        return F.aggregate(
            rings, F.lit(0.0), lambda acc, ring: acc + F.abs(signed_area(ring))
        )

    square_degrees = (
        sum_ring_areas(r"\(\(([^()]++)") - sum_ring_areas(r", \(([^()]++)")
    ) / MICRO**2
    return square_degrees * METRES_PER_DEGREE**2 * F.cos(F.radians(reference_lat))
