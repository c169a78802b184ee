"""Vector tile geometry: clipped to each tile, converted to tile coordinates and simplified per zoom level."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acreline.functions import geometry
from acreline.functions.rings import (
    corners,
    cut_ring,
    ring_text,
    signed_area,
    vertex,
    without_repeats,
)
from acreline.functions.tiles import map_x, map_y, tile_index, tiles_across
from acreline.model import ENTITY_KEY
from acreline.operators.aggregates import order_sort_keys, union_all
from acreline.operators.repair import repair_geometries
from acreline.operators.tiles import MAX_ZOOM, map_box, with_zooms
from acreline.session import get_shuffle_partitions
from acreline.sources.scratch import materialize

# A tile is EXTENT units wide. Coordinates snap to multiples of GRID_STEP, half a pixel of a 512-pixel tile.
EXTENT = 4096
GRID_STEP = 4

SPLITS_PER_PASS = 4

_TILE_FEATURE_KEY = ["dataset", "z", "x", "y", "entity"]


def clip_to_tiles(features: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Return one row per feature and tile in which it is visible, with the clipped ``geometry`` as WKT.

    Coordinates range from 0 to ``EXTENT``, with y pointing down; outer rings have a positive signed area and holes
    a negative one, as vector tiles require. A feature too small to have an area at a zoom level becomes a point.
    Self-intersecting rings are repaired first, since the areas of lobes with opposite winding would cancel out.
    """
    features = materialize(features)
    polygons = materialize(
        _assemble_geometries(
            _clip_rings(_simplify(repair_geometries(features), max_zoom))
        )
    )
    markers = _build_point_markers(features, max_zoom).join(
        polygons, [*ENTITY_KEY, "z"], "left_anti"
    )
    tile_features = polygons.unionByName(markers)
    return tile_features.select(
        *_TILE_FEATURE_KEY,
        geometry.geometry_type(F.col("geometry")).alias("geometry_type"),
        geometry.count_positions(F.col("geometry")).alias("n_positions"),
        "geometry",
    )


def _to_tile_units(coord: Column) -> Column:
    return coord * tiles_across(F.col("z")) * EXTENT


def _simplify(features: DataFrame, max_zoom: int) -> DataFrame:
    """Snap rings to the grid and drop redundant vertices, with one row per zoom at which a ring spans a grid step."""

    def snap_to_grid(coord: Column) -> Column:
        return F.rint(_to_tile_units(coord) / GRID_STEP).cast("bigint") * GRID_STEP

    text, ring = F.col("text"), F.col("ring")
    projected = F.zip_with(
        *geometry.extract_coordinates(text),
        lambda lon, lat: vertex(map_x(lon), map_y(lat)),
    )
    rings = (
        features.select(
            *ENTITY_KEY,
            F.posexplode(geometry.extract_polygons(F.col("geometry"))).alias(
                "part", "text"
            ),
        )
        .select(
            *ENTITY_KEY,
            "part",
            F.posexplode(geometry.extract_rings(text)).alias("ring_no", "text"),
        )
        .repartition(get_shuffle_partitions(features.sparkSession), *ENTITY_KEY, "part")
        .withColumns({"ring": projected, **map_box(text)})
    )
    bbox_size = F.greatest(
        F.col("east") - F.col("west"), F.col("south") - F.col("north")
    )
    return (
        with_zooms(rings.drop("text"), max_zoom)
        .filter(_to_tile_units(bbox_size) >= GRID_STEP)
        .withColumn(
            "ring",
            F.transform(
                ring, lambda point: vertex(snap_to_grid(point.x), snap_to_grid(point.y))
            ),
        )
        .withColumn("ring", without_repeats(ring))
        .withColumn("ring", corners(ring))
    )


def _clip_rings(rings: DataFrame) -> DataFrame:
    """Clip rings to tiles. Each pass subdivides every fragment along both axes, so large rings shrink quickly."""
    ring = F.col("ring")
    num_partitions = get_shuffle_partitions(rings.sparkSession)
    axis_bounds = {"x": ("west", "east"), "y": ("north", "south")}

    def split_along_axis(fragments: DataFrame, axis: str) -> DataFrame:
        first_tile = F.col(axis)
        last_tile = F.col(f"last_{axis}")
        step = F.col("step")
        clip_min = first_tile.cast("bigint") * EXTENT
        clip_max = (last_tile.cast("bigint") + 1) * EXTENT
        ring_min, ring_max = (
            _to_tile_units(F.col(bound)) for bound in axis_bounds[axis]
        )
        return (
            fragments.withColumn(
                "step",
                F.ceil((last_tile - first_tile + 1) / SPLITS_PER_PASS).cast("int"),
            )
            .withColumn(axis, F.explode(F.sequence(first_tile, last_tile, step)))
            .withColumn(f"last_{axis}", F.least(last_tile, first_tile + step - 1))
            .withColumn(
                "ring",
                F.when(
                    ring_min < clip_min, cut_ring(ring, axis, clip_min, keep_above=True)
                ).otherwise(ring),
            )
            .withColumn(
                "ring",
                F.when(
                    ring_max > clip_max,
                    cut_ring(ring, axis, clip_max, keep_above=False),
                ).otherwise(ring),
            )
        )

    tile_bounds = {"x": "west", "last_x": "east", "y": "north", "last_y": "south"}
    fragments = rings.withColumns(
        {
            name: tile_index(F.col(bound), F.col("z"))
            for name, bound in tile_bounds.items()
        }
    )
    is_single_tile = (F.col("x") == F.col("last_x")) & (F.col("y") == F.col("last_y"))
    completed = []
    while True:
        clipped = materialize(reduce(split_along_axis, axis_bounds, fragments)).filter(
            F.size(ring) > 2
        )
        completed.append(clipped.filter(is_single_tile))
        if clipped.filter(~is_single_tile).isEmpty():
            return union_all(completed).withColumn("ring", without_repeats(ring))
        fragments = clipped.filter(~is_single_tile).repartition(
            num_partitions, *ENTITY_KEY, "z", "x", "y"
        )


def _assemble_geometries(rings: DataFrame) -> DataFrame:
    """Reassemble rings into one geometry per feature and tile, dropping parts that have no area in the tile."""
    area, ring = F.col("area"), F.col("ring")
    is_outer = F.col("ring_no") == 0
    group_keys = order_sort_keys([*ENTITY_KEY, "z", "x", "y"])

    def format_position(point: Column) -> Column:
        return F.concat_ws(
            " ", *[point[axis] - F.col(axis).cast("bigint") * EXTENT for axis in "xy"]
        )

    def concat_ordered(order_col: str, condition: Column) -> Column:
        texts = F.sort_array(
            F.collect_list(F.when(condition, F.struct(order_col, "text")))
        )["text"]
        return F.array_join(texts, ", ")

    parts = (
        rings.withColumn("area", signed_area(ring))
        .withColumn(
            "ring", F.when((area > 0) == is_outer, ring).otherwise(F.reverse(ring))
        )
        .withColumn("text", ring_text(ring, format_position))
        .groupBy(*group_keys, "part")
        .agg(
            F.concat(
                F.lit("("), concat_ordered("ring_no", area != 0), F.lit(")")
            ).alias("text"),
            F.sum(F.when(is_outer, F.abs(area)).otherwise(-F.abs(area))).alias("area"),
        )
        .filter(area > 0)
    )
    wkt = geometry.polygons_to_wkt(
        concat_ordered("part", F.lit(True)), is_multi=F.count("*") > 1
    )
    return parts.groupBy(group_keys).agg(wkt.alias("geometry"))


def _build_point_markers(features: DataFrame, max_zoom: int) -> DataFrame:
    """Build a point marker at each feature's first position, for every zoom level."""
    lon, lat = geometry.first_position(F.col("geometry"))
    coords = {"x": F.col("across"), "y": F.col("down")}
    points = with_zooms(
        features.select(
            *ENTITY_KEY, map_x(lon).alias("across"), map_y(lat).alias("down")
        ),
        max_zoom,
    )
    tiled = points.withColumns(
        {axis: tile_index(coord, F.col("z")) for axis, coord in coords.items()}
    )
    x, y = (
        F.floor(_to_tile_units(coord)) - F.col(axis).cast("bigint") * EXTENT
        for axis, coord in coords.items()
    )
    return tiled.select(
        *_TILE_FEATURE_KEY,
        F.concat(F.lit("POINT ("), F.concat_ws(" ", x, y), F.lit(")")).alias(
            "geometry"
        ),
    )
