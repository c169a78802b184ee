"""DuckDB SQL equivalents of the geography jobs."""

from acreline.plans.quality_sql import ORGANISATIONS
from acreline.plans.shared_sql import (
    CATALOG,
    CURRENT_FACTS,
    PREVIOUS_FACTS,
    is_geometry,
    extract_coordinates,
    build_query,
    tile_coordinates,
    tiles_cte,
)

_FEATURES = f"""
features AS (
    SELECT *, points[1][1] AS lon, points[1][2] AS lat,
           list_min(list_transform(points, lambda q: q[1]))::DECIMAL(9, 6) AS min_lon,
           list_min(list_transform(points, lambda q: q[2]))::DECIMAL(9, 6) AS min_lat,
           list_max(list_transform(points, lambda q: q[1]))::DECIMAL(9, 6) AS max_lon,
           list_max(list_transform(points, lambda q: q[2]))::DECIMAL(9, 6) AS max_lat
    FROM (SELECT dataset, entity, organisation, value AS geometry, {extract_coordinates("value")} AS points
          FROM current WHERE field = 'geometry' AND {is_geometry("value")}))"""


def _edges_cte(table: str, wkt_column: str) -> str:
    """Build the ``edges`` CTE, with one row per edge of each polygon ring and coordinates in microdegrees."""
    coordinate_indexes = {
        "x1": "[i][1]",
        "y1": "[i][2]",
        "x2": "[i + 1][1]",
        "y2": "[i + 1][2]",
    }
    return f"""edges AS (
        SELECT * EXCLUDE (ring, corners), ring LIKE '((%' AS is_outer,
               {", ".join(f"(corners{index} * 1000000)::HUGEINT AS {name}" for name, index in coordinate_indexes.items())}
        FROM (SELECT *, unnest(range(1, len(corners))) AS i
              FROM (SELECT *, {extract_coordinates("ring")} AS corners
                    FROM (SELECT * EXCLUDE (rings), unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no
                          FROM (SELECT * EXCLUDE ({wkt_column}), regexp_extract_all({wkt_column}, '\\(+[^()]+') AS rings
                                FROM {table})))))"""


_POINT_IN_POLYGON = f"""
areas AS (
    SELECT organisation AS area, boundary FROM organisations
    WHERE organisation <> '' AND boundary NOT LIKE 'POINT%' AND {is_geometry("boundary")}),
{_edges_cte("areas", "boundary")},
probes AS (
    SELECT dataset, entity, unnest([false, true]) AS swapped, (unnest([lon, lat]) * 1000000)::HUGEINT AS x,
           (unnest([lat, lon]) * 1000000)::HUGEINT AS y
    FROM features),
inside AS (
    SELECT dataset, entity, swapped, area
    FROM (SELECT *, (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1) AS side
          FROM probes JOIN edges ON y >= least(y1, y2) AND y <= greatest(y1, y2))
    GROUP BY ALL
    HAVING bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
        OR count(*) FILTER ((y1 > y) <> (y2 > y) AND side * (y2 - y1) < 0) % 2 = 1)"""

BUILD_TILES = build_query(
    CATALOG,
    CURRENT_FACTS,
    _FEATURES,
    tiles_cte("(SELECT dataset, entity, geometry FROM features)"),
    "SELECT dataset, z, x, y, count(*) AS n_features FROM tiles GROUP BY ALL",
)

MANUAL_TILES_REBUILD = build_query(
    CATALOG,
    CURRENT_FACTS,
    _FEATURES,
    tiles_cte(
        "(SELECT dataset, entity, geometry FROM features WHERE dataset = 'plot-outline')"
    ),
    "SELECT * FROM tiles",
)

STALE_TILES = build_query(
    CATALOG,
    CURRENT_FACTS,
    PREVIOUS_FACTS,
    """changed AS (
        SELECT dataset, entity, unnest([e.value, c.value]) AS geometry
        FROM current c LEFT JOIN earlier e USING (dataset, entity, field)
        WHERE field = 'geometry' AND e.value IS DISTINCT FROM c.value)""",
    tiles_cte("changed"),
    "SELECT dataset, z, x, y, count(DISTINCT entity) AS n_changed FROM tiles GROUP BY ALL",
)

ADAPTIVE_TILE_SPLIT = build_query(
    CATALOG,
    CURRENT_FACTS,
    _FEATURES,
    """levels AS (
        SELECT dataset, entity, z, {} AS x, {} AS y, count(*) OVER (PARTITION BY z, x, y) AS n_features
        FROM (SELECT dataset, entity, lon, lat, unnest(range(19))::INT AS z FROM features
              WHERE dataset IN (SELECT dataset FROM collected WHERE typology = 'geography')))""".format(
        *tile_coordinates("lon", "lat")
    ),
    """SELECT DISTINCT z, x, y, n_features FROM levels WHERE n_features <= 100 OR z = 18
       QUALIFY z = min(z) OVER (PARTITION BY dataset, entity)""",
)

FEATURE_MEASURES = build_query(
    CURRENT_FACTS,
    _FEATURES,
    _edges_cte("(SELECT dataset, entity, geometry FROM features)", "geometry"),
    """ring_areas AS (
        SELECT dataset, entity, ring_no, abs(sum(x1 * y2 - x2 * y1)) * (2 * is_outer::INT - 1) AS twice
        FROM edges GROUP BY dataset, entity, ring_no, is_outer)""",
    """SELECT dataset, entity, split_part(geometry, ' ', 1) AS geometry_type, min_lon, min_lat, max_lon, max_lat,
              len(points) AS n_positions, coalesce(n, 0) AS n_rings,
              coalesce(twice, 0) / 2e12 * 111320 * 111320 * cos(radians((min_lat + max_lat) / 2)) AS area_m2
       FROM features LEFT JOIN (SELECT dataset, entity, count(*) AS n, sum(twice) AS twice FROM ring_areas GROUP BY ALL)
       USING (dataset, entity)""",
)

LOCATE_FEATURES = build_query(
    CURRENT_FACTS,
    ORGANISATIONS,
    _FEATURES,
    _POINT_IN_POLYGON,
    """SELECT dataset, entity, area AS organisation
       FROM features LEFT JOIN (FROM inside WHERE NOT swapped) USING (dataset, entity)""",
)

FEATURES_OUTSIDE_PROVIDER = build_query(
    CURRENT_FACTS,
    ORGANISATIONS,
    _FEATURES,
    _POINT_IN_POLYGON,
    """SELECT dataset, area AS organisation, count(*) AS n_features, count(*) FILTER (a.swapped IS NULL) AS n_outside,
              count(*) FILTER (a.swapped IS NULL AND b.swapped) AS n_swapped
       FROM (SELECT dataset, entity, area FROM features JOIN areas ON area = organisation)
       LEFT JOIN (FROM inside WHERE NOT swapped) a USING (dataset, entity, area)
       LEFT JOIN (FROM inside WHERE swapped) b USING (dataset, entity, area)
       GROUP BY ALL""",
)

PLOT_OVERLAPS = build_query(
    CURRENT_FACTS,
    _FEATURES,
    """SELECT p.entity AS plot_entity, f.dataset, f.entity,
              f.min_lon <= p.min_lon AND f.min_lat <= p.min_lat AND f.max_lon >= p.max_lon AND f.max_lat >= p.max_lat
                  AS covers_plot
       FROM features p JOIN features f
         ON f.min_lon <= p.max_lon AND p.min_lon <= f.max_lon AND f.min_lat <= p.max_lat AND p.min_lat <= f.max_lat
       WHERE p.dataset = 'plot-outline' AND f.dataset <> 'plot-outline'""",
)
