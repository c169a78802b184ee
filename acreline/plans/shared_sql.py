"""Shared CTEs and expressions for building the DuckDB SQL equivalents of the jobs."""

from acreline.model import FIELDS, FIELD_TYPES

FIELD_LIST = ", ".join(FIELDS)
LATEST_FACT_FIRST = "entry_date DESC NULLS LAST, resource DESC, entry_number DESC"
SUCCEEDED = "coalesce(status = 200 AND resource IS NOT NULL, false)"
PREVIOUS_BUILD = "TIMESTAMPTZ '2025-02-01 00:00:00+00'"

_DECIMAL = r"-?[0-9]{1,12}(\.[0-9]{1,6})?"
_POSITION = f"{_DECIMAL} {_DECIMAL}"
_RING = rf"\({_POSITION}(, {_POSITION}){{3,}}\)"
_POLYGON = rf"\({_RING}(, {_RING})*\)"
_GEOMETRY = rf"POINT \({_POSITION}\)|POLYGON {_POLYGON}|MULTIPOLYGON \({_POLYGON}(, {_POLYGON})*\)"


def build_query(*parts: str) -> str:
    """Build a query from a sequence of CTEs followed by the main statement."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def trimmed(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(13))"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def extract_coordinates(wkt: str) -> str:
    """Return SQL that extracts the [lon, lat] pairs from a WKT string."""
    pair = "TRY_CAST(string_split(p, ' ') AS DECIMAL(18, 6)[])"
    return f"list_transform(regexp_extract_all({wkt}, '[-0-9.]+ [-0-9.]+'), lambda p: {pair})"


def try_cast(expr: str, field_type: str) -> str:
    """Return SQL that casts a string expression to the field type, yielding null for invalid values."""
    rings = f"list_transform(regexp_extract_all({expr}, '\\([^()]+\\)'), lambda r: {extract_coordinates('r')})"
    return {
        "text": expr,
        "integer": f"CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,18}}') THEN TRY_CAST({expr} AS BIGINT) END",
        "decimal": f"CASE WHEN regexp_full_match({expr}, '{_DECIMAL}') THEN TRY_CAST({expr} AS DECIMAL(18, 6)) END",
        "date": f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'
                    THEN TRY_CAST({expr} AS DATE) END""",
        "geometry": f"""CASE WHEN regexp_full_match({expr}, '{_GEOMETRY}')
                        AND len(list_filter({extract_coordinates(expr)}, lambda q: abs(q[1]) > 180 OR abs(q[2]) > 90)) = 0
                        AND len(list_filter({rings}, lambda q: q[1] <> q[-1])) = 0 THEN {expr} END""",
    }[field_type]


def is_geometry(expr: str) -> str:
    return f"({try_cast(expr, 'geometry')}) IS NOT NULL"


def is_due(rule: str, day: str, audited: bool = False) -> str:
    """Return a due-date predicate for a few common RRULEs. The fetch log audit does not support plain FREQ=WEEKLY."""
    return f"""({day} >= DATE '2025-01-01' AND CASE coalesce({rule}, 'FREQ=DAILY')
        WHEN 'FREQ=DAILY' THEN true
        WHEN 'FREQ=MONTHLY;BYDAY=1MO' THEN isodow({day}) = 1 AND day({day}) <= 7
        WHEN 'FREQ=WEEKLY;INTERVAL=2' THEN ({day} - DATE '2025-01-01') % 14 = 0
        WHEN 'FREQ=WEEKLY' THEN NOT {audited} AND isodow({day}) = 3
        ELSE false END)"""


TYPED_FIELDS = ", ".join(
    f"{try_cast(f'e.{field}', dtype)} AS {field}"
    for field, dtype in FIELD_TYPES.items()
)

CATALOG = """
datasets AS (
    SELECT *, min(row_no) OVER w AS first_row, count(*) OVER w AS n_rows FROM dataset_catalog WHERE dataset <> ''
    WINDOW w AS (PARTITION BY dataset) QUALIFY row_no = max(row_no) OVER w),
collected AS (SELECT * FROM datasets WHERE collection <> ''),
production AS (SELECT * FROM collected WHERE environment = 'production')"""

FETCHES = f"fetches AS (SELECT DISTINCT *, {SUCCEEDED} AS ok FROM fetch_log)"
DONE = "done AS (SELECT DISTINCT dataset, resource FROM transform_runs WHERE status = 'done')"
FORCED = """
forced AS (SELECT collection FROM collection_settings WHERE force_reprocessing OR incremental_loading_override)"""
FACTS = "facts AS (SELECT DISTINCT * FROM fact_store)"
ISSUES = "issues AS (SELECT DISTINCT * FROM issue_store)"

STORED_ROWS = """
stored AS (
    SELECT dataset, organisation, resource, entity, true AS is_fact FROM (SELECT DISTINCT * FROM fact_store)
    UNION ALL SELECT dataset, organisation, resource, entity, false FROM (SELECT DISTINCT * FROM issue_store))"""
ROW_COUNTS = (
    "count(*) FILTER (is_fact) AS n_facts, count(*) FILTER (NOT is_fact) AS n_issues"
)
QUALITY = "n_facts / nullif(n_facts + n_issues, 0) AS quality"


def latest_facts_cte(name: str, facts: str) -> str:
    return f"""{name} AS (SELECT * FROM {facts} QUALIFY row_number() OVER (
        PARTITION BY dataset, entity, field ORDER BY {LATEST_FACT_FIRST}, value DESC, organisation DESC NULLS LAST) = 1)"""


CURRENT_FACTS = latest_facts_cte("current", "fact_store")
PREVIOUS_FACTS = latest_facts_cte(
    "earlier", f"(SELECT * FROM fact_store WHERE collected_at < {PREVIOUS_BUILD})"
)


def entities_cte(name: str, facts: str) -> str:
    pivot_columns = ", ".join(
        f"max(value) FILTER (field = '{field}') AS {field}" for field in FIELDS
    )
    return f"""{latest_facts_cte(f"{name}_winners", facts)},
    {name} AS (
        SELECT * FROM (
            SELECT dataset, entity, organisation, entry_date FROM {facts} QUALIFY row_number() OVER (
                PARTITION BY dataset, entity ORDER BY {LATEST_FACT_FIRST}, organisation DESC NULLS LAST) = 1)
        JOIN (SELECT dataset, entity, {pivot_columns} FROM {name}_winners GROUP BY ALL) USING (dataset, entity))"""


ENTITIES = entities_cte("entities", "fact_store")


def outcomes_cte(records: str) -> str:
    """Build the ``outcomes`` CTE: the facts and issues derived from the deduplicated records."""
    lineage_columns = (
        "dataset, resource, entry_number, organisation, entity, entry_date"
    )
    field_queries = [
        f"""SELECT {lineage_columns}, '{field}', nullif(cell, ''),
                   CASE WHEN cell = '' THEN 'missing' WHEN ({try_cast("cell", dtype)}) IS NULL THEN 'invalid'
                        ELSE 'fact' END
            FROM (SELECT *, {trimmed(field)} AS cell FROM once WHERE entity IS NOT NULL AND {field} IS NOT NULL)"""
        for field, dtype in FIELD_TYPES.items()
    ]
    return f"""once AS (SELECT DISTINCT * FROM {records}),
    outcomes AS (
        SELECT {lineage_columns}, 'entity' AS field, NULL::VARCHAR AS value, 'missing' AS outcome FROM once WHERE entity IS NULL
        UNION ALL {" UNION ALL ".join(field_queries)})"""


# The fact and issue stores after replacing the rows of the reprocessed resources (``redone``) with ``outcomes``.
NEW_FACTS = """
new_facts AS (
    SELECT * FROM fact_store ANTI JOIN redone USING (dataset, resource)
    UNION BY NAME SELECT * EXCLUDE (outcome) FROM outcomes WHERE outcome = 'fact')"""
NEW_ISSUES = """
new_issues AS (
    SELECT * FROM issue_store ANTI JOIN redone USING (dataset, resource)
    UNION BY NAME SELECT * EXCLUDE (outcome, entry_date), outcome AS issue_type FROM outcomes
                  WHERE outcome <> 'fact')"""


def tile_coordinates(lon: str, lat: str) -> tuple[str, str]:
    """Return SQL for the x and y of the Web Mercator tile containing a position at zoom ``z``."""
    clamped_lat = f"least(greatest({lat}::DOUBLE, -85.0511), 85.0511)"
    normalized_coords = (
        f"({lon}::DOUBLE + 180) / 360",
        f"(1 - asinh(tan(radians({clamped_lat}))) / pi()) / 2",
    )
    x, y = (
        f"least(greatest(floor({coord} * 2 ** z), 0), 2 ** z - 1)::INT"
        for coord in normalized_coords
    )
    return x, y


def tiles_cte(geometries: str) -> str:
    """Build the ``tiles`` CTE: the bounding-box tiles of each valid (dataset, entity, geometry) at every zoom level."""
    lons, lats = (f"list_transform(points, lambda q: q[{axis}])" for axis in (1, 2))
    west, north = tile_coordinates("min_lon", "max_lat")
    east, south = tile_coordinates("max_lon", "min_lat")
    return f"""tile_boxes AS (
        SELECT dataset, entity, list_min({lons}) AS min_lon, list_max({lons}) AS max_lon,
               list_min({lats}) AS min_lat, list_max({lats}) AS max_lat, unnest(range(15))::INT AS z
        FROM (SELECT *, {extract_coordinates("geometry")} AS points FROM {geometries} WHERE {is_geometry("geometry")})
        WHERE dataset IN (SELECT dataset FROM collected WHERE typology = 'geography')),
    tiles AS (
        SELECT dataset, z, x, unnest(range({north}, {south} + 1))::INT AS y, entity
        FROM (SELECT *, unnest(range({west}, {east} + 1))::INT AS x FROM tile_boxes))"""


def csv_cells(documents: str) -> str:
    """Build the ``csv_header`` and ``csv_cells`` CTEs from (path, text) documents, skipping malformed CSV."""
    cell_pattern = r'("([^"]|"")*"|[^",\r\n]*)'
    return f"""csv_lines AS (
        SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS row_no
        FROM (SELECT path, regexp_extract_all(text, '("[^"]*"|[^"\\r\\n])+') AS lines
              FROM (SELECT path, regexp_replace(text, '^\\x{{FEFF}}', '') AS text FROM {documents})
              WHERE regexp_full_match(text, '{cell_pattern}((,|\\r?\\n){cell_pattern})*'))),
    csv_grid AS (
        SELECT path, row_no, width, place, CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"')
               ELSE raw END AS cell
        FROM (SELECT path, row_no, len(raws) AS width, unnest(raws) AS raw, generate_subscripts(raws, 1) AS place
              FROM (SELECT *, regexp_extract_all(line || ',', '{cell_pattern},', 1) AS raws FROM csv_lines))),
    csv_names AS (SELECT path, place, lower({trimmed("cell")}) AS column_name FROM csv_grid WHERE row_no = 0),
    csv_header AS (
        SELECT * FROM csv_names
        WHERE path IN (SELECT path FROM csv_grid GROUP BY path HAVING min(width) = max(width))
          AND path IN (SELECT path FROM csv_names GROUP BY path
                       HAVING count(DISTINCT nullif(column_name, '')) = count(*))),
    csv_cells AS (
        SELECT path, row_no, column_name, cell FROM csv_grid JOIN csv_header USING (path, place) WHERE row_no > 0)"""


LANDING_LOG = """
landing_log AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, resource ORDER BY collected_at, path) = 1 AS is_first
    FROM (SELECT path, split_part(path, '/', 1) AS collection, split_part(path, '/', 2) AS dataset,
                 split_part(path, '/', 3) AS organisation, sha256(content) AS resource,
                 octet_length(content) AS n_bytes, landed_at AS collected_at, content
          FROM landed_files
          WHERE regexp_full_match(path, '[^/]+/[^/]+/[^/]+/[^/_.][^/]*') AND octet_length(content) > 0))"""


def _cell(column_name: str) -> str:
    return f"max(cell) FILTER (column_name = '{column_name}')"


LANDED_RECORDS = f"""{LANDING_LOG},
texts AS (SELECT path, TRY(decode(content)) AS text FROM landing_log WHERE is_first),
{csv_cells("(SELECT * FROM texts WHERE path LIKE '%.csv')")},
json_lines AS (
    SELECT path, row_no, CASE WHEN json_valid(line) AND NOT regexp_matches(line,
           ',\\s*}}\\s*$') THEN line ELSE '[]' END AS line
    FROM (SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1) AS row_no
          FROM (SELECT path, list_filter(regexp_split_to_array(text, '\\r?\\n'), lambda l: l <> '') AS lines
                FROM texts WHERE path LIKE '%.jsonl'))),
json_rows AS (
    SELECT * FROM json_lines QUALIFY bool_and(
        json_type(line) = 'OBJECT' AND list_unique(json_keys(line)) = len(json_keys(line))
        AND list_has_all(['VARCHAR', 'NULL'], json_type(line, '$.*'))) OVER (PARTITION BY path)),
json_cells AS (
    SELECT path, row_no, unnest(json_keys(line)) AS column_name, unnest(json_extract_string(line, '$.*')) AS cell
    FROM json_rows),
landed_records AS (
    SELECT dataset, resource, row_no AS entry_number, organisation, {try_cast(trimmed("c.entity"), "integer")} AS entity,
           {try_cast(trimmed("c.entry_date"), "date")} AS entry_date, {FIELD_LIST}
    FROM (SELECT path, row_no, {", ".join(f"{_cell(name)} AS {name}" for name in ["entity", "entry_date", *FIELDS])}
          FROM (SELECT * FROM csv_cells WHERE path IN (SELECT path FROM csv_header WHERE column_name = 'entity')
                UNION ALL SELECT * FROM json_cells
                UNION ALL SELECT path, row_no, NULL, NULL FROM json_rows)
          GROUP BY path, row_no) c
    JOIN landing_log USING (path))"""
