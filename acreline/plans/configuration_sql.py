"""DuckDB reference queries for the configuration jobs."""

from acreline.model import FIELD_TYPES
from acreline.plans.shared_sql import (
    csv_cells,
    outcomes_cte,
    build_query,
    trimmed,
    try_cast,
)

_CONFIG_CELLS = csv_cells(r"""(SELECT path, content AS text FROM config_files
         WHERE regexp_full_match(path, '[^/]+-collection/config/[^/]+/[^/]+\.csv'))""")


def _cell(column_name: str) -> str:
    return trimmed(f"max(cell) FILTER (column_name = '{column_name}')")


LOAD_CONFIGURATION = build_query(
    _CONFIG_CELLS,
    """SELECT split_part(path, '/', 3) AS table_name, split_part(path, '/', 1)[:-12] AS collection, path, row_no,
              column_name, cell AS value
       FROM csv_cells WHERE cell <> ''""",
)

ASSIGN_ENTITY_NUMBERS = build_query(
    _CONFIG_CELLS,
    f"""lookup_rows AS (
        SELECT {_cell("dataset")} AS dataset, {_cell("organisation")} AS organisation,
               {_cell("reference")} AS reference, {_cell("entity")} AS number
        FROM csv_cells WHERE split_part(path, '/', 3) = 'lookup' GROUP BY path, row_no)""",
    f"""lookups AS (
        SELECT dataset, organisation, reference, list_distinct(list({try_cast("number", "integer")})) AS numbers
        FROM lookup_rows WHERE dataset <> '' AND organisation <> '' AND reference <> '' GROUP BY ALL)""",
    f"""SELECT dataset, resource, entry_number, organisation, reference, coalesce(len(numbers), 0) AS n_candidates,
               CASE n_candidates WHEN 0 THEN 'unknown' WHEN 1 THEN 'assigned' ELSE 'ambiguous' END AS outcome,
               CASE n_candidates WHEN 1 THEN numbers[1] END AS entity
        FROM (SELECT * REPLACE ({trimmed("reference")} AS reference)
              FROM (SELECT DISTINCT * FROM source_records WHERE entity IS NULL))
        LEFT JOIN lookups USING (dataset, organisation, reference)""",
)

_IS_VALID = " ".join(
    f"WHEN '{name}' THEN ({try_cast('value', field_type)}) IS NOT NULL"
    for name, field_type in FIELD_TYPES.items()
)

APPLY_PATCHES = build_query(
    csv_cells(
        r"""(SELECT origin || path AS path, content AS text
             FROM (SELECT *, 'c' AS origin FROM config_files UNION ALL SELECT *, 'p' FROM patch_files) f
             WHERE regexp_full_match(f.path, '[^/]+-collection/config/patch/[^/]+\.csv'))"""
    ),
    f"""patches AS (
        FROM (SELECT {_cell("dataset")} AS dataset, {_cell("field")} AS field, {_cell("pattern")} AS pattern,
                     {_cell("replacement")} AS replacement, path[2:] AS patch_path, row_no AS patch_row_no
              FROM csv_cells GROUP BY path, row_no)
        WHERE dataset <> '' QUALIFY row_number() OVER (PARTITION BY dataset, field, pattern
            ORDER BY patch_path DESC, patch_row_no DESC, replacement DESC NULLS LAST) = 1)""",
    outcomes_cte("source_records"),
    f"""SELECT * REPLACE (CASE WHEN value IS NULL THEN 'missing' WHEN CASE field {_IS_VALID} END THEN 'fact'
                              ELSE 'invalid' END AS outcome)
        FROM (SELECT o.* REPLACE (if(pattern IS NULL, value, nullif(replacement, '')) AS value), pattern AS original,
                     patch_path, patch_row_no
              FROM outcomes o
              LEFT JOIN patches p ON o.dataset = p.dataset AND o.field = p.field AND value = pattern)""",
)

ENDPOINT_CONFIGURATION_AUDIT = build_query(
    _CONFIG_CELLS,
    f"""definitions AS (
        SELECT DISTINCT {try_cast("number", "integer")} AS endpoint, nullif(COLUMNS(['dataset', 'organisation']), '')
        FROM (SELECT {_cell("endpoint")} AS number, {_cell("dataset")} AS dataset,
                     {_cell("organisation")} AS organisation
              FROM csv_cells WHERE split_part(path, '/', 3) = 'endpoint' GROUP BY path, row_no)
        WHERE endpoint IS NOT NULL)""",
    """latest AS (
        FROM fetch_log
        QUALIFY row_number() OVER (PARTITION BY endpoint ORDER BY fetched_at DESC, fetch_id DESC) = 1)""",
    """SELECT endpoint, count(d.endpoint) AS n_definitions,
              CASE n_definitions WHEN 1 THEN max(d.dataset) END AS configured_dataset,
              CASE n_definitions WHEN 1 THEN max(d.organisation) END AS configured_organisation,
              l.dataset AS fetched_dataset, l.organisation AS fetched_organisation, fetched_at AS last_fetched_at,
              CASE WHEN n_definitions = 0 THEN 'unconfigured' WHEN n_definitions > 1 THEN 'contradictory'
                   WHEN fetched_at IS NULL THEN 'never_fetched'
                   WHEN configured_dataset IS DISTINCT FROM l.dataset
                        OR configured_organisation IS DISTINCT FROM l.organisation THEN 'mismatched'
                   ELSE 'ok' END AS verdict
       FROM definitions d FULL JOIN latest l USING (endpoint)
       GROUP BY endpoint, l.dataset, l.organisation, fetched_at""",
)
