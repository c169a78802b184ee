"""DuckDB SQL equivalents of the end-to-end pipeline runs."""

from acreline.plans.shared_sql import (
    CATALOG,
    DONE,
    FORCED,
    LANDED_RECORDS,
    NEW_FACTS,
    NEW_ISSUES,
    TYPED_FIELDS,
    entities_cte,
    is_due,
    is_geometry,
    outcomes_cte,
    build_query,
    tiles_cte,
)

_ALL_RECORDS = "FROM source_records UNION ALL BY NAME FROM landed_records"


def _run_ctes(
    datasets_query: str, records_query: str, forced: str = "collection IN (FROM forced)"
) -> list[str]:
    """Build the CTEs for a run over the datasets selected by ``datasets_query``, ending with ``entities``."""
    return [
        CATALOG,
        DONE,
        FORCED,
        LANDED_RECORDS,
        f"taken AS ({datasets_query})",
        f"records AS ({records_query})",
        f"""redone AS (
            SELECT DISTINCT dataset, resource FROM records JOIN taken USING (dataset)
            LEFT JOIN done USING (dataset, resource) WHERE done.resource IS NULL OR {forced})""",
        outcomes_cte("records SEMI JOIN redone USING (dataset, resource)"),
        NEW_FACTS,
        entities_cte("entities", "new_facts"),
    ]


def _row_count_subquery(table: str, condition: str = "true") -> str:
    return f"(SELECT count(*) FROM {table} t WHERE t.dataset = taken.dataset AND {condition})"


_DATASET_COUNTS = f"""
    SELECT dataset, collection, {_row_count_subquery("redone")} AS n_transformed, {_row_count_subquery("new_facts")} AS n_facts,
           {_row_count_subquery("new_issues")} AS n_issues, {_row_count_subquery("entities")} AS n_entities,
           CASE WHEN typology = 'geography' THEN {_row_count_subquery("entities", is_geometry("geometry"))}
                ELSE 0 END AS n_features
    FROM taken"""

_DUE_TONIGHT = is_due("schedule_rrule", "DATE '2025-03-03'")

NIGHTLY_RUN = build_query(
    *_run_ctes(
        f"FROM production LEFT JOIN collection_settings USING (collection) WHERE {_DUE_TONIGHT}",
        _ALL_RECORDS,
    ),
    NEW_ISSUES,
    _DATASET_COUNTS,
)

MANUAL_FULL_RUN = build_query(
    *_run_ctes(
        "FROM collected WHERE environment IN ('production', 'staging')", _ALL_RECORDS
    ),
    NEW_ISSUES,
    f"""SELECT collection, count(*) AS n_datasets, count(*) FILTER (h.n_entities > 0) AS n_published,
               sum(n_transformed)::BIGINT AS n_transformed, sum(n_facts)::BIGINT AS n_facts,
               sum(n_issues)::BIGINT AS n_issues, sum(n_entities)::BIGINT AS n_entities
        FROM ({_DATASET_COUNTS}) h GROUP BY collection""",
)

COLLECTION_RUN_DATABASE = build_query(
    *_run_ctes("FROM production", "FROM landed_records", forced="false"),
    f"""SELECT dataset, entity, collection, organisation, entry_date, {TYPED_FIELDS},
               EXISTS (FROM outcomes o WHERE o.dataset = e.dataset AND o.entity = e.entity AND outcome = 'fact')
                   AS refreshed
        FROM entities e JOIN taken USING (dataset)""",
)

COLLECTION_RUN_COLUMNAR = build_query(
    *_run_ctes("FROM production", "FROM landed_records"),
    tiles_cte("entities"),
    """accepted AS (
        SELECT path FROM csv_header WHERE column_name = 'entity'
        UNION SELECT path FROM texts WHERE path LIKE '%.jsonl' AND text IS NOT NULL
        EXCEPT (SELECT path FROM json_lines EXCEPT SELECT path FROM json_rows))""",
    f"""SELECT dataset, collection, {_row_count_subquery("landing_log")} AS n_files,
               {_row_count_subquery("landing_log", "is_first AND path NOT IN (FROM accepted)")} AS n_rejected,
               {_row_count_subquery("redone")} AS n_transformed, {_row_count_subquery("entities")} AS n_entities,
               CASE WHEN skip_package THEN 0 ELSE {_row_count_subquery("entities")} END AS n_packaged,
               {_row_count_subquery("(SELECT DISTINCT dataset, z, x, y FROM tiles)")} AS n_tiles
        FROM taken LEFT JOIN collection_settings USING (collection)""",
)
