"""DuckDB SQL equivalents of the transform jobs."""

from acreline.plans.shared_sql import (
    CATALOG,
    DONE,
    FACTS,
    ISSUES,
    NEW_FACTS,
    NEW_ISSUES,
    outcomes_cte,
    build_query,
)


def _row_count_subquery(table: str) -> str:
    return f"(SELECT count(*) FROM {table} t WHERE t.dataset = r.dataset AND t.resource = r.resource)"


TRANSFORM_RESOURCES = build_query(
    outcomes_cte("source_records"), "SELECT * FROM outcomes"
)

FORCE_REPROCESS = build_query(
    DONE,
    FACTS,
    ISSUES,
    "redone AS (SELECT DISTINCT dataset, resource FROM source_records)",
    outcomes_cte("source_records"),
    NEW_FACTS,
    NEW_ISSUES,
    f"""SELECT *, {_row_count_subquery("redone")} > 0 AS reprocessed, {_row_count_subquery("done")} > 0 AS was_done,
               {_row_count_subquery("facts")} AS facts_before, {_row_count_subquery("issues")} AS issues_before,
               {_row_count_subquery("new_facts")} AS facts_after, {_row_count_subquery("new_issues")} AS issues_after
        FROM (FROM redone UNION SELECT dataset, resource FROM facts UNION SELECT dataset, resource FROM issues) r""",
)

RESUME_STOPPED_TRANSFORM = build_query(
    DONE,
    FACTS,
    ISSUES,
    """unfinished AS (
        SELECT dataset, resource, count(*) AS n_attempts, last(status ORDER BY started_at, run_id) AS last_status
        FROM transform_runs ANTI JOIN done USING (dataset, resource) GROUP BY ALL)""",
    "redone AS (SELECT dataset, resource FROM unfinished SEMI JOIN source_records USING (dataset, resource))",
    outcomes_cte("source_records SEMI JOIN redone USING (dataset, resource)"),
    NEW_FACTS,
    NEW_ISSUES,
    f"""SELECT *, {_row_count_subquery("facts")} + {_row_count_subquery("issues")} AS n_leftover,
               CASE WHEN {_row_count_subquery("redone")} > 0 THEN 'redone' ELSE 'no_records' END AS outcome,
               {_row_count_subquery("new_facts")} AS n_facts, {_row_count_subquery("new_issues")} AS n_issues
        FROM unfinished r""",
)

RECONCILE_TRANSFORM_LEDGER = build_query(
    DONE,
    "output AS (SELECT dataset, resource FROM fact_store UNION ALL SELECT dataset, resource FROM issue_store)",
    """SELECT dataset, resource, problem, count(*) AS n_rows FROM (
           SELECT dataset, resource, 'output_without_done' AS problem
           FROM output ANTI JOIN done USING (dataset, resource)
           UNION ALL SELECT dataset, resource, 'done_without_output'
                     FROM transform_runs ANTI JOIN output USING (dataset, resource) WHERE status = 'done'
           UNION ALL SELECT dataset, resource, 'not_in_log'
                     FROM transform_runs ANTI JOIN (FROM fetch_log WHERE status = 200) USING (dataset, resource)
           UNION ALL SELECT dataset, resource, 'repeated_output'
                     FROM (FROM fact_store EXCEPT ALL SELECT DISTINCT * FROM fact_store)
           UNION ALL SELECT dataset, resource, 'repeated_output'
                     FROM (FROM issue_store EXCEPT ALL SELECT DISTINCT * FROM issue_store))
       GROUP BY ALL""",
)

PUBLISHED_ENTITY_COUNTS = build_query(
    CATALOG,
    outcomes_cte("source_records"),
    """SELECT collection, count(DISTINCT dataset) AS n_datasets, count(DISTINCT (dataset, entity)) AS n_entities
       FROM outcomes JOIN collected USING (dataset)
       WHERE outcome = 'fact' AND environment IN ('production', 'staging') GROUP BY collection""",
)

FOLD_FACT_STORE = build_query(
    "won AS (SELECT dataset, resource, max(batch_id) AS batch_id FROM batch_runs WHERE status = 'done' GROUP BY ALL)",
    *[
        f"""{kind}s AS (
            SELECT * FROM {kind}_store ANTI JOIN won USING (dataset, resource) UNION BY NAME
            SELECT * EXCLUDE (batch_id) FROM batch_{kind}s SEMI JOIN won USING (dataset, resource, batch_id))"""
        for kind in ("fact", "issue")
    ],
    "runs AS (SELECT dataset, resource FROM transform_runs UNION ALL SELECT dataset, resource FROM batch_runs)",
    "sizes AS (SELECT dataset, resource, sum(length(value))::BIGINT AS size FROM facts GROUP BY ALL)",
    f"""SELECT r.*, batch_id, {_row_count_subquery("facts")} AS n_facts, {_row_count_subquery("issues")} AS n_issues,
               coalesce(size, 0) AS n_chars, {_row_count_subquery("runs")} AS n_runs
        FROM (FROM runs UNION SELECT dataset, resource FROM facts UNION SELECT dataset, resource FROM issues) r
        LEFT JOIN won USING (dataset, resource) LEFT JOIN sizes USING (dataset, resource)""",
)
