"""DuckDB SQL equivalents of the task and quality jobs."""

from acreline.plans.shared_sql import (
    CATALOG,
    DONE,
    ENTITIES,
    FETCHES,
    ISSUES,
    PREVIOUS_BUILD,
    QUALITY,
    ROW_COUNTS,
    STORED_ROWS,
    build_query,
)

ORGANISATIONS = """
organisations AS (
    SELECT * FROM organisation_rows QUALIFY row_no = max(row_no) OVER (PARTITION BY organisation))"""


def _open_tasks_subquery(count_column: str, cutoff: str) -> str:
    return f"""(
        SELECT dataset, organisation, field, issue_type, count(*) AS {count_column} FROM issues SEMI JOIN (
            SELECT * FROM fetch_log SEMI JOIN done USING (dataset, resource) WHERE status = 200 AND fetched_at < {cutoff}
            QUALIFY row_number() OVER (PARTITION BY endpoint, dataset ORDER BY fetched_at DESC, fetch_id DESC) = 1
        ) USING (dataset, resource) GROUP BY ALL)"""


ASSEMBLE_TASKS = build_query(
    ISSUES,
    """SELECT dataset, organisation, field, issue_type,
              sha256(json_merge_patch('{}', json_object(
                  'dataset', dataset, 'organisation', organisation, 'field', field, 'issue_type',
                  issue_type))) AS task_id,
              count(*) AS n_issues, count(DISTINCT resource) AS n_resources, count(DISTINCT entity) AS n_entities,
              min(collected_at) AS first_seen, max(collected_at) AS last_seen
       FROM issues GROUP BY ALL""",
)

MERGE_TASK_TABLE = build_query(
    DONE,
    ISSUES,
    f"""SELECT dataset, organisation, field, issue_type, coalesce(max(a), 0) AS n_before,
               coalesce(max(b), 0) AS n_after,
               CASE WHEN n_before = 0 THEN 'inserted' WHEN n_after = 0 THEN 'deleted'
                    WHEN n_before <> n_after THEN 'updated' ELSE 'unchanged' END AS change_type
        FROM ({_open_tasks_subquery("a", PREVIOUS_BUILD)}
              UNION ALL BY NAME {_open_tasks_subquery("b", "TIMESTAMPTZ '2025-03-03 00:00:00+00'")})
        GROUP BY dataset, organisation, field, issue_type""",
)

PROVISION_QUALITY = build_query(
    CATALOG,
    STORED_ROWS,
    ENTITIES,
    f"""SELECT dataset, organisation, count(DISTINCT entity) FILTER (is_fact) AS n_entities,
               (SELECT count(*) FROM entities e
                WHERE e.dataset = s.dataset AND e.organisation IS NOT DISTINCT FROM s.organisation) AS n_owned,
               {ROW_COUNTS}, {QUALITY}
        FROM stored s SEMI JOIN production USING (dataset) GROUP BY dataset, organisation""",
)

QUALITY_REPORT = build_query(
    CATALOG,
    STORED_ROWS,
    f"""SELECT CASE grouping(collection, dataset) WHEN 0 THEN 'dataset' WHEN 1 THEN 'collection' ELSE 'all' END
                   AS report_level,
               collection, dataset, count(DISTINCT organisation) AS n_providers, {ROW_COUNTS}, {QUALITY}
        FROM stored JOIN production USING (dataset) GROUP BY ROLLUP (collection, dataset)""",
)

BUILD_PERFORMANCE_DATASET = build_query(
    FETCHES,
    STORED_ROWS,
    """aged AS (
        SELECT *, row_number() OVER (
            PARTITION BY dataset, organisation, endpoint ORDER BY fetched_at DESC, fetch_id DESC) AS age
        FROM fetches)""",
    """judged AS (
        SELECT DISTINCT dataset, organisation AS provider, resource
        FROM aged SEMI JOIN stored USING (dataset, resource) WHERE ok
        QUALIFY age = min(age) OVER (PARTITION BY dataset, organisation, endpoint))""",
    f"""SELECT p.*, count(DISTINCT j.resource) AS n_resources, {ROW_COUNTS}, {QUALITY}
        FROM (SELECT dataset, organisation, count(DISTINCT endpoint) AS n_endpoints,
                     count(*) FILTER (age = 1 AND NOT ok) AS n_failing, count(*) FILTER (ok) / count(*) AS success_rate,
                     max(fetched_at) FILTER (ok) AS last_success_at
              FROM aged GROUP BY ALL) p
        LEFT JOIN judged j ON j.dataset = p.dataset AND j.provider IS NOT DISTINCT FROM p.organisation
        LEFT JOIN stored s ON s.dataset = j.dataset AND s.resource = j.resource
        GROUP BY p.dataset, p.organisation, n_endpoints, n_failing, success_rate, last_success_at""",
)

ORGANISATION_QUALITY_ROLLUP = build_query(
    ORGANISATIONS,
    STORED_ROWS,
    "named AS (SELECT * FROM organisations WHERE organisation <> '')",
    """families AS (
        SELECT organisation AS head, organisation FROM named
        UNION SELECT head, n.organisation FROM families f JOIN named n ON n.parent = f.organisation)""",
    f"""SELECT head AS organisation, count(DISTINCT f.organisation) AS n_family, {ROW_COUNTS}, {QUALITY}
        FROM families f LEFT JOIN stored USING (organisation) GROUP BY head""",
)

TOP_TASKS_PER_ORGANISATION = build_query(
    ORGANISATIONS,
    ISSUES,
    """SELECT organisation,
              row_number() OVER (PARTITION BY organisation ORDER BY n_issues DESC, t.dataset, field, issue_type)::INT
                  AS task_rank,
              name AS organisation_name, t.dataset, field, issue_type, n_issues,
              n_issues / sum(n_issues) OVER (PARTITION BY organisation) AS issue_share
       FROM (SELECT dataset, organisation, field, issue_type, count(*) AS n_issues FROM issues
             WHERE organisation IS NOT NULL GROUP BY ALL) t
       LEFT JOIN organisations USING (organisation) QUALIFY task_rank <= 3""",
)

FREQUENT_INVALID_VALUES = build_query(
    ISSUES,
    """SELECT field, value, count(*) AS approx_count, (sum(count(*)) OVER (PARTITION BY field))::BIGINT AS n_field
       FROM issues WHERE issue_type = 'invalid' AND value IS NOT NULL GROUP BY field, value
       QUALIFY approx_count * 50 >= n_field""",
)
