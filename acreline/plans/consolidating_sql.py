"""DuckDB reference queries for the cross-dataset consolidation jobs."""

from acreline.plans.quality_sql import ASSEMBLE_TASKS, PROVISION_QUALITY, QUALITY_REPORT
from acreline.plans.shared_sql import CATALOG, FETCHES, ISSUES, build_query

_CONSOLIDATED = """
consolidated AS (
    SELECT 'log' AS table_name, collection, dataset, resource, fetched_at AS time FROM fetches
    UNION ALL SELECT 'resource', collection, dataset, resource, min(fetched_at) FROM fetches WHERE ok GROUP BY ALL
    UNION ALL SELECT 'issue', collection, dataset, resource, collected_at FROM issues JOIN collected USING (dataset))"""

CONSOLIDATE_COLLECTIONS = build_query(
    CATALOG,
    FETCHES,
    ISSUES,
    _CONSOLIDATED,
    """SELECT table_name, collection, count(*) AS n_rows, count(DISTINCT dataset) AS n_datasets,
              count(DISTINCT resource) AS n_resources, min(time) AS first_at, max(time) AS last_at
       FROM consolidated GROUP BY ALL""",
)

_COUNTED_TABLES = [
    ("log", "NULL", "consolidated c WHERE c.table_name = 'log'"),
    ("resource", "NULL", "consolidated c WHERE c.table_name = 'resource'"),
    ("issue", "count(*)", "consolidated c WHERE c.table_name = 'issue'"),
    ("task", "coalesce(sum(n_issues), 0)", f"({ASSEMBLE_TASKS})"),
    ("provision_quality", "coalesce(sum(n_issues), 0)", f"({PROVISION_QUALITY})"),
    ("report", "max(n_issues)", f"({QUALITY_REPORT})"),
]

BUILD_ACROSS_DATASETS = build_query(
    CATALOG,
    FETCHES,
    ISSUES,
    _CONSOLIDATED,
    " UNION ALL ".join(
        f"""SELECT '{table_name}' AS table_name, count(*) AS n_rows, count(DISTINCT dataset) AS n_datasets,
                   {issue_count_expr}::BIGINT AS n_issues FROM {from_clause}"""
        for table_name, issue_count_expr, from_clause in _COUNTED_TABLES
    ),
)
