"""DuckDB reference queries for the resource collection jobs."""

from acreline.model import FIELDS
from acreline.plans.shared_sql import FETCHES, LANDED_RECORDS, LANDING_LOG, build_query

COLLECT_RESOURCES = build_query(
    LANDING_LOG, "SELECT * EXCLUDE (content) FROM landing_log"
)

READ_RESOURCE_RECORDS = build_query(LANDED_RECORDS, "SELECT * FROM landed_records")

DISTINCT_RECORD_FIELDS = build_query(
    LANDED_RECORDS,
    f"""SELECT dataset, column_name, count(DISTINCT resource) AS n_resources,
               count(DISTINCT organisation) AS n_organisations,
               column_name IN {("entity", "entry_date", *FIELDS)} AS is_known
        FROM (SELECT path, column_name FROM csv_header UNION SELECT path, column_name FROM json_cells)
        JOIN landing_log USING (path) GROUP BY dataset, column_name""",
)

REGENERATE_RESOURCE_LOG = build_query(
    FETCHES,
    """SELECT dataset, resource, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS times_seen,
              count(DISTINCT endpoint) AS n_endpoints, max(n_bytes) AS n_bytes, bool_or(age = 1) AS is_active
       FROM (SELECT *, row_number() OVER (PARTITION BY endpoint, dataset ORDER BY fetched_at DESC, fetch_id DESC) AS age
             FROM fetches WHERE ok)
       GROUP BY dataset, resource""",
)

ENDPOINT_OUTAGES = build_query(
    FETCHES,
    """SELECT first(fetch_id ORDER BY place) AS first_fetch_id, endpoint, min(fetched_at) AS started_at,
              first(status ORDER BY place) AS first_status, max(fetched_at) AS last_failed_at, count(*) AS n_failures,
              last(next_at ORDER BY place) AS recovered_at
       FROM (SELECT *, row_number() OVER w AS place, sum(ok::INT) OVER w AS successes,
                    lead(fetched_at) OVER w AS next_at
             FROM fetches WINDOW w AS (PARTITION BY endpoint ORDER BY fetched_at, fetch_id))
       WHERE NOT ok GROUP BY endpoint, successes""",
)

RESOURCE_VERSION_DIFF = build_query(
    FETCHES,
    """contents AS (
        SELECT dataset, resource, entity, list_sort(list(DISTINCT [field, value])) AS content
        FROM fact_store GROUP BY ALL)""",
    "sizes AS (SELECT dataset, resource, count(*) AS n FROM contents GROUP BY ALL)",
    """switches AS (
        SELECT fetch_id, endpoint, dataset,
               lag(resource) OVER (PARTITION BY endpoint, dataset ORDER BY fetched_at, fetch_id) AS old_resource,
               resource AS new_resource
        FROM fetches WHERE ok QUALIFY old_resource <> new_resource)""",
    """SELECT s.*, any_value(z.n) - count(b.entity) AS n_added, count(*) - count(b.entity) AS n_removed,
              count(*) FILTER (a.content <> b.content) AS n_changed, count(*) FILTER (a.content = b.content) AS n_same
       FROM switches s
       JOIN sizes z ON z.dataset = s.dataset AND z.resource = new_resource
       JOIN contents a ON a.dataset = s.dataset AND a.resource = old_resource
       LEFT JOIN contents b ON b.dataset = s.dataset AND b.resource = new_resource AND b.entity = a.entity
       GROUP BY ALL""",
)
