"""DuckDB reference queries for the batching jobs."""

from acreline.plans.shared_sql import CATALOG, FETCHES, FORCED, build_query

_PENDING = """
pending AS (
    SELECT collection, dataset, resource,
           CASE WHEN count(run_id) = 0 THEN 'new' WHEN bool_or(status = 'done') THEN 'forced'
                ELSE 'retry' END AS reason,
           first_seen, count(run_id) AS n_attempts
    FROM (SELECT collection, dataset, resource, min(fetched_at) AS first_seen FROM fetches WHERE ok GROUP BY ALL)
    LEFT JOIN transform_runs USING (dataset, resource)
    GROUP BY collection, dataset, resource, first_seen
    HAVING reason <> 'forced' OR collection IN (FROM forced))"""

_STATES = """
documents AS (
    SELECT path, document -> 'transform_count_by_dataset' AS counts,
           json_type(document) = 'OBJECT' AND coalesce(json_type(counts), 'NULL') IN ('NULL', 'OBJECT')
           AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], coalesce(json_type(counts, '$.*'), [])) AS sound
    FROM (SELECT path, CASE WHEN json_valid(content) THEN content ELSE '[]' END AS document FROM state_files)),
states AS (
    SELECT dataset, collection,
           CASE WHEN path IS NULL THEN 'missing' WHEN sound THEN 'ok' ELSE 'malformed' END AS state_status,
           CASE WHEN sound THEN coalesce(TRY_CAST(counts AS MAP(VARCHAR, BIGINT))[dataset], 0) END AS transform_count
    FROM collected LEFT JOIN documents ON path = collection || '-collection/state.json')"""

PENDING_RESOURCES = build_query(FETCHES, FORCED, _PENDING, "SELECT * FROM pending")

WRITE_COLLECTION_STATE = build_query(
    FETCHES,
    FORCED,
    _PENDING,
    """SELECT collection, dataset, count(resource) AS transform_count,
              collection || '-collection/state.json' AS state_path
       FROM (SELECT DISTINCT collection, dataset FROM fetch_log) LEFT JOIN pending USING (collection, dataset)
       GROUP BY ALL""",
)

STATE_COUNTS = build_query(CATALOG, _STATES, "SELECT * FROM states")

PLAN_TRANSFORM_BATCHES = build_query(
    CATALOG,
    _STATES,
    """SELECT collection, dataset, batch_offset // size AS batch_no, batch_offset, size AS batch_limit
       FROM (SELECT collection, dataset, coalesce(transform_batch_size, 200) AS size,
                    unnest(range(0, transform_count, size)) AS batch_offset
             FROM states SEMI JOIN production USING (dataset) LEFT JOIN collection_settings USING (collection)
             WHERE size >= 1)""",
)

ASSIGN_RESOURCE_BATCHES = build_query(
    FETCHES,
    FORCED,
    _PENDING,
    """SELECT collection, dataset, resource, place, CASE WHEN size >= 1 THEN place // size END AS batch_no
       FROM (SELECT *, row_number() OVER (PARTITION BY collection, dataset ORDER BY first_seen, resource) - 1 AS place,
                    coalesce(transform_batch_size, 200) AS size
             FROM pending LEFT JOIN collection_settings USING (collection))""",
)

BALANCE_TRANSFORM_BATCHES = build_query(
    FETCHES,
    FORCED,
    _PENDING,
    """packed AS (
        SELECT *, row_number() OVER w - 1 AS place,
               (sum(greatest(size, 0)) OVER w - greatest(size, 0)) // 262144 AS pack
        FROM pending JOIN (SELECT collection, dataset, resource, max(n_bytes) AS size FROM fetches WHERE ok
                           GROUP BY ALL)
        USING (collection, dataset, resource)
        WINDOW w AS (PARTITION BY collection, dataset ORDER BY first_seen, resource))""",
    """SELECT collection, dataset, row_number() OVER (PARTITION BY collection, dataset ORDER BY pack) - 1 AS batch_no,
              min(place) AS batch_offset, count(*) AS batch_limit, coalesce(sum(size), 0)::BIGINT AS n_bytes
       FROM packed GROUP BY collection, dataset, pack""",
)

SLICE_TRANSFORM_BATCH = build_query(
    FETCHES,
    """SELECT dataset, resource, row_number() OVER (PARTITION BY dataset ORDER BY first_seen, resource) - 1 AS place,
              first_seen
       FROM (SELECT dataset, resource, min(fetched_at) AS first_seen FROM fetches WHERE ok GROUP BY ALL)
       QUALIFY place BETWEEN 50 AND 99""",
)
