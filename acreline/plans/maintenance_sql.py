"""DuckDB SQL equivalents of the maintenance jobs."""

from acreline.plans.shared_sql import CATALOG, build_query

_OBJECTS = """
objects AS (
    SELECT DISTINCT *, split_part(path, '/', 2) AS table_name, regexp_replace(path, '/[^/]*$', '') AS folder,
           path LIKE '%.parquet' AND NOT regexp_matches(path, '/[/_.]') AS is_data,
           bool_or(regexp_matches(path, '^tables/[^/]+/_log/')) OVER (PARTITION BY table_name) AS versioned
    FROM storage_files WHERE regexp_matches(path, '^tables/[^/]+/')),
expired AS (
    SELECT object_id, table_name, path, n_bytes, superseded_at FROM objects
    WHERE versioned AND is_data AND superseded_at < TIMESTAMPTZ '2025-02-23 13:00:00+00'
      AND path NOT IN (SELECT path FROM objects WHERE is_live)),
small AS (
    SELECT * FROM objects WHERE is_data AND is_live AND n_bytes < 33554432
    QUALIFY count(*) OVER (PARTITION BY folder) > 1)"""

DISCOVER_TABLES = build_query(
    _OBJECTS,
    """SELECT table_name, versioned, count(*) FILTER (is_data) AS n_files,
              coalesce(sum(o.n_bytes) FILTER (is_data), 0)::BIGINT AS n_bytes,
              count(*) FILTER (is_data AND is_live) AS n_live,
              coalesce(sum(o.n_bytes) FILTER (is_data AND is_live), 0)::BIGINT AS live_bytes,
              count(*) FILTER (is_data AND is_live AND o.n_bytes < 33554432) AS n_small
       FROM objects o GROUP BY ALL""",
)

EXPIRED_FILES = build_query(_OBJECTS, "SELECT * FROM expired")

# The compaction plan without group_no, since many different groupings are valid.
FILES_TO_COMPACT = build_query(_OBJECTS, "SELECT object_id, folder, n_bytes FROM small")

MAINTAIN_TABLES = build_query(
    _OBJECTS,
    """folders AS (
        SELECT table_name, count(*) AS n, sum(n_bytes) AS bytes, greatest((bytes + 134217727) // 134217728, 1) AS made
        FROM small GROUP BY table_name, folder)""",
    """SELECT table_name, n_live, coalesce(r.n, 0)::BIGINT AS n_rewritten,
              coalesce(r.bytes, 0)::BIGINT AS bytes_rewritten,
              (n_live - coalesce(r.n - r.made, 0))::BIGINT AS n_live_after, coalesce(e.n, 0) AS n_expired,
              coalesce(e.bytes, 0)::BIGINT AS bytes_expired
       FROM (SELECT table_name, count(*) FILTER (is_data AND is_live) AS n_live FROM objects WHERE versioned
             GROUP BY ALL)
       LEFT JOIN (SELECT table_name, sum(n) AS n, sum(bytes) AS bytes, sum(made) AS made FROM folders GROUP BY ALL) r
           USING (table_name)
       LEFT JOIN (SELECT table_name, count(*) AS n, sum(n_bytes) AS bytes FROM expired GROUP BY ALL) e
           USING (table_name)""",
)

ARTIFACT_AUDIT = build_query(
    CATALOG,
    """SELECT path, dataset, modified_at, coalesce(n, 0) AS n_versions, last_collected_at,
              CASE WHEN dataset IS NULL THEN 'stray' WHEN n IS NULL THEN 'missing'
                   WHEN modified_at < last_collected_at THEN 'stale' ELSE 'fresh' END AS verdict
       FROM (SELECT collection || '-collection/dataset/' || dataset || '.sqlite3' AS path, dataset,
                    max(collected_at) AS last_collected_at
             FROM production LEFT JOIN fact_store USING (dataset) GROUP BY ALL)
       FULL JOIN (SELECT path, max(modified_at) AS modified_at, count(DISTINCT object_id) AS n
                  FROM storage_files WHERE path LIKE '%.sqlite3' GROUP BY ALL) USING (path)""",
)
