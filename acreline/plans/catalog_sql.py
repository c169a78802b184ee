"""DuckDB reference queries for the catalog jobs."""

from acreline.plans.shared_sql import CATALOG, build_query

VISIBILITY = """
visibility AS (
    SELECT *, coalesce(environment = 'production' OR (environment = 'staging' AND env <> 'production')
                       OR (environment = 'development' AND env = 'development'), false) AS available
    FROM (SELECT *, unnest(['development', 'staging', 'production']) AS env FROM datasets)),
members AS (
    SELECT env, dataset, collection, row_number() OVER (PARTITION BY env, collection ORDER BY first_row) AS member_no,
           row_number() OVER (PARTITION BY env ORDER BY starts_at, first_row) AS list_no
    FROM visibility JOIN (SELECT collection, min(first_row) AS starts_at FROM collected GROUP BY ALL) USING (collection)
    WHERE available)"""

DATASET_VISIBILITY = build_query(
    CATALOG, VISIBILITY, "SELECT dataset, env, environment, available FROM visibility"
)

GEOGRAPHY_DATASETS = build_query(
    CATALOG,
    """SELECT dataset, nullif(d.collection, '') AS collection, realm IS NOT DISTINCT FROM 'dataset' AS in_dataset_realm,
              coalesce(d.collection <> '', false) AS can_tile
       FROM datasets d WHERE typology = 'geography'""",
)

GROUP_COLLECTIONS = build_query(
    CATALOG,
    """SELECT collection, string_agg(dataset, ',' ORDER BY c.first_row) AS datasets, count(*) AS n_datasets,
              min(c.first_row) AS first_row
       FROM collected c GROUP BY collection""",
)

VISIBLE_COLLECTION_MEMBERS = build_query(CATALOG, VISIBILITY, "SELECT * FROM members")

LOADABLE_DATASET_PATHS = build_query(
    CATALOG,
    """SELECT *, collection || '-collection/dataset/' || dataset || '.sqlite3' AS dataset_path,
              collection || '-collection/state.json' AS state_path
       FROM (SELECT dataset, false AS is_extra,
                    CASE dataset WHEN 'consolidated' THEN 'consolidated-builder' ELSE collection END AS collection
             FROM collected UNION ALL SELECT 'consolidated', true, 'consolidated-builder')""",
)
