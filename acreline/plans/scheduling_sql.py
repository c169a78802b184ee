"""DuckDB SQL equivalents of the scheduling jobs."""

from acreline.plans.catalog_sql import VISIBILITY
from acreline.plans.shared_sql import CATALOG, FETCHES, is_due, build_query, utc_date

EFFECTIVE_SETTINGS = build_query(
    CATALOG,
    """SELECT collection, CASE WHEN large_run THEN 16384 ELSE coalesce(cpu, 8192) END AS cpu,
              coalesce(memory, 32768) AS memory,
              CASE WHEN large_run THEN 16 ELSE coalesce(transformed_jobs, 8) END AS transformed_jobs,
              coalesce(dataset_jobs, 8) AS dataset_jobs, coalesce(transform_batch_size, 200) AS transform_batch_size,
              max_executors, coalesce(incremental_loading_override, false) AS incremental_loading_override,
              coalesce(regenerate_log_override, false) AS regenerate_log_override,
              coalesce(force_reprocessing, false) AS force_reprocessing,
              coalesce(schedule_rrule, 'FREQ=DAILY') AS schedule_rrule, coalesce(weight, 10) AS weight
       FROM (SELECT DISTINCT collection FROM collected) LEFT JOIN collection_settings USING (collection)""",
)

COLLECTION_RUN_ORDER = build_query(
    CATALOG,
    VISIBILITY,
    """SELECT env, collection,
              row_number() OVER (PARTITION BY env ORDER BY collection <> 'organisation', priority_rank NULLS LAST,
                                 CASE WHEN priority_rank IS NULL THEN kept END, list_no) AS run_order,
              env = 'production' OR coalesce(listed, false) AS selected
       FROM (SELECT env, collection, list(dataset ORDER BY member_no) AS kept, min(list_no) AS list_no
             FROM members GROUP BY ALL)
       LEFT JOIN collection_settings USING (collection)""",
)

RUN_CALENDAR = build_query(
    CATALOG,
    f"""SELECT collection, run_date, coalesce(s.schedule_rrule, 'FREQ=DAILY') AS schedule_rrule
        FROM (SELECT DISTINCT collection,
                     unnest(generate_series(DATE '2024-12-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS run_date
              FROM collected)
        LEFT JOIN collection_settings s USING (collection) WHERE {is_due("s.schedule_rrule", "run_date")}""",
)

FETCH_SCHEDULE_AUDIT = build_query(
    FETCHES,
    f"""SELECT collection, fetch_date, {is_due("schedule_rrule", "fetch_date", audited=True)} AS due,
               count(*) AS n_fetches, count(DISTINCT endpoint) AS n_endpoints
        FROM (SELECT *, {utc_date("fetched_at")} AS fetch_date FROM fetches)
        LEFT JOIN collection_settings USING (collection) GROUP BY ALL""",
)
