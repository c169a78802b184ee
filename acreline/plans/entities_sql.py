"""DuckDB SQL equivalents of the entity provenance and analysis jobs."""

from acreline.model import FIELDS
from acreline.plans.shared_sql import (
    CURRENT_FACTS,
    PREVIOUS_FACTS,
    PREVIOUS_BUILD,
    LATEST_FACT_FIRST,
    entities_cte,
    build_query,
    try_cast,
)

FACT_PROVENANCE = build_query(
    CURRENT_FACTS,
    """SELECT dataset, entity, field, f.value, count(DISTINCT f.resource) AS n_resources,
              count(DISTINCT f.organisation) AS n_organisations,
              first(f.resource ORDER BY f.collected_at, f.resource) AS first_resource,
              min(f.collected_at) AS first_collected_at, max(f.collected_at) AS last_collected_at,
              bool_or(f.value = c.value) AS is_current
       FROM fact_store f JOIN current c USING (dataset, entity, field) GROUP BY ALL""",
)

ENTITY_FIELD_HISTORY = build_query(
    f"""days AS (
        SELECT dataset, entity, field, entry_date, first(value ORDER BY {LATEST_FACT_FIRST}, value DESC) AS value
        FROM fact_store WHERE entry_date IS NOT NULL GROUP BY ALL)""",
    """starts AS (
        SELECT * FROM days
        QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY dataset, entity, field ORDER BY entry_date))""",
    """SELECT dataset, entity, field, row_number() OVER w AS version_no, value, entry_date AS valid_from,
              lead(entry_date) OVER w AS valid_to
       FROM starts WINDOW w AS (PARTITION BY dataset, entity, field ORDER BY entry_date)""",
)

ENTITIES_AT_BUILD = build_query(
    entities_cte(
        "entities", f"(SELECT * FROM fact_store WHERE collected_at < {PREVIOUS_BUILD})"
    ),
    "SELECT * FROM entities",
)

ENTITY_CHANGE_FEED = build_query(
    CURRENT_FACTS,
    PREVIOUS_FACTS,
    """SELECT dataset, entity, field, e.value AS old_value, c.value AS new_value, c.resource,
              CASE WHEN NOT EXISTS (FROM earlier k WHERE k.dataset = c.dataset AND k.entity = c.entity)
                   THEN 'new_entity'
                   WHEN e.value IS NULL THEN 'new_field' ELSE 'changed' END AS change_type
       FROM current c LEFT JOIN earlier e USING (dataset, entity, field) WHERE e.value IS DISTINCT FROM c.value""",
)

PROVIDER_CONFLICTS = build_query(
    f"""opinions AS (
        SELECT * FROM fact_store WHERE organisation IS NOT NULL QUALIFY row_number() OVER (
            PARTITION BY dataset, entity, field, organisation ORDER BY {LATEST_FACT_FIRST}, value DESC) = 1)""",
    f"""SELECT dataset, entity, field, count(*) AS n_organisations, count(DISTINCT value) AS n_values, winning_value,
               winning_organisation, count(*) FILTER (value = winning_value) AS n_agreeing
        FROM (SELECT *, first_value(value) OVER w AS winning_value,
                     first_value(organisation) OVER w AS winning_organisation
              FROM opinions
              WINDOW w AS (PARTITION BY dataset, entity, field ORDER BY {LATEST_FACT_FIRST}, value DESC, organisation DESC))
        GROUP BY ALL HAVING n_values > 1""",
)

FIELD_COMPLETENESS = build_query(
    CURRENT_FACTS,
    f"""SELECT dataset, field, n_entities, coalesce(sum(n), 0)::BIGINT AS n_filled, n_filled / n_entities AS fill_rate,
               count(value) AS n_distinct, max(length(value)) AS max_length,
               first(value ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_count
        FROM (SELECT dataset, count(DISTINCT entity) AS n_entities, unnest({FIELDS}) AS field
              FROM fact_store GROUP BY dataset)
        LEFT JOIN (SELECT dataset, field, value, count(*) AS n FROM current GROUP BY ALL) USING (dataset, field)
        GROUP BY dataset, field, n_entities""",
)

RESOLVE_ENTITY_REDIRECTS = build_query(
    CURRENT_FACTS,
    f"""links AS (
        SELECT dataset, entity, {try_cast("value", "integer")} AS target FROM current
        WHERE field = 'replaced_by' AND target IS NOT NULL)""",
    """chains AS (
        SELECT dataset, entity, target AS final_entity, 1::BIGINT AS n_hops FROM links a
        WHERE NOT EXISTS (FROM links b WHERE b.dataset = a.dataset AND b.entity = a.target)
        UNION ALL SELECT l.dataset, l.entity, final_entity, n_hops + 1
        FROM chains c JOIN links l ON l.dataset = c.dataset AND l.target = c.entity)""",
    """SELECT dataset, entity, final_entity, n_hops,
              CASE WHEN n_hops IS NULL THEN 'loop'
                   WHEN EXISTS (FROM fact_store f WHERE f.dataset = l.dataset AND f.entity = final_entity)
                        THEN 'resolved'
                   ELSE 'dangling' END AS outcome
       FROM links l LEFT JOIN chains USING (dataset, entity)""",
)

DUPLICATE_ENTITY_CLUSTERS = build_query(
    CURRENT_FACTS,
    """marks AS (
        SELECT dataset, entity, field,
               translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mark
        FROM current WHERE field = 'reference' AND mark NOT IN ('', 'tbc')
        UNION ALL SELECT dataset, entity, field, value FROM current
        WHERE field = 'geometry' AND value NOT IN ('', 'POINT (0 0)'))""",
    """links AS (
        SELECT DISTINCT dataset, a.entity, b.entity AS other FROM marks a JOIN marks b USING (dataset, field, mark)
        WHERE a.entity <> b.entity)""",
    """reached AS (
        FROM links UNION SELECT r.dataset, r.entity, l.other
        FROM reached r JOIN links l ON l.dataset = r.dataset AND l.entity = r.other)""",
    "SELECT dataset, entity, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL",
)
