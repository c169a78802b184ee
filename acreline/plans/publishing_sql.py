"""DuckDB SQL equivalents of the publishing jobs."""

from acreline.model import FIELDS
from acreline.plans.shared_sql import (
    CATALOG,
    DONE,
    ENTITIES,
    FIELD_LIST,
    NEW_FACTS,
    TYPED_FIELDS,
    entities_cte,
    outcomes_cte,
    build_query,
)

ASSEMBLE_DATASETS = build_query(ENTITIES, "SELECT * FROM entities")

INCREMENTAL_PUBLISH = build_query(
    DONE,
    "redone AS (SELECT dataset, resource FROM source_records EXCEPT FROM done)",
    outcomes_cte("source_records SEMI JOIN redone USING (dataset, resource)"),
    NEW_FACTS,
    entities_cte("earlier", "fact_store"),
    entities_cte("later", "new_facts"),
    f"""SELECT dataset, entity,
               CASE WHEN a.entity IS NULL THEN 'inserted' WHEN b.entity IS NULL THEN 'deleted'
                    WHEN {" OR ".join(f"a.{field} IS DISTINCT FROM b.{field}" for field in FIELDS)} THEN 'updated'
                    ELSE 'unchanged' END AS change_type,
               {", ".join(f"b.{field}" for field in FIELDS)}
        FROM earlier a FULL JOIN later b USING (dataset, entity) WHERE dataset IN (SELECT dataset FROM redone)""",
)

# The manifest without n_files, which depends on how the data was partitioned.
DOWNLOAD_CONTENTS = build_query(
    CATALOG,
    ENTITIES,
    f"""SELECT dataset, unnest(['csv', 'jsonl']) AS file_format, collection, count(*) AS n_rows,
               sum(len(list_filter([{FIELD_LIST}], lambda v: v <> '')))::BIGINT AS n_values,
               sum(length(concat({FIELD_LIST})))::BIGINT AS n_chars
        FROM entities JOIN production USING (dataset) LEFT JOIN collection_settings USING (collection)
        WHERE skip_package IS NOT TRUE GROUP BY dataset, collection""",
)

LOAD_DATASET_DATABASE = build_query(
    CATALOG,
    ENTITIES,
    f"""SELECT dataset, entity, organisation, entry_date, {TYPED_FIELDS}
        FROM entities e SEMI JOIN collected USING (dataset)""",
)
