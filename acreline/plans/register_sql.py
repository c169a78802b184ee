"""DuckDB SQL equivalent of the organisation package job."""

from acreline.operators.organisations import PACKAGE_ATTRIBUTES
from acreline.plans.shared_sql import CATALOG, build_query

BUILD_ORGANISATION_PACKAGE = build_query(
    CATALOG,
    f"""SELECT organisation, dataset, name, parent, boundary,
               {", ".join(f"document ->> '{name}' AS {name}" for name in PACKAGE_ATTRIBUTES)}, count(*) OVER w AS n_rows
        FROM (SELECT *, CASE WHEN json_valid(attributes) THEN attributes END AS document FROM organisation_rows)
        WHERE organisation <> '' AND dataset IN (SELECT dataset FROM production WHERE collection = 'organisation')
        WINDOW w AS (PARTITION BY organisation) QUALIFY row_no = max(row_no) OVER w""",
)
