"""Data model: entity fields, key columns and input table schemas."""

# Entity fields that a record can populate, mapped to the type each is validated against.
FIELD_TYPES = {
    "reference": "text",
    "name": "text",
    "category": "text",
    "notes": "text",
    "start_date": "date",
    "end_date": "date",
    "units": "integer",
    "hectares": "decimal",
    "replaced_by": "integer",
    "geometry": "geometry",
}
FIELDS = list(FIELD_TYPES)

ENTITY_KEY = ["dataset", "entity"]
FIELD_KEY = ["dataset", "entity", "field"]
RESOURCE_KEY = ["dataset", "resource"]
PROVISION_KEY = ["dataset", "organisation"]
TASK_KEY = ["dataset", "organisation", "field", "issue_type"]
TILE_KEY = ["dataset", "z", "x", "y"]

# Among facts with the same key, the one that sorts highest by these columns takes precedence. Nulls sort lowest.
PRECEDENCE = ["entry_date", "resource", "entry_number"]

# Ordered from least to most public. A dataset released to one environment is also visible in all lower environments.
ENVIRONMENTS = ["development", "staging", "production"]

# Key in a collection's state document that maps each dataset to its number of resources to transform.
STATE_COUNTS = "transform_count_by_dataset"

SCHEMAS = {
    "dataset_catalog": (
        "row_no bigint, dataset string, collection string, environment string, typology string, realm string, "
        "description string"
    ),
    "collection_settings": (
        "collection string, cpu bigint, memory bigint, transformed_jobs bigint, dataset_jobs bigint, "
        "transform_batch_size bigint, max_executors bigint, incremental_loading_override boolean, "
        "regenerate_log_override boolean, force_reprocessing boolean, schedule_rrule string, priority_rank bigint, "
        "weight bigint, listed boolean, large_run boolean, skip_package boolean"
    ),
    "state_files": "path string, content string",
    "organisation_rows": (
        "row_no bigint, dataset string, organisation string, name string, parent string, boundary string, "
        "attributes string"
    ),
    "landed_files": "path string, landed_at timestamp, content binary",
    "config_files": "path string, content string",
    "fetch_log": (
        "fetch_id bigint, endpoint bigint, collection string, dataset string, organisation string, "
        "fetched_at timestamp, logged_at timestamp, status int, failure string, resource string, n_bytes bigint, "
        "content_type string, elapsed_ms bigint"
    ),
    "transform_runs": (
        "run_id bigint, dataset string, resource string, started_at timestamp, status string, n_bytes bigint, "
        "seconds_taken double"
    ),
    "source_records": (
        "resource string, entry_number bigint, dataset string, organisation string, entity bigint, entry_date date, "
        + ", ".join(f"{field} string" for field in FIELDS)
    ),
    "fact_store": (
        "dataset string, entity bigint, field string, value string, organisation string, resource string, "
        "entry_number bigint, entry_date date, collected_at timestamp"
    ),
    "issue_store": (
        "resource string, entry_number bigint, dataset string, organisation string, entity bigint, field string, "
        "issue_type string, value string, collected_at timestamp"
    ),
    "storage_files": (
        "object_id bigint, path string, n_bytes bigint, modified_at timestamp, superseded_at timestamp, "
        "is_live boolean"
    ),
}

# Additional patch files, plus the numbered batches that nightly jobs write alongside the run, fact and issue tables.
SCHEMAS |= {
    "patch_files": SCHEMAS["config_files"],
    "batch_runs": f"batch_id bigint, {SCHEMAS['transform_runs']}",
    "batch_facts": f"batch_id bigint, {SCHEMAS['fact_store']}",
    "batch_issues": f"batch_id bigint, {SCHEMAS['issue_store']}",
}
