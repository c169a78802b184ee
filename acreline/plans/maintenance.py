"""Jobs that compact stored tables and audit published files against the catalog. They never delete files."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acreline import defaults
from acreline.concurrency import run_concurrently
from acreline.functions.times import timestamp_literal
from acreline.model import SCHEMAS
from acreline.operators import storage
from acreline.operators.aggregates import (
    sum_counts,
    distinct_with_counts,
    to_counts,
    union_all,
)
from acreline.plans.catalog import read_collected_datasets
from acreline.sources.compaction import list_data_files, rewrite_table
from acreline.sources.files import qualify_path, require_disjoint_paths
from acreline.sources.parquet import (
    ROWS_PER_FILE,
    append_new,
    compact_table,
    create_empty_dataframe,
    read_partitioned_table,
    write_table,
)
from acreline.sources.scratch import collect_small, resolve_output_folder
from acreline.sources.tables import read_table, read_tables

TABLE_ROOT = "tables"
COMPACTED_SCHEMA = (
    "table_name string, n_rows bigint, n_resources bigint, content_bytes bigint, "
    "files_before bigint, files_after bigint"
)


def _read_table_objects(spark: SparkSession, source: str, root: str) -> DataFrame:
    return storage.classify_table_objects(
        read_table(spark, source, "storage_files"), root
    )


def discover_tables(
    spark: SparkSession, source: str, *, root: str = TABLE_ROOT
) -> DataFrame:
    """List every table under the storage root with its file counts and sizes."""
    return storage.discover_tables(_read_table_objects(spark, source, root))


def expired_files(
    spark: SparkSession,
    source: str,
    *,
    root: str = TABLE_ROOT,
    as_of: datetime = defaults.MAINTENANCE_TIME,
    retention_hours: float = defaults.RETENTION_HOURS,
) -> DataFrame:
    """List the files of versioned tables that have passed the retention period and may be removed."""
    return storage.expired_files(
        _read_table_objects(spark, source, root), as_of, retention_hours
    )


def plan_compaction(
    spark: SparkSession, source: str, *, root: str = TABLE_ROOT
) -> DataFrame:
    """Bin-pack each folder's small live files into compaction groups, one per output file."""
    small_files = storage.find_compaction_candidates(
        _read_table_objects(spark, source, root)
    )
    return storage.assign_compaction_groups(
        small_files.select("object_id", "folder", "n_bytes")
    )


def maintain_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    root: str = TABLE_ROOT,
    as_of: datetime = defaults.MAINTENANCE_TIME,
    retention_hours: float = defaults.RETENTION_HOURS,
) -> DataFrame:
    """Write the lists of files to rewrite and to expire for every versioned table, and return a summary."""
    folder = f"{resolve_output_folder(spark, output)}/maintenance"
    objects = _read_table_objects(spark, source, root)
    files_to_rewrite = storage.filter_versioned_tables(
        storage.find_compaction_candidates(objects), objects
    )
    files_to_expire = storage.expired_files(objects, as_of, retention_hours)
    steps = {
        "rewritten": lambda: write_table(files_to_rewrite, f"{folder}/rewrite"),
        "expired": lambda: write_table(files_to_expire, f"{folder}/expire"),
    }
    return storage.summarise_maintenance(objects, **run_concurrently(spark, steps))


def compact_fact_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact the fact table into the output folder, merging the small files left by nightly appends.

    Returns per-dataset size metrics for the compacted table, with file counts before and after.
    """
    path = f"{source}/fact_store.parquet"
    schema = SCHEMAS["fact_store"]
    compacted = compact_table(
        spark,
        path,
        f"{resolve_output_folder(spark, output)}/fact_store.parquet",
        schema,
        rows_per_file,
    )

    def count_files(df: DataFrame, count_column: str) -> DataFrame:
        return to_counts(
            df.select("dataset", F.input_file_name()).distinct(),
            ["dataset"],
            count_column,
        )

    copies = F.col("copies")
    sizes = (
        distinct_with_counts(
            compacted.withColumn("length", F.length("value")),
            "dataset",
            "entity",
            "length",
        )
        .groupBy("dataset")
        .agg(
            F.sum(copies).alias("n_rows"),
            F.count("*").alias("n_distinct_rows"),
            F.count_distinct("entity").alias("n_entities"),
            F.sum(copies * F.col("length")).alias("n_chars"),
        )
    )
    uncompacted = read_partitioned_table(spark, path, schema, ["dataset"])
    return sum_counts(
        ["dataset"],
        sizes,
        count_files(uncompacted, "files_before"),
        count_files(compacted, "files_after"),
    )


def weekly_maintenance_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    retention_hours: float = defaults.RETENTION_HOURS,
    as_of: datetime = defaults.MAINTENANCE_TIME,
    file_bytes: int = storage.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact every Parquet table under ``source``, such as a run's output, to the same relative path in ``output``.

    Columns, partition layout, rows and versions are preserved, so later nightly runs can continue in ``output``. The
    job is safe to rerun until they do. The source is never modified: ``maintenance/replaced_file`` lists its files
    with their retention expiry. Returns metrics for each non-empty compacted table, with file counts before and after.
    """
    output = resolve_output_folder(spark, output)
    require_disjoint_paths(spark, source, output)
    if retention_hours < 0:
        raise ValueError(
            f"the retention cannot be negative, as {retention_hours} hours is"
        )
    source_files = list_data_files(spark, source)
    tables = collect_small(
        source_files.groupBy("table_name").agg(F.max("by"), F.count("*")), "tables"
    )

    def compact_and_summarise(
        table_name: str, partition_columns: list[str], files_before: int
    ) -> DataFrame:
        compacted = rewrite_table(
            spark,
            f"{source}/{table_name}",
            f"{output}/{table_name}",
            partition_columns,
            file_bytes,
        )
        optional_metrics = {
            "resource": F.count_distinct("resource").alias("n_resources"),
            "content": F.sum(F.octet_length("content")).alias("content_bytes"),
        }
        return compacted.withColumn("_file", F.col("_metadata.file_path")).agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("n_rows"),
            *[
                metric
                for column, metric in optional_metrics.items()
                if column in compacted.columns
            ],
            F.lit(files_before).alias("files_before"),
            F.count_distinct("_file").alias("files_after"),
        )

    summaries = run_concurrently(
        spark,
        {table.table_name: partial(compact_and_summarise, *table) for table in tables},
    )
    path = F.concat(F.lit(f"{qualify_path(spark, source)}/"), "path").alias("path")
    retained_until = timestamp_literal(as_of + timedelta(hours=retention_hours)).alias(
        "retained_until"
    )
    replaced_files = source_files.select("table_name", path, "n_bytes", retained_until)
    append_new(replaced_files, f"{output}/maintenance/replaced_file", ["path"])
    return union_all(
        [create_empty_dataframe(spark, COMPACTED_SCHEMA), *summaries.values()]
    ).filter(F.col("n_rows") > 0)


def artifact_audit(
    spark: SparkSession, source: str, *, environment: str = "production"
) -> DataFrame:
    """Compare published dataset files with the catalog and the facts to find missing, stale or orphaned files."""
    datasets = read_collected_datasets(spark, source, environment)
    return storage.audit_artifacts(
        datasets, *read_tables(spark, source, "storage_files", "fact_store")
    )


JOBS = [
    discover_tables,
    expired_files,
    plan_compaction,
    maintain_tables,
    compact_fact_table,
    weekly_maintenance_run,
    artifact_audit,
]
