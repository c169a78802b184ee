"""Plan table maintenance from an object storage listing. These operators are read-only and never delete files."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acreline.functions.paths import is_hidden, parent_folder
from acreline.functions.times import timestamp_literal
from acreline.operators.aggregates import sum_counts
from acreline.operators.batches import pack_by_size
from acreline.operators.catalog import with_artifact_paths
from acreline.operators.joins import distinct_after_join, prepare_for_skew_join

MIB = 1024 * 1024
SMALL_FILE_BYTES = 32 * MIB
TARGET_FILE_BYTES = 128 * MIB


def classify_table_objects(listing: DataFrame, root: str = "tables") -> DataFrame:
    """Return the objects under ``<root>/<table>/`` with ``table_name``, ``folder`` and file type flags.

    Duplicate rows are kept so that callers can filter before deduplicating.
    """
    prefix = root.rstrip("/") + "/"
    path = F.col("path")
    relative_path = F.substr(path, F.lit(len(prefix) + 1))
    is_data = path.endswith(".parquet") & ~is_hidden(relative_path)
    is_live = is_data & F.col("is_live").eqNullSafe(True)
    return listing.filter(
        path.startswith(prefix) & relative_path.rlike(r"\A[^/]+/")
    ).select(
        "object_id",
        F.substring_index(relative_path, "/", 1).alias("table_name"),
        parent_folder(path).alias("folder"),
        "path",
        "n_bytes",
        "superseded_at",
        relative_path.rlike(r"\A[^/]+/_log/").alias("is_log"),
        is_data.alias("is_data"),
        is_live.alias("is_live"),
        (is_live & (F.col("n_bytes") < SMALL_FILE_BYTES)).alias("is_small"),
    )


def _sum_bytes_if(flag_column: str) -> Column:
    return F.sum(F.when(F.col(flag_column), F.col("n_bytes")).otherwise(0))


def discover_tables(objects: DataFrame) -> DataFrame:
    """List each table with the count and total size of its data files, and whether it is versioned."""
    return (
        objects.select(
            "object_id",
            "table_name",
            "n_bytes",
            "is_log",
            "is_data",
            "is_live",
            "is_small",
        )
        .distinct()
        .groupBy("table_name")
        .agg(
            F.bool_or("is_log").alias("versioned"),
            F.count_if("is_data").alias("n_files"),
            _sum_bytes_if("is_data").alias("n_bytes"),
            F.count_if("is_live").alias("n_live"),
            _sum_bytes_if("is_live").alias("live_bytes"),
            F.count_if("is_small").alias("n_small"),
        )
    )


def filter_versioned_tables(df: DataFrame, objects: DataFrame) -> DataFrame:
    versioned_tables = objects.filter("is_log").select("table_name").distinct()
    return df.join(
        prepare_for_skew_join(versioned_tables), "table_name", "left_semi"
    ).select(df.columns)


def expired_files(
    objects: DataFrame, as_of: datetime, retention_hours: float
) -> DataFrame:
    """Return versioned tables' data files superseded before the retention cutoff, excluding paths that are live."""
    if retention_hours < 0:
        raise ValueError(
            f"the retention cannot be negative, as {retention_hours} hours is"
        )
    cutoff = timestamp_literal(as_of - timedelta(hours=retention_hours))
    superseded = objects.filter(F.col("is_data") & (F.col("superseded_at") < cutoff))
    unreferenced = superseded.join(
        objects.filter("is_live").select("path"), "path", "left_anti"
    )
    expired = unreferenced.select(
        "object_id", "table_name", "path", "n_bytes", "superseded_at"
    )
    return distinct_after_join(filter_versioned_tables(expired, objects))


def find_compaction_candidates(objects: DataFrame) -> DataFrame:
    """Return the small live files in folders that contain at least two of them."""
    small_files = objects.filter("is_small").select(
        "object_id", "table_name", "folder", "path", "n_bytes"
    )
    eligible_folders = (
        small_files.groupBy("folder")
        .agg((F.min("object_id") < F.max("object_id")).alias("several"))
        .filter("several")
    )
    return distinct_after_join(
        small_files.join(
            prepare_for_skew_join(eligible_folders), "folder", "left_semi"
        ).select(small_files.columns)
    )


def assign_compaction_groups(small_files: DataFrame) -> DataFrame:
    """Add ``group_no``, which identifies the files in a folder to compact into one.

    The packing size is the target file size minus the small-file threshold, so no group exceeds the target and only
    a folder's last group can be under half of it.
    """
    packed = pack_by_size(
        small_files,
        ["folder"],
        ["object_id"],
        F.col("n_bytes"),
        TARGET_FILE_BYTES - SMALL_FILE_BYTES,
    )
    return packed.withColumnRenamed("pack_no", "group_no")


def summarise_maintenance(
    objects: DataFrame, rewritten: DataFrame, expired: DataFrame
) -> DataFrame:
    """Summarise the files and bytes that compaction rewrites and retention frees, per versioned table."""
    folder_totals = rewritten.groupBy("table_name", "folder").agg(
        F.count("*").alias("n_rewritten"), F.sum("n_bytes").alias("bytes_rewritten")
    )
    n_written = F.greatest(
        F.ceil(F.col("bytes_rewritten") / TARGET_FILE_BYTES), F.lit(1)
    )
    totals = sum_counts(
        ["table_name"],
        discover_tables(objects).filter("versioned").select("table_name", "n_live"),
        folder_totals.withColumn("n_written", n_written).drop("folder"),
        expired.select(
            "table_name",
            F.lit(1).alias("n_expired"),
            F.col("n_bytes").alias("bytes_expired"),
        ),
    )
    n_live_after = (F.col("n_live") - F.col("n_rewritten") + F.col("n_written")).alias(
        "n_live_after"
    )
    return totals.select(
        "table_name",
        "n_live",
        "n_rewritten",
        "bytes_rewritten",
        n_live_after,
        "n_expired",
        "bytes_expired",
    )


def audit_artifacts(
    datasets: DataFrame,
    listing: DataFrame,
    facts: DataFrame,
    extension: str = "sqlite3",
) -> DataFrame:
    """Classify each expected or stored dataset file as 'fresh', 'stale', 'missing' or 'stray'."""
    last_collected = facts.groupBy("dataset").agg(
        F.max("collected_at").alias("last_collected_at")
    )
    expected = (
        with_artifact_paths(datasets, extension=extension)
        .select(F.col("dataset_path").alias("path"), "dataset")
        .join(last_collected, "dataset", "left")
    )
    stored = (
        listing.filter(F.col("path").endswith(f".{extension}"))
        .groupBy("path")
        .agg(
            F.max("modified_at").alias("modified_at"),
            F.count_distinct("object_id").alias("n_versions"),
        )
    )
    status = (
        F.when(F.col("dataset").isNull(), "stray")
        .when(F.col("modified_at").isNull(), "missing")
        .when(F.col("modified_at") < F.col("last_collected_at"), "stale")
        .otherwise("fresh")
    )
    audited = expected.join(stored, "path", "full").fillna(0, "n_versions")
    return audited.select(
        "path",
        "dataset",
        "modified_at",
        "n_versions",
        "last_collected_at",
        status.alias("verdict"),
    )
