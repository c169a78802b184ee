"""Jobs that find the resources pending transformation and split them into batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acreline.functions.paths import (
    ESCAPE_CODES,
    STATE_FILE,
    percent_decode,
    state_path,
)
from acreline.operators import batches, ledger
from acreline.operators.aggregates import total
from acreline.operators.fetches import first_seen, is_successful_fetch
from acreline.operators.ordered import with_preceding_aggregates
from acreline.operators.settings import find_invalid_batch_sizes, with_settings
from acreline.plans.catalog import read_collected_datasets
from acreline.sources.collection_files import read_state_counts, write_state_documents
from acreline.sources.folders import read_files
from acreline.sources.problems import report_problems
from acreline.sources.scratch import resolve_output_folder
from acreline.sources.tables import read_table, read_tables

OLDEST_FIRST = ["first_seen", "resource"]


def pending_resources(spark: SparkSession, source: str) -> DataFrame:
    """Select the fetched resources to transform: new resources, retries, and every resource in a forced collection."""
    return ledger.pending_resources(
        *read_tables(
            spark, source, "fetch_log", "transform_runs", "collection_settings"
        )
    )


def write_collection_state(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each collection's state document, with the number of resources to transform per dataset."""
    output = resolve_output_folder(spark, output)
    counts = ledger.count_resources(
        read_table(spark, source, "fetch_log"), pending_resources(spark, source)
    )
    collections = write_state_documents(batches.state_documents(counts), output)
    return read_state_counts(spark, output, collections).withColumn(
        "state_path", state_path("collection")
    )


def state_counts(
    spark: SparkSession,
    source: str,
    *,
    environment: str | None = None,
    state_folder: str | None = None,
) -> DataFrame:
    """Read each dataset's transform count from its collection's state document, flagging missing or malformed ones.

    Documents are read from ``state_folder`` if given, otherwise from the ``state_files`` table.
    """
    datasets = read_collected_datasets(spark, source, environment).select(
        "dataset", "collection"
    )
    documents = read_files(
        spark, source, "state_files", state_folder, f"/{STATE_FILE}", max_depth=2
    )
    if state_folder:
        documents = documents.withColumn("path", percent_decode("path", ESCAPE_CODES))
    return batches.with_counts(datasets, documents)


def plan_transform_batches(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    environment: str = "production",
    state_folder: str | None = None,
) -> DataFrame:
    """Split each dataset's transform count into batches with an offset and a limit.

    Collections without a valid state document or batch size are skipped and reported.
    """
    counts = state_counts(
        spark, source, environment=environment, state_folder=state_folder
    )
    counts_with_settings = with_settings(
        counts, read_table(spark, source, "collection_settings")
    )
    problems = (
        batches.unusable_states(counts_with_settings)
        .union(find_invalid_batch_sizes(counts_with_settings))
        .distinct()
    )
    report_problems(problems, resolve_output_folder(spark, output), "batch_plan")
    batch_plan = batches.batch_ranges(
        counts_with_settings, "transform_count", "transform_batch_size"
    )
    return batch_plan.select(
        "collection", "dataset", "batch_no", "batch_offset", "batch_limit"
    )


def assign_resource_batches(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign each pending resource a position (``place``) and batch number within its dataset, oldest first.

    Collections with a batch size below 1 get positions but no batch numbers, and are reported.
    """
    overrides = read_table(spark, source, "collection_settings")
    report_problems(
        find_invalid_batch_sizes(overrides),
        resolve_output_folder(spark, output),
        "batch_size",
    )
    pending = with_settings(pending_resources(spark, source), overrides)
    keys = ["collection", "dataset"]
    size_column = "transform_batch_size"
    assigned = batches.assign_batches(
        pending.select(*keys, *OLDEST_FIRST, size_column),
        keys,
        OLDEST_FIRST,
        size_column,
    )
    return assigned.select(*keys, "resource", "place", "batch_no")


def balance_transform_batches(
    spark: SparkSession, source: str, *, batch_bytes: int = 256 * 1024
) -> DataFrame:
    """Split each dataset's pending resources, oldest first, into batches balanced by byte size rather than count.

    This avoids tuning the batch size for every collection with large resources. Offsets and limits refer to the
    positions from ``assign_resource_batches``. Resources of unknown size count as zero bytes.
    """
    keys = ["collection", "dataset"]
    successful_fetches = read_table(spark, source, "fetch_log").filter(
        is_successful_fetch()
    )
    sizes = successful_fetches.groupBy(*keys, "resource").agg(
        F.max("n_bytes").alias("n_bytes")
    )
    pending = (
        pending_resources(spark, source)
        .join(sizes, [*keys, "resource"])
        .select(*keys, *OLDEST_FIRST, "n_bytes")
    )
    batch_totals = (
        batches.pack_by_size(pending, keys, OLDEST_FIRST, F.col("n_bytes"), batch_bytes)
        .groupBy(*keys, "pack_no")
        .agg(F.count("*").alias("batch_limit"), total("n_bytes"))
    )
    running_sums = {"batch_no": F.lit(1), "batch_offset": F.col("batch_limit")}
    return with_preceding_aggregates(
        batch_totals, keys, ["pack_no"], sums=running_sums
    ).select(*keys, *running_sums, "batch_limit", "n_bytes")


def slice_transform_batch(
    spark: SparkSession, source: str, *, offset: int = 50, limit: int = 50
) -> DataFrame:
    """Apply ``offset`` and ``limit`` to each dataset's resources, oldest first, including those already transformed."""
    resources = first_seen(read_table(spark, source, "fetch_log"))
    batch = batches.slice_batch(resources, ["dataset"], OLDEST_FIRST, offset, limit)
    return batch.select("dataset", "resource", "place", "first_seen")


JOBS = [
    pending_resources,
    write_collection_state,
    state_counts,
    plan_transform_batches,
    assign_resource_batches,
    balance_transform_batches,
    slice_transform_batch,
]
