"""Incremental loading: track which resources have been processed and which still need a transform."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acreline.model import RESOURCE_KEY
from acreline.operators.aggregates import (
    sum_counts,
    aggregate_by,
    distinct_with_counts,
    to_counts,
)
from acreline.operators.fetches import first_seen, is_successful_fetch
from acreline.operators.joins import prepare_for_skew_join
from acreline.operators.settings import with_settings


def is_done() -> Column:
    return F.col("status") == "done"


def get_done_resources(runs: DataFrame) -> DataFrame:
    """Return the distinct (dataset, resource) pairs with a 'done' run, even if a later run failed."""
    return runs.filter(is_done()).select(RESOURCE_KEY).distinct()


def summarise_attempts(runs: DataFrame) -> DataFrame:
    """Return the attempt count, first start time, latest status and ``was_done`` flag per (dataset, resource)."""
    return aggregate_by(
        runs,
        RESOURCE_KEY,
        F.count("*").alias("n_attempts"),
        F.min("started_at").alias("first_started_at"),
        F.max(F.struct("started_at", "run_id", "status"))["status"].alias(
            "last_status"
        ),
        F.bool_or(is_done()).alias("was_done"),
    )


def select_incremental(
    resources: DataFrame, runs: DataFrame, force: Column | bool = False
) -> DataFrame:
    """Keep the rows whose (dataset, resource) has no 'done' run, and those for which ``force`` is true."""
    processed = prepare_for_skew_join(get_done_resources(runs)).toDF(
        "_dataset", "_resource"
    )
    keys_match = (F.col("dataset") == F.col("_dataset")) & (
        F.col("resource") == F.col("_resource")
    )
    return resources.join(processed, keys_match & ~F.lit(force), "left_anti")


def pending_resources(
    log: DataFrame, runs: DataFrame, settings: DataFrame
) -> DataFrame:
    """Return the fetched resources that need a transform, with a ``reason`` of 'new', 'retry' or 'forced'."""
    candidates = first_seen(log, ["collection", *RESOURCE_KEY]).join(
        summarise_attempts(runs), RESOURCE_KEY, "left"
    )
    was_done = F.col("was_done")
    reason = (
        F.when(was_done.isNull(), "new")
        .when(~was_done, "retry")
        .when(F.col("forced"), "forced")
    )
    return (
        with_settings(candidates, settings)
        .select(
            "collection",
            *RESOURCE_KEY,
            reason.alias("reason"),
            "first_seen",
            F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"),
        )
        .filter(F.col("reason").isNotNull())
    )


def count_resources(datasets: DataFrame, resources: DataFrame) -> DataFrame:
    """Count resources per (collection, dataset) as ``transform_count``, which is 0 if there are none."""
    keys = ["collection", "dataset"]
    return sum_counts(
        keys, datasets.select(keys), to_counts(resources, keys, "transform_count")
    )


def summarise_stored_output(facts: DataFrame, issues: DataFrame) -> DataFrame:
    """Return distinct fact and issue counts, total ``n_rows`` and first collection time per (dataset, resource)."""
    resource_cols = [*RESOURCE_KEY, "collected_at"]
    return (
        distinct_with_counts(facts, *resource_cols)
        .withColumn("is_fact", F.lit(True))
        .unionByName(
            distinct_with_counts(issues, *resource_cols).withColumn(
                "is_fact", F.lit(False)
            )
        )
        .groupBy(RESOURCE_KEY)
        .agg(
            F.count_if("is_fact").alias("n_facts"),
            F.count_if(~F.col("is_fact")).alias("n_issues"),
            F.sum("copies").alias("n_rows"),
            F.min("collected_at").alias("collected_at"),
        )
    )


def get_latest_done_batches(batch_runs: DataFrame) -> DataFrame:
    """Return the highest 'done' ``batch_id`` per (dataset, resource), ignoring timestamps and later failures."""
    return (
        batch_runs.filter(is_done())
        .groupBy(RESOURCE_KEY)
        .agg(F.max("batch_id").alias("batch_id"))
    )


def merge_batches(
    stored: DataFrame, updates: DataFrame, latest_batches: DataFrame
) -> DataFrame:
    """Overwrite a resource's stored rows with those from its latest 'done' batch, even if that batch has none."""
    unchanged = stored.join(latest_batches, RESOURCE_KEY, "left_anti").select(
        stored.columns
    )
    return unchanged.union(
        updates.join(latest_batches, [*RESOURCE_KEY, "batch_id"], "left_semi").select(
            stored.columns
        )
    )


def reconcile(
    log: DataFrame, runs: DataFrame, facts: DataFrame, issues: DataFrame
) -> DataFrame:
    """Reconcile the fetch log, runs and stored output, returning one row per (dataset, resource, problem)."""
    totals = sum_counts(
        RESOURCE_KEY,
        summarise_stored_output(facts, issues).drop("collected_at"),
        runs.select(
            *RESOURCE_KEY,
            F.lit(1).alias("n_runs"),
            is_done().cast("int").alias("n_done"),
        ),
        to_counts(log.filter(is_successful_fetch()), RESOURCE_KEY, "n_fetches"),
    )
    n_rows, n_done = F.col("n_rows"), F.col("n_done")
    checks = [
        F.when(n_done == 0, n_rows).alias("output_without_done"),
        F.when(n_rows == 0, n_done).alias("done_without_output"),
        F.when(F.col("n_fetches") == 0, F.col("n_runs")).alias("not_in_log"),
        (n_rows - F.col("n_facts") - F.col("n_issues")).alias("repeated_output"),
    ]
    return (
        totals.select(*RESOURCE_KEY, *checks)
        .unpivot(RESOURCE_KEY, None, "problem", "n_rows")
        .filter(n_rows > 0)
    )
