"""Fetch log operators: which resources endpoints have served, and when they failed.

Rows that share a ``fetch_id`` are duplicates. Fetches are ordered by event time, never by arrival time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acreline.functions.times import utc_date
from acreline.model import RESOURCE_KEY
from acreline.operators.aggregates import reduce_by_key
from acreline.operators.ordered import with_preceding_aggregates

FETCH_ORDER = ["fetched_at", "fetch_id"]


def is_successful_fetch() -> Column:
    """Check whether a fetch returned a resource with status 200. Never null."""
    return F.col("status").eqNullSafe(200) & F.col("resource").isNotNull()


def fetch_order_struct(*columns: Column | str) -> Column:
    """Wrap the columns in a struct that sorts in fetch order, for use with ``min`` and ``max``."""
    return F.struct(*FETCH_ORDER, *columns)


def deduplicate_fetches(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate fetches, selecting only ``fetch_id`` and the given columns to reduce shuffle size."""
    return log.select("fetch_id", *columns).distinct()


def first_seen(log: DataFrame, keys: Sequence[str] = tuple(RESOURCE_KEY)) -> DataFrame:
    """Return the time of the earliest successful fetch per key."""
    return (
        log.filter(is_successful_fetch())
        .groupBy(*keys)
        .agg(F.min("fetched_at").alias("first_seen"))
    )


def get_latest_resources(
    successful_fetches: DataFrame, group_keys: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Return the distinct resources from each endpoint's latest fetch, per group."""
    latest = successful_fetches.groupBy("endpoint", *group_keys).agg(
        F.max(fetch_order_struct("resource")).alias("latest")
    )
    return latest.select(*group_keys, "latest.resource").distinct()


def summarise_log(log: DataFrame) -> DataFrame:
    """Build the resource table: when and how often each (dataset, resource) was served, and whether it is active."""
    successful_fetches = log.filter(is_successful_fetch())
    agg_exprs = [
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("times_seen"),
        F.count_distinct("endpoint").alias("n_endpoints"),
        F.max("n_bytes").alias("n_bytes"),
    ]
    resources = reduce_by_key(
        successful_fetches.select(
            "fetch_id", *RESOURCE_KEY, "endpoint", "fetched_at", "n_bytes"
        ),
        RESOURCE_KEY,
        lambda df: df.distinct().groupBy(RESOURCE_KEY).agg(*agg_exprs),
        presort=True,
    )
    active_resources = get_latest_resources(successful_fetches).withColumn(
        "is_active", F.lit(True)
    )
    return resources.join(active_resources, RESOURCE_KEY, "left").fillna(
        {"is_active": False}
    )


def count_daily_fetches(log: DataFrame) -> DataFrame:
    """Count fetches and distinct endpoints per collection and UTC day."""
    return (
        deduplicate_fetches(
            log, "collection", utc_date("fetched_at").alias("fetch_date"), "endpoint"
        )
        .groupBy("collection", "fetch_date")
        .agg(
            F.count("*").alias("n_fetches"),
            F.count_distinct("endpoint").alias("n_endpoints"),
        )
    )


def find_outages(log: DataFrame) -> DataFrame:
    """Return one row per outage: a maximal run of consecutive failed fetches for an endpoint.

    Fetches are grouped by the preceding success, so a group contains one outage's failures and the success ending it.
    """
    succeeded, failed = F.col("ok"), ~F.col("ok")
    fetches = deduplicate_fetches(
        log, "endpoint", "fetched_at", "status", is_successful_fetch().alias("ok")
    )
    return (
        with_preceding_aggregates(
            fetches,
            ["endpoint"],
            FETCH_ORDER,
            maxima={"last_success": F.when(succeeded, fetch_order_struct())},
        )
        .groupBy("endpoint", F.col("last_success.fetch_id").alias("since"))
        .agg(
            F.min(F.when(failed, fetch_order_struct("status"))).alias("first"),
            F.max(F.when(failed, F.col("fetched_at"))).alias("last_failed_at"),
            F.count_if(failed).alias("n_failures"),
            F.max(F.when(succeeded, F.col("fetched_at"))).alias("recovered_at"),
        )
        .filter(F.col("n_failures") > 0)
        .select(
            F.col("first.fetch_id").alias("first_fetch_id"),
            "endpoint",
            F.col("first.fetched_at").alias("started_at"),
            F.col("first.status").alias("first_status"),
            "last_failed_at",
            "n_failures",
            "recovered_at",
        )
    )


def find_resource_changes(log: DataFrame) -> DataFrame:
    """Return successful fetches whose resource differs from the previous one for the same endpoint and dataset."""
    fetches = deduplicate_fetches(
        log.filter(is_successful_fetch()), "endpoint", "fetched_at", *RESOURCE_KEY
    )
    return (
        with_preceding_aggregates(
            fetches,
            ["endpoint", "dataset"],
            FETCH_ORDER,
            maxima={"previous": fetch_order_struct("resource")},
        )
        .filter(F.col("previous.resource") != F.col("resource"))
        .select(
            "fetch_id",
            "endpoint",
            "dataset",
            F.col("previous.resource").alias("old_resource"),
            F.col("resource").alias("new_resource"),
        )
    )
