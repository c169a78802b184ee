"""Streaming fetch and transform health metrics, computed from logs that may arrive out of order.

Each function processes the data that arrived since its last call with the same ``output`` and returns its table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acreline.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    seconds_between,
    utc_date,
)
from acreline.model import RESOURCE_KEY
from acreline.operators.aggregates import sum_counts, union_all
from acreline.operators.fetches import (
    FETCH_ORDER,
    fetch_order_struct,
    is_successful_fetch,
)
from acreline.operators.joins import distinct_after_join, prepare_for_skew_join
from acreline.operators.ledger import is_done
from acreline.streaming.sinks import LARGE_TABLE_FOLD, upsert_stream

LATE_AFTER_SECONDS = SECONDS_PER_DAY
OVERDUE_AFTER_SECONDS = SECONDS_PER_DAY
BROKEN_AFTER_FAILURES = 3


def stream_fetch_health(fetch_log: DataFrame, output: str) -> DataFrame:
    """Maintain totals per collection and fetch date. Late-arriving rows update the totals for their fetch date."""
    group_keys = ["collection", "fetch_date"]
    is_success = is_successful_fetch()
    is_late = (
        micros_between("fetched_at", "logged_at")
        > LATE_AFTER_SECONDS * MICROS_PER_SECOND
    )
    fetches = fetch_log.select(
        "fetch_id",
        "collection",
        utc_date("fetched_at").alias("fetch_date"),
        F.lit(1).cast("bigint").alias("n_fetches"),
        (~is_success).cast("bigint").alias("n_failed"),
        F.when(is_success, F.col("n_bytes")).alias("total_bytes"),
        is_late.cast("bigint").alias("n_late"),
    )
    deduped = fetches.dropDuplicates(["fetch_id"]).drop("fetch_id")
    return upsert_stream(
        deduped, f"{output}/fetch_health", lambda totals: sum_counts(group_keys, totals)
    )


def since_last_success(fetches: DataFrame) -> DataFrame:
    """Return each endpoint's latest success (non-null ``resource``) and the distinct failures after it.

    No other rows are needed, because a late-arriving success only clears the failures that precede it.
    """
    successes = fetches.filter(F.col("resource").isNotNull())
    latest = successes.groupBy(F.col("endpoint").alias("served_by")).agg(
        F.max(fetch_order_struct()).alias("last_success")
    )
    is_superseded = (F.col("endpoint") == F.col("served_by")) & (
        fetch_order_struct() < F.col("last_success")
    )
    return distinct_after_join(
        fetches.join(prepare_for_skew_join(latest), is_superseded, "left_anti")
    )


def stream_endpoint_states(fetch_log: DataFrame, output: str) -> DataFrame:
    """Track each endpoint's current resource and consecutive failures, and flag broken endpoints.

    Failures are stored as table rows rather than as a list in per-endpoint state, so a streak can be any length.
    """
    fetches = fetch_log.select(
        "endpoint",
        *FETCH_ORDER,
        F.when(is_successful_fetch(), F.col("resource")).alias("resource"),
    )
    is_failure = F.col("resource").isNull()
    return (
        upsert_stream(fetches, f"{output}/endpoint_state", since_last_success)
        .groupBy("endpoint")
        .agg(
            F.max("fetched_at").alias("last_fetched_at"),
            F.max(F.when(~is_failure, F.col("fetched_at"))).alias("last_success_at"),
            F.max("resource").alias("current_resource"),
            F.count_if(is_failure).alias("n_failures"),
        )
        .withColumn("is_broken", F.col("n_failures") >= BROKEN_AFTER_FAILURES)
    )


def stream_transform_lags(
    fetch_log: DataFrame, runs: DataFrame, output: str
) -> DataFrame:
    """Track the lag between each resource's first successful fetch and its first 'done' run.

    Both streams are aggregated into the earliest timestamps per resource, so neither is buffered and either may
    arrive first.
    """
    fetches = fetch_log.filter(is_successful_fetch()).select(
        *RESOURCE_KEY, F.col("fetched_at").alias("first_seen")
    )
    done_runs = runs.filter(is_done()).select(
        *RESOURCE_KEY, F.col("started_at").alias("transformed_at")
    )

    def get_earliest_times(df: DataFrame) -> DataFrame:
        return df.groupBy(RESOURCE_KEY).agg(
            *[F.min(name).alias(name) for name in ("first_seen", "transformed_at")]
        )

    times = upsert_stream(
        union_all([fetches, done_runs]),
        f"{output}/transform_lag",
        get_earliest_times,
        LARGE_TABLE_FOLD,
    )
    return (
        times.filter(F.col("first_seen").isNotNull())
        .withColumn("lag_seconds", seconds_between("first_seen", "transformed_at"))
        .withColumn(
            "overdue",
            F.coalesce(F.col("lag_seconds") > OVERDUE_AFTER_SECONDS, F.lit(True)),
        )
    )
