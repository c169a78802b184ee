"""Approximate aggregates based on fixed-size sketches that can be merged across tasks and time periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acreline.functions.times import utc_date, week_start
from acreline.operators.fetches import deduplicate_fetches, is_successful_fetch

# 2**14 registers give a standard error of 0.8 percent in 8 KiB.
LOG2_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_weekly_sketches(facts: DataFrame) -> DataFrame:
    """Count rows and build HyperLogLog sketches of entities and resources, per dataset and week collected."""
    return facts.groupBy(
        "dataset", week_start(utc_date("collected_at")).alias("week_start")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("entity", LOG2_REGISTERS).alias("entities"),
        F.hll_sketch_agg(F.xxhash64("resource"), LOG2_REGISTERS).alias("resources"),
    )


def estimate_counts(
    sketches: DataFrame, group_keys: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Merge weekly sketches into row totals and approximate distinct counts for the period they cover."""
    return sketches.groupBy(*group_keys).agg(
        F.sum("n_rows").alias("n_rows"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("entities", "resources")
        ],
    )


def compute_fetch_quantiles(
    fetch_log: DataFrame, measures: Sequence[str] = ("n_bytes", "elapsed_ms")
) -> DataFrame:
    """Compute each measure's approximate quantiles, exact count and maximum over a collection's successful fetches."""
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        deduplicate_fetches(
            fetch_log.filter(is_successful_fetch()), "collection", *measures
        )
        .unpivot("collection", list(measures), "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("collection", "measure")
        .agg(
            F.count("*").alias("n_values"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
            F.max("value").alias("max_value"),
        )
    )
