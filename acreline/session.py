"""Spark session setup for the CLI and tests. The jobs also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # One dataset, resource or map cell can hold a large share of all rows, so always optimize skewed joins.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing and geometry operations are CPU-intensive, so even small shuffles benefit from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A run has a few hundred stages, many of them similar. Cache generated code and reuse it across stages.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Detailed plan descriptions and per-column Python call sites add overhead and go unused with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, listing folders on the driver is faster than launching a Spark job.
SINGLE_PROCESS_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    settings = settings or {}
    builder = SparkSession.builder.appName("acreline").config(
        map={**SETTINGS, **settings}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_single_process(spark):
        for key, value in SINGLE_PROCESS_SETTINGS.items():
            spark.conf.set(key, settings.get(key, value))
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Adaptive query execution coalesces partitions by size. Repartitioning to this number explicitly preserves
    parallelism for small inputs that are expensive to process.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")
