"""Streaming job entry points. Each input table is a folder that receives new Parquet files over time.

Each call processes the data that arrived since the last call with the same ``output`` and returns the updated table.
"""

from pyspark.sql import DataFrame, SparkSession

from acreline.operators.landing import placed_files
from acreline.sources.folders import LISTING_SCHEMA, list_folder, with_content
from acreline.sources.parquet import append_new
from acreline.sources.tables import read_table_stream, read_table, create_stream_reader
from acreline.streaming import ingest, monitoring


def stream_new_resources(
    spark: SparkSession, source: str, output: str, *, landing_folder: str | None = None
) -> DataFrame:
    """Watch the landing folder, or the ``landed_files`` table, and emit each resource once per dataset."""
    if not landing_folder:
        return ingest.stream_resources(
            read_table_stream(spark, source, "landed_files"), output
        )
    listing = list_folder(spark, landing_folder)
    listing_path = f"{output}/new_resource/listed"
    append_new(listing, listing_path, listing.columns)
    file_stream = placed_files(
        create_stream_reader(spark).schema(LISTING_SCHEMA).parquet(listing_path)
    )
    return ingest.stream_resources(with_content(file_stream, landing_folder), output)


def stream_transform_records(
    spark: SparkSession, source: str, output: str
) -> DataFrame:
    """Transform incoming records into facts and issues, skipping resources already marked done."""
    runs = read_table(spark, source, "transform_runs")
    return ingest.stream_transform(
        read_table_stream(spark, source, "source_records"), runs, output
    )


def stream_entity_upserts(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upsert the current value of each entity field as facts arrive."""
    return ingest.stream_current_values(
        read_table_stream(spark, source, "fact_store"), output
    )


def stream_daily_fetch_health(
    spark: SparkSession, source: str, output: str
) -> DataFrame:
    """Maintain daily fetch totals per collection, updating past days when rows arrive late."""
    return monitoring.stream_fetch_health(
        read_table_stream(spark, source, "fetch_log"), output
    )


def stream_endpoint_state(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Track each endpoint's current resource and consecutive failures, and flag broken endpoints."""
    return monitoring.stream_endpoint_states(
        read_table_stream(spark, source, "fetch_log"), output
    )


def stream_transform_lag(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Match incoming fetches with incoming transform runs to compute each resource's transform lag."""
    fetch_log, runs = (
        read_table_stream(spark, source, table)
        for table in ("fetch_log", "transform_runs")
    )
    return monitoring.stream_transform_lags(fetch_log, runs, output)


JOBS = [
    stream_new_resources,
    stream_transform_records,
    stream_entity_upserts,
    stream_daily_fetch_health,
    stream_endpoint_state,
    stream_transform_lag,
]
