"""Jobs that report on published entities: value provenance, change history and entity resolution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acreline import defaults
from acreline.functions.times import timestamp_literal
from acreline.operators import history, identity
from acreline.operators.entities import assemble_dataset
from acreline.sources.tables import read_table


def fact_provenance(spark: SparkSession, source: str) -> DataFrame:
    """List each distinct statement about an entity, with where and when it was recorded and whether it is current."""
    return history.build_provenance(read_table(spark, source, "fact_store"))


def entity_field_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the validity intervals of each field value, for point-in-time queries on a dataset."""
    return history.build_field_history(read_table(spark, source, "fact_store"))


def entities_at_build(
    spark: SparkSession, source: str, *, built_at: datetime = defaults.PREVIOUS_BUILD
) -> DataFrame:
    """Reconstruct the entities published by an earlier build from the facts collected before ``built_at``."""
    facts = read_table(spark, source, "fact_store")
    return assemble_dataset(
        facts.filter(F.col("collected_at") < timestamp_literal(built_at))
    )


def entity_change_feed(
    spark: SparkSession, source: str, *, since: datetime = defaults.PREVIOUS_BUILD
) -> DataFrame:
    """List the published values that have changed since a timestamp, for consumers that replicate a dataset."""
    return history.build_change_feed(read_table(spark, source, "fact_store"), since)


def provider_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find the entity fields with conflicting values across providers, and which provider's value is published."""
    return history.find_conflicts(read_table(spark, source, "fact_store"))


def field_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Profile the completeness and cardinality of each field in the assembled datasets."""
    return history.compute_completeness(read_table(spark, source, "fact_store"))


def resolve_entity_redirects(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each replaced entity's redirect chain to its final target."""
    return identity.resolve_redirects(read_table(spark, source, "fact_store"))


def duplicate_entity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster duplicate entities by shared references and geometries."""
    return identity.find_duplicate_clusters(read_table(spark, source, "fact_store"))


JOBS = [
    fact_provenance,
    entity_field_history,
    entities_at_build,
    entity_change_feed,
    provider_conflicts,
    field_completeness,
    resolve_entity_redirects,
    duplicate_entity_clusters,
]
