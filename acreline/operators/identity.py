"""Entity resolution by redirect, shared reference or shared geometry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acreline.functions.text import ascii_lower
from acreline.functions.values import try_cast_field
from acreline.operators.entities import get_current_field, current_values
from acreline.operators.graph import connected_components, resolve_links
from acreline.operators.joins import prepare_for_skew_join
from acreline.sources.scratch import materialize

# Providers use these for a missing reference or geometry, so a match on them does not indicate a duplicate.
PLACEHOLDER_REFERENCE = "tbc"
PLACEHOLDER_GEOMETRY = "POINT (0 0)"


def resolve_redirects(facts: DataFrame) -> DataFrame:
    """Resolve each replaced entity to the final entity in its redirect chain.

    The ``outcome`` is 'resolved', 'dangling' if the final entity has no facts, or 'loop' if the chain has a cycle.
    """
    edges = get_current_field(facts, "replaced_by").select(
        "dataset",
        F.col("entity").alias("node"),
        try_cast_field(F.col("replaced_by"), "integer").alias("target"),
    )
    resolved = resolve_links(edges.dropna(), ["dataset"])
    join_keys = ["dataset", "target"]
    entities = facts.select("dataset", F.col("entity").alias("target"))
    existing = entities.join(
        resolved.select(join_keys).distinct(), join_keys, "left_semi"
    ).distinct()
    terminates = F.col("ends")
    return resolved.join(
        prepare_for_skew_join(existing).withColumn("exists", F.lit(True)),
        join_keys,
        "left",
    ).select(
        "dataset",
        F.col("node").alias("entity"),
        F.when(terminates, F.col("target")).alias("final_entity"),
        F.when(terminates, F.col("hops")).alias("n_hops"),
        F.when(~terminates, "loop")
        .when(F.col("exists"), "resolved")
        .otherwise("dangling")
        .alias("outcome"),
    )


def find_duplicate_clusters(facts: DataFrame) -> DataFrame:
    """Return entities connected by shared references or geometries, with their cluster ID and size.

    Entities that share a value are each linked to the lowest entity number among them, giving n edges instead of n^2.
    """
    is_reference = F.col("field") == "reference"
    value = F.when(is_reference, ascii_lower("value")).otherwise(F.col("value"))
    placeholder = F.when(is_reference, PLACEHOLDER_REFERENCE).otherwise(
        PLACEHOLDER_GEOMETRY
    )
    match_keys = ["dataset", "field", "digest"]
    digests = materialize(
        current_values(facts.filter(F.col("field").isin("reference", "geometry")))
        .filter((value != "") & (value != placeholder))
        .select(
            "dataset",
            "field",
            F.unhex(F.sha2(value, 256)).alias("digest"),
            F.col("entity").alias("a"),
        )
    )
    duplicates = (
        digests.groupBy(match_keys)
        .agg(F.min("a").alias("b"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    components = materialize(
        connected_components(
            digests.join(materialize(duplicates), match_keys), ["dataset"]
        )
    )
    cluster_sizes = prepare_for_skew_join(
        components.groupBy("dataset", "component").count()
    )
    return components.join(cluster_sizes, ["dataset", "component"]).select(
        "dataset",
        F.col("node").alias("entity"),
        F.col("component").alias("cluster_id"),
        F.col("count").alias("cluster_size"),
    )
