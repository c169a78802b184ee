"""Link resolution, connected components and transitive closure at any depth, in O(log depth) passes.

Every pass is materialized to shared storage. That truncates lineage, limits the cost of a lost executor to one pass,
and keeps every join between plain tables, so adaptive query execution can split skew from high-degree nodes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acreline.sources.scratch import materialize

JUMPS_PER_PASS = 3


def resolve_links(links: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Resolve (node, target) links, at most one per node, to their terminal target by pointer jumping.

    Returns every node with that ``target``, the number of ``hops`` to it and an ``ends`` flag. If the chain leads
    into a cycle, ``ends`` is false and target and hops are undefined. Links are resolved per ``group_keys`` group.
    """
    paths = materialize(
        links.withColumns({"hops": F.lit(1).cast("bigint"), "ends": F.lit(False)})
    )
    unresolved_count = None
    while True:
        next_hops = paths.select(
            *group_keys,
            F.col("node").alias("target"),
            F.struct("target", "hops", "ends").alias("next"),
        )
        active_paths = paths.filter(~F.col("ends"))
        for _ in range(JUMPS_PER_PASS):
            active_paths = active_paths.join(
                next_hops, [*group_keys, "target"], "left"
            ).select(
                *group_keys,
                "node",
                F.coalesce("next.target", "target").alias("target"),
                (F.col("hops") + F.coalesce("next.hops", F.lit(0))).alias("hops"),
                F.coalesce("next.ends", F.lit(True)).alias("ends"),
            )
        paths = materialize(active_paths.unionByName(paths.filter("ends")))
        # A terminating chain has a node at every shorter distance, so if a pass resolves nothing, only cycles remain.
        previous_count = unresolved_count
        unresolved_count = paths.filter(~F.col("ends")).count()
        if unresolved_count in (0, previous_count):
            return paths


def connected_components(edges: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` of the (a, b) edges with ``component``, the smallest node in its connected component.

    Each pass links every node to its smallest neighbour and contracts the resulting trees to their roots. Nodes
    whose only edge is a self-loop are omitted.
    """

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(
            *group_keys, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        return ordered.filter(F.col("a") != F.col("b")).distinct()

    def map_to_roots(df: DataFrame, roots: DataFrame, node_col: str) -> DataFrame:
        lookup = roots.select(
            *group_keys,
            F.col("node").alias(node_col),
            F.col("component").alias("_root"),
        )
        joined = df.join(lookup, [*group_keys, node_col], "left")
        return joined.withColumn(node_col, F.coalesce("_root", node_col)).drop("_root")

    edges = materialize(normalize_edges(edges))
    labels = edges.select(
        *group_keys, F.col("a").alias("node"), F.col("b").alias("component")
    ).limit(0)
    while not edges.isEmpty():
        links = edges.groupBy(*group_keys, F.col("a").alias("node")).agg(
            F.min("b").alias("target")
        )
        roots = resolve_links(links, group_keys).select(
            *group_keys, "node", F.col("target").alias("component")
        )
        labels = map_to_roots(labels, roots, "component").unionByName(roots)
        edges = materialize(
            normalize_edges(map_to_roots(map_to_roots(edges, roots, "a"), roots, "b"))
        )
    return labels.select(
        *group_keys, F.explode(F.array("node", "component")).alias("node"), "component"
    ).distinct()


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Expand (node, parent) rows into unique (node, ancestor) pairs. A node in a cycle is not its own ancestor."""
    closure = parents.select(
        "node",
        F.col("parent").alias("ancestor"),
        F.lit(1).cast("bigint").alias("steps"),
    )
    closure = materialize(closure.filter(F.col("node") != F.col("ancestor")))
    depth = 1
    while not (frontier := closure.filter(F.col("steps") == depth)).isEmpty():
        extended_paths = (
            frontier.select("node", F.col("ancestor").alias("via"))
            .join(closure.withColumnRenamed("node", "via"), "via")
            .filter(F.col("node") != F.col("ancestor"))
            .select("node", "ancestor", (F.col("steps") + depth).alias("steps"))
        )
        closure = materialize(
            closure.unionByName(extended_paths)
            .groupBy("node", "ancestor")
            .agg(F.min("steps").alias("steps"))
        )
        depth *= 2
    return closure.drop("steps")
