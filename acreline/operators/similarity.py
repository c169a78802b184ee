"""Compare resources by content, defined as their set of distinct (entity, field, value) statements.

Statements are hashed to 128 bits before any shuffle, and sets are reduced to fixed-size aggregates, so long
values are never shuffled and no large resource is collected into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acreline.functions.text import fingerprint
from acreline.model import RESOURCE_KEY
from acreline.operators.aggregates import order_sort_keys, distinct_by_key
from acreline.operators.joins import salted_join, prepare_for_skew_join
from acreline.sources.scratch import materialize

# MinHash LSH parameters. Two sets share a band with probability 0.9995 at similarity 0.85, and 0.06 at 0.4.
BANDS = 16
HASHES_PER_BAND = 6

# LSH buckets with more sets than this are salted to spread them across tasks.
SETS_PER_SALT = 100

# Pairs whose combined statement count exceeds this are split into hash partitions for comparison.
STATEMENTS_PER_PART = 50_000


def _select_statements(facts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct hashed statements of each resource.

    A resource's statements stay colocated, so a later aggregation shuffles one row for it instead of one per task.
    """
    return distinct_by_key(
        facts.select(
            *RESOURCE_KEY, *extra_columns, *fingerprint("entity", "field", "value")
        ),
        RESOURCE_KEY,
    )


def _content_hash() -> Column:
    """Return an order-independent aggregate hash of a set of statements."""
    return F.struct(F.bit_xor("high").alias("high"), F.bit_xor("low").alias("low"))


def compare_resources(transitions: DataFrame, facts: DataFrame) -> DataFrame:
    """Append counts of added, removed, changed and unchanged entities to each (dataset, old_resource, new_resource).

    Rows for which either resource has no facts are dropped. Each pair is compared once, however often endpoints
    switch between the two, by looking up the smaller resource's entities in the larger.
    """
    by_entity = _select_statements(facts, "entity").groupBy(*RESOURCE_KEY, "entity")
    entities = materialize(by_entity.agg(_content_hash().alias("content")))
    entity_counts = prepare_for_skew_join(entities.groupBy(RESOURCE_KEY).count())
    old, new = (
        F.struct(F.col(f"n_{side}").alias("n"), F.col(f"{side}_resource").alias("id"))
        for side in ("old", "new")
    )
    with_counts = materialize(
        transitions.join(
            entity_counts.toDF("dataset", "old_resource", "n_old"),
            ["dataset", "old_resource"],
        )
        .join(
            entity_counts.toDF("dataset", "new_resource", "n_new"),
            ["dataset", "new_resource"],
        )
        .withColumns(
            {"smaller": F.least(old, new)["id"], "larger": F.greatest(old, new)["id"]}
        )
    )
    pair_keys = ["dataset", "smaller", "larger"]
    overlap_counts = (
        with_counts.select(pair_keys)
        .distinct()
        .join(
            entities.toDF("dataset", "smaller", "entity", "content"),
            ["dataset", "smaller"],
        )
        .join(
            entities.toDF("dataset", "larger", "entity", "other_content"),
            ["dataset", "larger", "entity"],
        )
        .groupBy(pair_keys)
        .agg(
            F.count("*").alias("n_both"),
            F.count_if(F.col("content") == F.col("other_content")).alias("n_same"),
        )
    )
    n_both = F.col("n_both")
    return (
        with_counts.join(overlap_counts, pair_keys, "left")
        .fillna(0, ["n_both", "n_same"])
        .select(
            *transitions.columns,
            (F.col("n_new") - n_both).alias("n_added"),
            (F.col("n_old") - n_both).alias("n_removed"),
            (n_both - F.col("n_same")).alias("n_changed"),
            "n_same",
        )
    )


def find_near_duplicates(facts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the resource pairs within each dataset whose Jaccard ``similarity`` is at least ``threshold``.

    Exact duplicates are grouped first and are always found. MinHash LSH then generates candidate pairs from the
    distinct sets, and their similarity is computed exactly, regardless of size. Matches are expanded into resource
    pairs only in the final step.
    """
    statements = materialize(_select_statements(facts))
    resources = materialize(_summarise_resources(statements))
    summary = F.min_by(F.struct("resource", "n", "bands"), "resource").alias("summary")
    distinct_sets = resources.groupBy("content", "dataset").agg(
        summary, F.count("*").alias("copies")
    )
    distinct_sets = materialize(
        distinct_sets.select("dataset", "content", "copies", "summary.*")
    )
    exact_matches = distinct_sets.filter(F.col("copies") > 1).select(
        "dataset", "content", "content", F.lit(1.0)
    )
    matches = (
        _compute_similarity(_find_candidate_pairs(distinct_sets, threshold), statements)
        .filter(F.col("similarity") >= threshold)
        .union(exact_matches)
    )

    left_matches = materialize(
        matches.join(
            _suffix_columns(resources, "a", "content", "resource", "n"),
            ["dataset", "content_a"],
        )
    )
    a, b = (
        F.struct(
            F.col(f"resource_{suffix}").alias("id"), F.col(f"n_{suffix}").alias("n")
        )
        for suffix in "ab"
    )
    first, second = F.least(a, b), F.greatest(a, b)
    return (
        salted_join(
            left_matches,
            _suffix_columns(resources, "b", "content", "resource", "n"),
            ["dataset", "content_b"],
        )
        .filter(
            (F.col("content_a") != F.col("content_b"))
            | (F.col("resource_a") < F.col("resource_b"))
        )
        .select(
            "dataset",
            first["id"].alias("resource_a"),
            second["id"].alias("resource_b"),
            "similarity",
            first["n"].alias("n_a"),
            second["n"].alias("n_b"),
        )
    )


def _suffix_columns(
    df: DataFrame, suffix: str, *columns: str, keys: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Select one side of a self-join: the join keys, plus ``columns`` renamed with ``suffix``."""
    return df.select(
        *keys, *[F.col(column).alias(f"{column}_{suffix}") for column in columns]
    )


def _summarise_resources(statements: DataFrame) -> DataFrame:
    """Compute the ``content`` hash, statement count ``n`` and MinHash ``bands`` of each resource."""

    def hash_band(band_index: int) -> Column:
        seeds = range(band_index * HASHES_PER_BAND, (band_index + 1) * HASHES_PER_BAND)
        return F.expr(
            f"xxhash64({band_index}, {', '.join(f'min(xxhash64({seed}, high))' for seed in seeds)})"
        )

    bands = F.array(*map(hash_band, range(BANDS))).alias("bands")
    by_resource = statements.groupBy(order_sort_keys(RESOURCE_KEY))
    return by_resource.agg(
        _content_hash().alias("content"), F.count("*").alias("n"), bands
    )


def _find_candidate_pairs(distinct_sets: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs of distinct sets that share an LSH band and whose size ratio is at least ``threshold``.

    Pairs are deduplicated by keeping only the match on their first shared band.
    """
    bucket_keys = ["band", "dataset"]
    exploded_bands = distinct_sets.select(
        "dataset", "content", F.explode("bands").alias("band")
    )
    shared_buckets = prepare_for_skew_join(
        exploded_bands.groupBy(bucket_keys).count().filter(F.col("count") > 1)
    )
    members = materialize(
        exploded_bands.join(shared_buckets, bucket_keys, "left_semi").join(
            distinct_sets, ["dataset", "content"]
        )
    )
    left, right = (
        _suffix_columns(
            members, suffix, "content", "resource", "n", "bands", keys=bucket_keys
        )
        for suffix in "ab"
    )

    first_shared_band = F.coalesce(
        *[
            F.expr(f"if(bands_a[{i}] = bands_b[{i}], bands_a[{i}], null)")
            for i in range(BANDS)
        ]
    )
    has_similar_size = F.least("n_a", "n_b") / F.greatest("n_a", "n_b") >= threshold
    return materialize(
        salted_join(left, right, bucket_keys, SETS_PER_SALT)
        .filter(
            (F.col("content_a") < F.col("content_b"))
            & has_similar_size
            & (F.col("band") == first_shared_band)
        )
        .drop("band", "bands_a", "bands_b")
    )


def _compute_similarity(candidates: DataFrame, statements: DataFrame) -> DataFrame:
    """Compute the exact Jaccard similarity of each pair, as (dataset, content_a, content_b, similarity).

    The intersection size is the number of statements that occur twice within the pair.
    """
    pair_keys = ["dataset", "content_a", "content_b"]
    resource = F.explode(F.array("resource_a", "resource_b")).alias("resource")
    pair_resources = candidates.select(
        *pair_keys, (F.col("n_a") + F.col("n_b")).alias("n"), resource
    )
    partition_key = F.pmod("low", F.ceil(F.col("n") / STATEMENTS_PER_PART)).alias(
        "part"
    )
    intersection_size = F.count("*")
    return (
        salted_join(statements, pair_resources, ["resource", "dataset"])
        .select(*pair_keys, "n", partition_key, "high", "low")
        .repartition(*pair_keys, "part")
        .groupBy("high", "low", *pair_keys, "n", "part")
        .count()
        .filter(F.col("count") > 1)
        .groupBy(pair_keys)
        .agg((intersection_size / (F.max("n") - intersection_size)).alias("similarity"))
    )
