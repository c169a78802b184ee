"""Null-safe, skew-aware and Bloom filter join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acreline.session import get_shuffle_partitions
from acreline.sources.scratch import materialize

ROWS_PER_SALT = 2_000

# Bloom filter size in 64-bit words. The false positive rate is about 3% with two million keys.
FILTER_WORDS = 1 << 18


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or outer join on identically named key columns, using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how not in ("inner", "left"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to skewed data on its grouping keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, which an
    aggregate on the join keys does not. The extra shuffle is cheap and also tells AQE whether it can be broadcast.
    """
    return aggregated.hint("rebalance")


def distinct_after_join(joined: DataFrame) -> DataFrame:
    """Deduplicate the output of a potentially skewed join.

    A plain ``distinct`` would reuse the join's partitioning, keeping a hot key in one task and preventing AQE from
    splitting it. Grouping by a struct of the whole row forces a separate shuffle, after map-side deduplication.
    """
    return joined.select(F.struct("*").alias("row")).distinct().select("row.*")


def bloom_filter_anti_join(
    df: DataFrame, excluded: DataFrame, keys: list[str], reused: bool = False
) -> DataFrame:
    """Anti-join with a Bloom pre-filter, to avoid shuffling all of ``df`` when most of its rows are kept.

    A bounded-size Bloom filter of the ``excluded`` keys is broadcast. Rows that miss it skip the shuffle, and possible
    matches are anti-joined, so the result is exact. ``df`` is scanned twice, and key types must match on both sides.

    If ``reused`` is true, the filter and its few false positives are materialized eagerly. Each use of the result then
    scans ``df`` only once, with no shuffle.
    """
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = F.expr(f"pmod({hash_sql}, {FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 48, 56)
        )
    )
    bloom = excluded.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined = df.join(
        F.broadcast(materialize(bloom) if reused else bloom),
        word_index == F.col("_word"),
        "left",
    )
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bitmask) == bitmask
    false_positives = (
        joined.filter(might_match).select(df.columns).join(excluded, keys, "left_anti")
    )
    return (
        joined.filter(~might_match)
        .select(df.columns)
        .unionByName(materialize(false_positives) if reused else false_positives)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a salted inner join on keys that may be skewed on both sides.

    AQE detects skew by input size, but the risk here is output row explosion. A hot key's left rows are hashed into
    salt buckets and its right rows are replicated to every bucket, so no matches are lost.
    """
    salt_counts = left.groupBy(keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_parts")
    )
    hot_keys = materialize(salt_counts.filter(F.col("_parts") > 1))
    if hot_keys.isEmpty():
        return left.join(right, keys)
    n_salts = F.coalesce("_parts", F.lit(1))
    salted = left.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*left.columns), n_salts)
    )
    replicated = right.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    n_partitions = get_shuffle_partitions(left.sparkSession)
    salted_keys = [*keys, "_salt"]
    sides = [
        side.drop("_parts").repartition(n_partitions, *salted_keys)
        for side in (salted, replicated)
    ]
    return sides[0].join(sides[1], salted_keys).drop("_salt")
