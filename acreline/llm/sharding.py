"""Balance indivisible groups of rows across shards by byte size, using Karmarkar-Karp differencing.

A single task can only process a limited number of groups, so the few heavy groups are assigned first, recursively,
and the rest are hashed into buckets. Each bucket is seeded with its proportional share of the heavy groups' shard
loads as an extra partial partition, and so compensates for that share of their imbalance.
"""

import math
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acreline.llm.tasks import Columns, repartition_round_robin, map_groups
from acreline.operators.ordered import with_row_index
from acreline.sources.scratch import materialize

GROUPS_PER_TASK = 20_000

# A group is heavy if fewer than this many groups of its size would fill one bucket's share of a shard.
SMALL_GROUPS_PER_PART = 32


def partition_by_differencing(sizes: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Return the shard index for each item, given the shards' existing ``loads``.

    Each item starts as its own partial partition. The two with the largest spread are merged, pairing the largest
    subset of one with the smallest of the other, until one remains. A partial partition is a list of its non-empty
    subsets in descending order of sum, each stored as a (sum, representative item) tuple.
    """
    n_items, n_shards = len(sizes), len(loads)

    def make_heap_entry(subsets: list[tuple[float, int]]) -> tuple:
        subsets.sort(reverse=True)
        return (
            (subsets[-1][0] if len(subsets) == n_shards else 0) - subsets[0][0],
            subsets[0][1],
            subsets,
        )

    heap = [make_heap_entry([(size, item)]) for item, size in enumerate(sizes.tolist())]
    heap.append(
        make_heap_entry(
            [(load, n_items + shard) for shard, load in enumerate(loads.tolist())]
        )
    )
    heapify(heap)
    parents = list(range(n_items + n_shards))
    while len(heap) > 1:
        first = heappop(heap)[-1]
        second = heappop(heap)[-1]
        merged = first[: n_shards - len(second)] + second[: n_shards - len(first)]
        for i in range(n_shards - len(second), len(first)):
            (size, root), (other_size, other_root) = first[i], second[n_shards - 1 - i]
            parents[other_root] = root
            merged.append((size + other_size, root))
        heappush(heap, make_heap_entry(merged))

    roots = np.array(parents)
    while not np.array_equal(next_roots := roots[roots], roots):
        roots = next_roots
    shard_by_root = np.empty(len(roots), np.int32)
    shard_by_root[roots[n_items:]] = np.arange(n_shards)
    return shard_by_root[roots[:n_items]]


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    group: Column,
    order: Column,
    groups_per_task: int = GROUPS_PER_TASK,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's contiguous 0-based index within its shard, sorted by ``order``.

    Rows with the same ``group``, compared as strings, share a shard even if that causes skew; null is treated as the
    empty string. A null or negative ``size`` counts as 0. All rows are kept, including duplicates, and rows that tie
    on ``order`` get adjacent slots. Shard assignment depends only on the groups, not on input row order. Some shards
    stay empty if there are fewer groups than shards, and an empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key = F.unhex(F.md5(F.coalesce(group.cast("string"), F.lit(""))))
    weight = F.greatest(size.cast("bigint"), F.lit(0))
    keyed = materialize(
        df.select(
            key.alias("key"),
            weight.alias("size"),
            order.alias("order"),
            F.struct("*").alias("row"),
        )
    )
    groups = materialize(keyed.groupBy("key").agg(F.sum("size").alias("size")))
    groups_per_bucket = max(groups_per_task, 4 * SMALL_GROUPS_PER_PART * n_shards)
    assigned = keyed.join(
        _place(groups, n_shards, groups_per_bucket).drop("size"), "key"
    ).select("row", "shard", "order")
    input_columns = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return with_row_index(assigned, ["shard"], ["order"]).select(
        *input_columns, "shard", F.col("place").alias("slot")
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write assigned rows to a new directory as Parquet, partitioned by shard and sorted by slot."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _place(groups: DataFrame, n_shards: int, groups_per_bucket: int) -> DataFrame:
    """Assign a ``shard`` to each (key, size) group. Fewer than half can be heavy, so the recursion is shallow."""
    n_groups, total_size = groups.agg(F.count("*"), F.sum("size")).first()
    n_buckets = math.ceil(n_groups / groups_per_bucket)
    loads = np.zeros(n_shards)
    if n_buckets <= 1:
        return materialize(_balance_buckets(groups, 1, loads))
    is_heavy = F.col("size") > total_size / (
        n_buckets * n_shards * SMALL_GROUPS_PER_PART
    )
    heavy_groups = _place(groups.filter(is_heavy), n_shards, groups_per_bucket)
    for shard, load in heavy_groups.groupBy("shard").sum("size").collect():
        loads[shard] = load
    light_groups = _balance_buckets(
        groups.filter(~is_heavy), n_buckets, loads / max(total_size - loads.sum(), 1)
    )
    return materialize(light_groups).unionByName(heavy_groups)


def _balance_buckets(
    groups: DataFrame, n_buckets: int, loads_per_byte: np.ndarray
) -> DataFrame:
    bucketed = repartition_round_robin(
        groups.withColumn("bucket", F.pmod(F.hash("key"), n_buckets)),
        "bucket",
        n_buckets,
    )
    balance = partial(_balance_bucket, loads_per_byte)
    return map_groups(bucketed, "bucket", balance, "key binary, size bigint, shard int")


def _balance_bucket(loads_per_byte: np.ndarray, groups: pa.Table) -> Columns:
    groups = groups.sort_by("key")
    sizes = groups["size"].to_numpy()
    yield groups["key"], sizes, partition_by_differencing(
        sizes, loads_per_byte * sizes.sum()
    )
