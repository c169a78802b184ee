from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from acreline.llm import queries
from acreline.llm.sharding import assign_shards, partition_by_differencing, write_shards
from tests.compare import to_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_dataframe


def get_shard_loads(rows: list[tuple]) -> list[int]:
    """Return sorted shard loads from (group, size, shard, slot) rows, asserting one shard per group and contiguous slots."""
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for group, size, shard, slot in rows:
        shards_by_group[group].add(shard)
        slots_by_shard[shard].append(slot)
        loads[shard] += size or 0
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(loads.values())


def test_differencing_matches_known_partitions():
    for sizes, n_shards, expected_loads in [
        ([8, 7, 6, 5, 4], 2, [14, 16]),
        ([8, 7, 6, 5, 4], 3, [8, 11, 11]),
        ([3], 2, [0, 3]),
    ]:
        shards = partition_by_differencing(np.array(sizes), np.zeros(n_shards))
        assert sorted(np.bincount(shards, sizes, n_shards)) == expected_loads


def test_differencing_balances_initial_loads_better_than_greedy():
    sizes = np.random.default_rng(9).integers(1000, 100_000, 3000)
    initial_loads = np.arange(8) * 1e6
    greedy_loads = initial_loads.copy()
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.argmin()] += size
    assert (
        np.ptp(
            initial_loads
            + np.bincount(partition_by_differencing(sizes, initial_loads), sizes)
        )
        < np.ptp(greedy_loads) / 10
    )


def test_balances_shards_when_groups_exceed_bucket_size(spark):
    rng = np.random.default_rng(10)
    groups = np.concatenate([np.arange(8000), np.full(1500, -1), np.full(900, -2)])
    table = pa.table(
        {"g": groups, "bytes": rng.integers(1, 2000, len(groups)), "shard": groups}
    )
    assigned_df = assign_shards(
        spark.createDataFrame(table),
        5,
        F.col("bytes"),
        F.col("g"),
        F.col("g"),
        groups_per_task=1,
    )
    loads = get_shard_loads(to_tuples(assigned_df))
    assert len(loads) == 5 and loads[-1] - loads[0] < 1e-4 * loads[0]


def test_skewed_group_gets_dedicated_shard(spark):
    skewed_df = spark.range(3000).select(
        F.greatest("id", F.lit(999)).alias("g"), F.lit(10).alias("bytes")
    )
    assigned_df = assign_shards(skewed_df, 5, F.col("bytes"), F.col("g"), F.col("g"))
    assert get_shard_loads(to_tuples(assigned_df)) == [5000, 5000, 5000, 5000, 10_000]


def test_edge_case_rows_are_preserved_and_written_in_slot_order(spark, output):
    documents_df = make_dataframe(spark, EDGE_CASE_ROWS)
    assigned_df = assign_shards(
        documents_df, 3, F.octet_length("text"), F.col("text"), F.col("doc_id")
    )
    assert Counter(to_tuples(assigned_df.drop("shard", "slot"))) == Counter(
        to_tuples(documents_df)
    )
    assert (
        len(
            get_shard_loads(
                to_tuples(
                    assigned_df.select("text", F.octet_length("text"), "shard", "slot")
                )
            )
        )
        == 3
    )
    write_shards(assigned_df, output)
    for shard in range(3):
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) != []


def test_empty_input_returns_no_rows(spark):
    assert (
        to_tuples(
            assign_shards(
                make_dataframe(spark, []), 4, F.lit(1), F.col("text"), F.col("doc_id")
            )
        )
        == []
    )


def test_sample_documents_are_balanced_across_forty_shards(spark, sample_source):
    rows = to_tuples(
        queries.balanced_shards(spark, sample_source).select(
            "text_crc32", "size", "shard", "slot"
        )
    )
    loads = get_shard_loads(rows)
    group_sizes = Counter()
    for group, size, _, _ in rows:
        group_sizes[group] += size
    assert len(loads) == 40 and loads[-1] <= max(1.01 * loads[0], *group_sizes.values())
