"""Check that planning a shuffle avoids recomputing its input where possible."""

import pytest
from pyspark.sql import functions as F
from acreline.operators import aggregates
from acreline.sources.tables import read_table
from tests.compare import to_tuples
from tests.tables import at, make_dataframe


def test_hash_partitioning_preserves_null_and_empty_keys_and_splits_hot_keys(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr(aggregates, "MAX_GATHERED_ROWS", 50)
    group_sizes = {"hot": 200, None: 10, "": 10}
    data = [(key, i) for key, size in group_sizes.items() for i in [None, *range(size)]]
    distinct_df = aggregates.distinct_by_key(
        make_dataframe(spark, "key string, n bigint", data * 2), ["key"], ranged=False
    )
    rows = to_tuples(distinct_df.withColumn("task", F.spark_partition_id()))
    assert len(rows) == len(data) and {row[:2] for row in rows} == set(data)
    assert {
        key
        for key in group_sizes
        if len({partition_id for row_key, _, partition_id in rows if row_key == key})
        > 1
    } == {"hot"}
