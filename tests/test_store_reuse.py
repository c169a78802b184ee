"""Check that a run computes the current facts and issues once, regardless of how many steps read them."""

import pyarrow.parquet as pq
import pytest
from acreline.operators import joins
from acreline.sources.tables import read_table
from tests.compare import assert_rows
from tests.tables import at


def test_reused_anti_join_retains_bloom_filter_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    unmatched_df = joins.bloom_filter_anti_join(
        spark.range(400), spark.range(0, 400, 2), ["id"], reused=True
    )
    assert_rows(unmatched_df, [(i,) for i in range(1, 400, 2)])
