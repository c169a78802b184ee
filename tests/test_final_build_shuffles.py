"""Check that building the resource table and the tasks shuffles little data."""

import pytest

from acreline.operators import aggregates
from acreline.operators.fetches import summarise_log
from acreline.sources.tables import read_table
from tests.compare import to_multiset, get_shuffle_partitionings


def test_log_summary_does_not_shuffle_by_fetch_id_or_resource_endpoint_pair(
    spark, unruly_source
):
    partitionings = get_shuffle_partitionings(
        summarise_log(read_table(spark, unruly_source, "fetch_log"))
    )
    assert [
        keys
        for keys in partitionings
        if "fetch_id" in keys or ("resource" in keys and "endpoint" in keys)
    ] == []


@pytest.mark.parametrize(("operator", "table"), [(summarise_log, "fetch_log")])
def test_splitting_hot_keys_preserves_results(
    spark, unruly_source, monkeypatch, operator, table
):
    df = read_table(spark, unruly_source, table)
    expected = to_multiset(operator(df))
    monkeypatch.setattr(aggregates, "MAX_GATHERED_ROWS", 1)
    assert len(get_shuffle_partitionings(split_df := operator(df))) > 2
    assert to_multiset(split_df) == expected
