"""Check that provenance uses one shuffle, adding more only for entities with too many facts for one task."""

import pytest

from acreline.operators import aggregates
from acreline.plans.entities import fact_provenance
from acreline.plans.entities_sql import FACT_PROVENANCE
from tests.compare import assert_matches_sql, get_shuffle_partitionings


def test_provenance_uses_single_shuffle(spark, unruly_source, spread_out):
    assert len(get_shuffle_partitionings(fact_provenance(spark, unruly_source))) == 1


@pytest.mark.parametrize("limit", [0, 5])
def test_provenance_matches_sql_for_skewed_entities(
    spark, unruly_source, monkeypatch, limit
):
    monkeypatch.setattr(aggregates, "MAX_GATHERED_ROWS", limit)
    provenance_df = fact_provenance(spark, unruly_source)
    assert len(get_shuffle_partitionings(provenance_df)) > 1
    assert_matches_sql(provenance_df, unruly_source, FACT_PROVENANCE)
