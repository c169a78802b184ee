"""Cluster safety checks that results on small data cannot cover: scratch locations and query plan structure."""

import re
from unittest.mock import Mock

import pytest

from acreline.cli import JOBS
from acreline.sources import database, scratch


def explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def mock_session(conf: dict) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(getCheckpointDir=lambda: None, applicationId="app")
    )


def test_scratch_path_uses_shared_checkpoint_dir():
    cluster_conf = {"spark.master": "yarn", "spark.checkpoint.dir": "hdfs:///shared/"}
    assert scratch.new_scratch_path(mock_session(cluster_conf), "step").startswith(
        "hdfs:///shared/acreline/app/step-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_scratch_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(mock_session({"spark.master": master}), "step")
    assert scratch.new_scratch_path(
        mock_session({"spark.master": "local[2]"}), "step"
    ).startswith("file:")


def test_cluster_requires_shared_database(spark, output, monkeypatch):
    monkeypatch.setattr(database, "is_single_process", lambda _: False)
    with pytest.raises(ValueError, match=database.URL_SETTING):
        database.open_database(spark, None, output)


def test_collect_small_raises_over_limit_instead_of_truncating(spark):
    assert len(scratch.collect_small(spark.range(3), "names", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 names"):
        scratch.collect_small(spark.range(4), "names", limit=3)


@pytest.mark.parametrize(
    "name",
    [
        "pending_resources",
        "state_counts",
        "fact_provenance",
        "expired_files",
    ],
)
def test_plans_avoid_non_equi_joins_python_udfs_and_single_partitions(
    spark, unruly_source, spread_out, capsys, name
):
    plan = explain_plan(JOBS[name](spark, unruly_source), capsys)
    assert [
        term
        for term in ("Cartesian", "NestedLoop", "EvalPython", "SinglePartition")
        if term in plan
    ] == []


@pytest.mark.parametrize("name", ["slice_transform_batch"])
def test_top_k_applies_partial_limit_before_shuffle(spark, small_source, capsys, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        explain_plan(JOBS[name](spark, small_source), capsys),
    )
