"""Tests for the operators that replace windows, joins and recursion on data with heavily skewed keys."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from acreline.operators.aggregates import sum_counts, distinct_with_counts, to_counts
from acreline.operators.graph import find_ancestors, connected_components, resolve_links
from acreline.operators.joins import salted_join
from acreline.operators.ordered import with_preceding_aggregates
from acreline.operators.storage import find_compaction_candidates
from tests.compare import assert_rows, to_multiset, to_tuples
from tests.tables import make_dataframe


def test_preceding_aggregates_match_window_and_split_hot_key(spark, spread_out):
    rng = Random(1)
    data = [
        (
            rng.choice(["hot"] * 6 + ["a", "z", None]),
            i,
            rng.choice([None] * 300 + [1, -5]),
        )
        for i in range(3000)
    ]
    df = make_dataframe(
        spark, "key string, time bigint, amount bigint", rng.sample(data, len(data))
    )
    amount_time = F.when(F.col("amount").isNotNull(), F.col("time"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*",
        F.coalesce(F.sum("amount").over(preceding_window), F.lit(0)),
        F.max(amount_time).over(preceding_window),
    )
    actual_df = with_preceding_aggregates(
        df,
        ["key"],
        ["time"],
        sums={"total": F.col("amount")},
        maxima={"known": amount_time},
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)
    partition_totals_df = actual_df.groupBy("key", F.spark_partition_id()).agg(
        F.sum("total")
    )
    assert len([row for row in to_tuples(partition_totals_df) if row[0] == "hot"]) > 2


def test_salted_join_matches_plain_join_and_splits_hot_key(spark, spread_out):
    left_df = make_dataframe(
        spark,
        "key string, a bigint",
        [("hot", i % 150) for i in range(200)] + [("cold", 0), (None, 0)],
    )
    right_df = make_dataframe(
        spark,
        "key string, b bigint",
        [("hot", 1), ("hot", 1), ("hot", 2), ("cold", 3), ("alone", 4)],
    )
    joined_df = salted_join(left_df, right_df, ["key"], rows_per_salt=10)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
    assert (
        max(n for _, n in to_tuples(joined_df.groupBy(F.spark_partition_id()).count()))
        < 300
    )


def test_sum_counts_matches_null_keys_and_fills_missing_counts_with_zero(spark):
    df = make_dataframe(spark, "key string", [(None,), (None,), ("",)])
    totals_df = sum_counts(
        ["key"],
        to_counts(df, ["key"], "a"),
        to_counts(df.filter("key IS NULL"), ["key"], "b"),
    )
    assert_rows(totals_df, [(None, 2, 2), ("", 1, 0)])


def test_resolve_links_handles_long_chains_and_cycles(spark):
    rng = Random(2)
    links = {("chain", i): i + 1 for i in range(1500)}
    links |= {("loop", i): (i + 1) % 700 for i in range(700)} | {
        ("loop", -1): 5,
        ("loop", -2): -2,
    }
    links |= {("random", i): rng.randrange(310) for i in range(300)}

    def follow_links(group: str, node: int) -> tuple:
        for hops in range(len(links) + 1):
            if (group, node) not in links:
                return node, hops
            node = links[group, node]
        return None, None

    links_df = make_dataframe(
        spark,
        "part string, node bigint, target bigint",
        [(*key, target) for key, target in links.items()],
    )
    resolved_df = resolve_links(links_df, ["part"])
    terminal_cols = [
        F.when(resolved_df.ends, resolved_df[name]) for name in ("target", "hops")
    ]
    assert_rows(
        resolved_df.select("part", "node", *terminal_cols),
        [(*key, *follow_links(*key)) for key in links],
    )


def test_connected_components_match_flood_fill(spark):
    rng = Random(4)
    path = rng.sample(range(200), 200)
    edges = [("path", a, b) for a, b in zip(path, path[1:])] + [
        ("star", 999, leaf) for leaf in range(500)
    ]
    edges += [("sparse", *rng.sample(range(300), 2)) for _ in range(170)]
    neighbours = defaultdict(set)
    for group, a, b in edges:
        neighbours[group, a].add(b)
        neighbours[group, b].add(a)
    labels = {}
    for group, start in sorted(neighbours):
        stack = [start]
        while stack:
            if (group, node := stack.pop()) not in labels:
                labels[group, node] = start
                stack += neighbours[group, node]
    components_df = connected_components(
        make_dataframe(spark, "part string, a bigint, b bigint", edges * 2), ["part"]
    )
    assert_rows(components_df, [(*key, label) for key, label in labels.items()])


@pytest.mark.parametrize(
    "parents",
    [
        {i: i + 1 for i in range(37)},
        {0: 1, 1: 2, 2: 3, 3: 4, 4: 5, 5: 1, 6: 6, 7: None},
    ],
)
def test_find_ancestors_handles_deep_chains_and_cycles_without_duplicates(
    spark, parents
):
    expected = set()
    for node, ancestor in parents.items():
        while ancestor not in (None, node) and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents.get(ancestor)
    assert_rows(
        find_ancestors(
            make_dataframe(spark, "node bigint, parent bigint", list(parents.items()))
        ),
        list(expected),
    )


def resources(df):
    return df.sparkSession.range(500).selectExpr(
        "concat('d', id % 2) AS dataset", "string(id) AS resource"
    )


def counted(df):
    return distinct_with_counts(
        df.join(resources(df), ["dataset", "resource"], "left_semi"),
        "dataset",
        "resource",
    )
