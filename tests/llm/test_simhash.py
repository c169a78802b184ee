from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from acreline.llm import simhash
from acreline.llm.vantage import VantageTree, route_to_leaves
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_dataframe,
    generate_text,
    words_of,
)


def fingerprint(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_clustered_points(n_points: int) -> np.ndarray:
    """Generate unique points within three bits of random centres, with about a third of samples drawn from one cluster."""
    rng = np.random.default_rng(4)
    points = rng.integers(0, 2**64, 60, np.uint64)[
        np.maximum(rng.integers(-30, 60, n_points), 0)
    ]
    for _ in range(3):
        points ^= rng.integers(0, 2, n_points, np.uint64) << rng.integers(
            0, 64, n_points, np.uint64
        )
    return np.unique(points)


def brute_force_close_pairs(points: np.ndarray, max_distance: int) -> Counter:
    a, b = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )
    return Counter(map(frozenset, zip(points[a].tolist(), points[b].tolist())))


@pytest.mark.parametrize("reach", [0, 1, 2, 5])
def test_vantage_tree_finds_each_close_pair_once(reach):
    points = generate_clustered_points(2000)
    actual = [
        frozenset(pair)
        for pairs in VantageTree(points, 8).pairs(reach)
        for pair in pairs.tolist()
    ]
    assert Counter(actual) == brute_force_close_pairs(points, reach)


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(5).integers(0, 2**64, 20_000, np.uint64)
    tree = VantageTree(points, 64)
    assert sum(
        len(rows) for _, rows, _ in route_to_leaves(tree.root, points, 2)
    ) < 0.05 * tree.n_leaves * len(points)


def test_finds_cross_shard_pairs_once(spark):
    points = generate_clustered_points(3000)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": np.tile(points, 2).view(np.int64)})
    )
    actual = to_tuples(
        simhash.find_near_duplicate_pairs(fingerprints_df, 2, per_shard=40)
    )
    assert Counter(
        frozenset((a % 2**64, b % 2**64)) for a, b in actual
    ) == brute_force_close_pairs(points, 2)


def test_groups_match_brute_force_for_edge_cases_and_transitive_duplicates(spark):
    words = generate_text(20, 1700).split()
    rows = [
        *EDGE_CASE_ROWS,
        *((200 - n, " ".join(words[n : n + 1500])) for n in range(0, 150, 2)),
        (300, "ONE"),
    ]
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = [{value} for value in set(fingerprints)]
    for value in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= 2 for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            set().union(*matching_groups)
        ]
    group_id_by_fingerprint = {}
    for group in groups:
        ids = [
            i
            for (i, _), value in zip(rows, fingerprints)
            if value in group and i is not None
        ]
        group_id_by_fingerprint |= dict.fromkeys(group, min(ids, default=None))
    assert any(
        (a ^ b).bit_count() > 2 for group in groups for a in group for b in group
    )
    actual = to_tuples(
        simhash.find_near_duplicate_groups(make_dataframe(spark, rows), per_shard=5)
    )
    expected = [
        (i, value, group_id_by_fingerprint[value])
        for (i, _), value in zip(rows, fingerprints)
    ]
    assert Counter(
        (i, value % 2**64, group) for i, value, group in actual
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    duplicates = [(5, "a b c"), (5, "a b c"), (None, "A  b c"), (7, "a b C")]
    documents_df = make_dataframe(
        spark, [*duplicates, (5, "other words"), (None, "no id"), (8, None), (9, "")]
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(5, "a b c"), (5, "other words"), (None, "no id"), (8, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        to_tuples(simhash.find_near_duplicate_groups(make_dataframe(spark, []))) == []
    )
