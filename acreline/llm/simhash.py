"""Near-duplicate detection using SimHash fingerprints and exact Hamming distance search with vantage-point trees.

Fingerprints are deduplicated first. A top-level tree built from a sample partitions them into shards, and each
fingerprint is also replicated as a probe to any shard whose boundary it is close to. Each shard then builds its own
tree. The sample only affects load balancing, never which pairs are found.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice, pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acreline.functions.evaluation import with_pushdown_barrier
from acreline.llm.arrays import sizes_to_offsets, concat_ranges
from acreline.llm.documents import with_content_key, text_or_empty
from acreline.llm.tasks import (
    Batches,
    Columns,
    repartition_round_robin,
    map_batches,
    parallelism,
    extend_schema,
    slice_batches,
)
from acreline.llm.vantage import Branch, Leaf, VantageTree, route_to_leaves
from acreline.llm.words import Words
from acreline.operators.graph import connected_components
from acreline.operators.joins import prepare_for_skew_join
from acreline.sources.scratch import materialize

SHINGLE_SEED = 42
FINGERPRINTS_PER_SHARD = 2_000_000
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 4_000_000
LEAF_SIZE = 256
MAX_BUFFERED_PROBE_BATCHES = 200
PAIRS_PER_BATCH = 500_000


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are ASCII-lowercased word n-grams, including duplicates. A text with fewer than ``shingle_words`` words is
    a single shingle, and a null text or one without words has fingerprint 0.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    schema = extend_schema(texts, ["doc_id"], "fingerprint bigint")
    return map_batches(texts, partial(_fingerprint_batches, shingle_words), schema)


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Columns:
    for batch in slice_batches(batches):
        words = Words(pc.ascii_lower(batch["text"]))
        has_words = words.sizes > 0
        n_shingles = np.maximum(words.sizes - shingle_words + 1, has_words)
        lengths = np.repeat(np.minimum(words.sizes, shingle_words), n_shingles)
        shingles = words.runs(concat_ranges(words.bounds[:-1], n_shingles), lengths)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
            np.uint64,
            len(lengths),
        )
        offsets = sizes_to_offsets(n_shingles)[:-1][has_words]
        fingerprints = np.zeros(len(batch), np.uint64)
        for bit in np.arange(64, dtype=np.uint64):
            bit_counts = np.add.reduceat((hashes >> bit) & 1, offsets)
            fingerprints[has_words] |= (2 * bit_counts > n_shingles[has_words]).astype(
                np.uint64
            ) << bit
        yield batch["doc_id"], fingerprints.view(np.int64)


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = 2,
    per_shard: int = FINGERPRINTS_PER_SHARD,
) -> DataFrame:
    """Return each pair (a, b) of distinct ``fingerprint`` values within Hamming distance ``max_distance`` once."""
    distinct = materialize(fingerprints.select("fingerprint").dropna().distinct())
    return _search_shards(distinct, max_distance, per_shard, contract=False)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    per_shard: int = FINGERPRINTS_PER_SHARD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its near-duplicate group.

    Groups are connected components of fingerprints within ``max_distance``. There is one output row per input row,
    including duplicates, so an empty input returns no rows. Null and empty texts have fingerprint 0 and are grouped
    like any other; long texts are not truncated. Rows with a null id still connect other rows but never supply the
    component id, so a group with only such rows has a null id. Other columns are ignored.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = _search_shards(distinct, max_distance, per_shard, contract=True)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(distinct.join(components, "fingerprint"))
    min_ids = prepare_for_skew_join(
        members.groupBy("component").agg(F.min("first_id").alias("least_id"))
    )
    labels = distinct.join(
        members.join(min_ids, "component").select("fingerprint", "least_id"),
        "fingerprint",
        "left",
    )
    return fingerprints.join(prepare_for_skew_join(labels), "fingerprint").select(
        "doc_id",
        "fingerprint",
        F.coalesce("least_id", "first_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the minimum id in each group, with all its columns. On a tie, exactly one row is kept."""
    keyed = with_content_key(documents)
    groups = find_near_duplicate_groups(keyed, shingle_words, max_distance)
    canonical_ids = materialize(
        groups.filter(F.col("doc_id") == F.col("component_id"))
        .groupBy("doc_id")
        .count()
    )
    deduplicated = keyed.join(canonical_ids.filter("count = 1"), "doc_id", "left_semi")
    tied_ids = canonical_ids.filter("count > 1")
    if not tied_ids.isEmpty():
        deduplicated = deduplicated.union(
            keyed.join(tied_ids, "doc_id", "left_semi")
            .select(with_pushdown_barrier("*"))
            .dropDuplicates(["doc_id"])
        )
    return deduplicated.select("document.*")


def _search_shards(
    distinct: DataFrame, reach: int, per_shard: int, contract: bool
) -> DataFrame:
    points = distinct.select("fingerprint")
    n_points = points.count()
    n_shards = max(
        math.ceil(n_points / per_shard),
        min(parallelism(points.sparkSession), n_points // LEAF_SIZE),
        1,
    )
    sample_modulus = max(n_points // min(n_shards * SAMPLE_PER_SHARD, MAX_SAMPLE), 1)
    sample = (
        points.filter(F.pmod(F.xxhash64("fingerprint"), sample_modulus) == 0)
        .limit(MAX_SAMPLE)
        .toArrow()
    )
    routing_tree = VantageTree(
        sample["fingerprint"].to_numpy().view(np.uint64), len(sample) // n_shards + 1
    )
    routed = map_batches(
        points,
        partial(_route_to_shards, routing_tree.root, reach),
        "shard int, visits int, fingerprint bigint",
    )
    ordered = repartition_round_robin(
        routed, "shard", routing_tree.n_leaves
    ).sortWithinPartitions("shard", "visits")
    return map_batches(
        ordered, partial(_build_edges, reach, contract), "a bigint, b bigint"
    )


def _route_to_shards(root: Branch | Leaf, reach: int, batches: Batches) -> Columns:
    point_batches = (batch["fingerprint"].to_numpy() for batch in batches)
    for points in _coalesce_batches(point_batches):
        for shard, indices, is_primary in route_to_leaves(
            root, points.view(np.uint64), reach
        ):
            yield np.full(len(indices), shard.number, np.int32), (~is_primary).astype(
                np.int32
            ), points[indices]


def _coalesce_batches(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small batches to amortize the cost of tree traversal over many points."""
    while buffered := list(islice(arrays, MAX_BUFFERED_PROBE_BATCHES)):
        yield np.concatenate(buffered)


def _find_shard_pairs(reach: int, batches: Batches) -> Iterator[np.ndarray]:
    """Yield each shard's pairs within Hamming distance ``reach``.

    A shard's own points must come first, as they build its tree. Any number of probes are then streamed against it.
    """

    def split_by_key() -> Iterator[tuple[int, np.ndarray]]:
        for batch in filter(len, batches):
            keys = 2 * batch["shard"].to_numpy() + batch["visits"].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(keys)) + 1, len(batch)]
            ):
                yield keys[start], batch["fingerprint"].to_numpy()[start:end].view(
                    np.uint64
                )

    for key, group in groupby(split_by_key(), itemgetter(0)):
        point_batches = map(itemgetter(1), group)
        if key % 2 == 0:
            tree = VantageTree(np.concatenate(list(point_batches)), LEAF_SIZE)
            yield from tree.pairs(reach)
        else:
            for probes in _coalesce_batches(point_batches):
                yield from tree.pairs(reach, probes)


def _build_edges(reach: int, contract: bool, batches: Batches) -> Columns:
    def to_columns(pair_batches: list[np.ndarray]) -> np.ndarray:
        pairs = np.concatenate(pair_batches).view(np.int64)
        return np.ascontiguousarray(
            (_contract_to_stars(pairs) if contract else pairs).T
        )

    buffered, n_buffered = [], 0
    for pairs in _find_shard_pairs(reach, batches):
        buffered.append(pairs)
        n_buffered += len(pairs)
        if n_buffered >= PAIRS_PER_BATCH:
            yield to_columns(buffered)
            buffered, n_buffered = [], 0
    if buffered:
        yield to_columns(buffered)


def _contract_to_stars(pairs: np.ndarray) -> np.ndarray:
    """Replace the pairs with one edge from each point to its component's minimum point, preserving connectivity."""
    points, edges = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(points))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
    return np.column_stack((points, points[roots]))[points != points[roots]]
