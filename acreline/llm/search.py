"""Exact top-k maximum inner product search, pruned using per-segment means and standard deviations.

For two vectors split into segments of length l, the squared distance is at least the sum over the segments of
l * ((difference of means)^2 + (difference of deviations)^2), and the bound tightens as segments get shorter. These
statistics preserve a vector's norm, so the lower bound on the distance makes their inner product an upper bound on that
of the vectors. Pairs are pruned from coarse to fine, and only those that can still enter the top k are scored exactly.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acreline.llm.arrays import from_list_array
from acreline.llm.tasks import Columns, map_cogroups, parallelism

SEGMENT_LENGTHS = (16, 4, 2)
QUERIES_PER_BLOCK = 16_384
CANDIDATES_PER_BLOCK = 32_768
QUERIES_PER_BATCH = 256
CANDIDATES_PER_BATCH = 1024
PAIRS_PER_BATCH = 2048
ROUNDING_MARGIN = 1e-9

_MAX_SCORE = 2**63 - 1
_NO_SCORE = -(2**63)


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
    queries_per_block: int = QUERIES_PER_BLOCK,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query, excluding the query's own id.

    Both inputs have an integer ``vec_id`` and a ``vector`` of integers, and may be of any size: they are split into
    blocks, and each pair of blocks is processed by one task. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``score``.

    Ties are broken by ascending id. Rows with a null id, vector or component are dropped, and shorter vectors are
    zero-padded. Duplicate candidates can appear more than once; queries are deduplicated by id, keeping the maximum
    vector. Scores are clamped to 64 bits, the result is empty if either input is empty, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_queries = _filter_valid_vectors(queries)
    valid_candidates = _filter_valid_vectors(candidates)
    n_query_blocks = max(math.ceil(valid_queries.count() / queries_per_block), 1)
    n_candidate_blocks = max(
        math.ceil(valid_candidates.count() / candidates_per_block),
        parallelism(queries.sparkSession) // n_query_blocks,
        1,
    )

    def assign_block(n_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), n_blocks)

    first_tile = assign_block(n_query_blocks) * n_candidate_blocks
    last_tile = F.lit(n_query_blocks * n_candidate_blocks - 1).cast("bigint")
    query_tiles = F.explode(F.sequence(first_tile, first_tile + n_candidate_blocks - 1))
    candidate_tiles = F.explode(
        F.sequence(
            assign_block(n_candidate_blocks),
            last_tile,
            F.lit(n_candidate_blocks).cast("bigint"),
        )
    )
    matches = map_cogroups(
        valid_queries.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("tile", query_tiles),
        valid_candidates.withColumn("tile", candidate_tiles),
        "tile",
        partial(_search_tile, k, segment_lengths),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def segment_statistics(values: np.ndarray, length: int) -> np.ndarray:
    """Compute per-segment means and standard deviations, scaled so their distances lower-bound the row distances."""
    segments = values.reshape(len(values), -1, length).astype(np.float64)
    return np.hstack((segments.mean(axis=2), segments.std(axis=2))) * math.sqrt(length)


def _prepare_vectors(
    tables: Sequence[pa.Table], segment_lengths: Sequence[int]
) -> list[Vectors]:
    """Zero-pad vectors to a common width, using the narrowest integer type that avoids inner product overflow."""
    ragged = [from_list_array(table["vector"]) for table in tables]
    alignment = math.lcm(*segment_lengths)
    width = alignment * max(
        math.ceil(np.diff(offsets).max(initial=1) / alignment) for _, offsets in ragged
    )
    score_bound = width * math.prod(
        max(int(values.max(initial=1)), -int(values.min(initial=0)))
        for values, _ in ragged
    )
    dtype = (
        np.int32
        if score_bound < 2**31
        else np.int64 if score_bound <= _MAX_SCORE else object
    )
    prepared = []
    for table, (values, offsets) in zip(tables, ragged):
        matrix = np.zeros((len(table), width), dtype)
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values.astype(dtype)
        levels = [segment_statistics(matrix, length) for length in segment_lengths]
        prepared.append(
            Vectors(
                table["vec_id"].to_numpy(),
                matrix,
                np.linalg.norm(levels[0], axis=1),
                levels,
            )
        )
    return prepared


def _search_tile(
    k: int, segment_lengths: Sequence[int], asked: pa.Table, offered: pa.Table
) -> Columns:
    """Yield the top ``k`` candidates in ``offered`` for each query in ``asked``.

    Candidates are scanned in id order, so a later one must strictly exceed the query's k-th score.
    """
    if len(asked) == 0 or len(offered) == 0:
        return
    queries, candidates = _prepare_vectors(
        [asked, offered.sort_by("vec_id")], segment_lengths
    )
    k = min(k, len(offered))
    for query_start in range(0, len(asked), QUERIES_PER_BATCH):
        query_rows = np.arange(
            query_start, min(query_start + QUERIES_PER_BATCH, len(asked))
        )
        top_indices = np.zeros((len(query_rows), k), np.int64)
        top_scores = np.full((len(query_rows), k), _NO_SCORE)
        start = 0
        while start < len(offered):
            end = min(start + k + min(start, CANDIDATES_PER_BATCH), len(offered))
            query_idx, candidate_idx = _prune_candidates(
                queries,
                query_rows,
                top_scores[:, -1],
                candidates,
                np.arange(start, end),
            )
            scores = _inner_products(
                queries.values, query_rows[query_idx], candidates.values, candidate_idx
            )
            is_better = scores > top_scores[query_idx, -1]
            top_indices, top_scores = _merge_top_k(
                top_indices,
                top_scores,
                query_idx[is_better],
                candidate_idx[is_better],
                scores[is_better],
            )
            start = end
        has_score = top_scores != _NO_SCORE
        yield np.repeat(queries.ids[query_rows], has_score.sum(axis=1)), candidates.ids[
            top_indices[has_score]
        ], top_scores[has_score]


def _prune_candidates(
    queries: Vectors,
    query_rows: np.ndarray,
    kth_scores: np.ndarray,
    candidates: Vectors,
    candidate_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs whose upper bound exceeds the query's k-th score at every level.

    Returns indices into ``query_rows`` and into ``candidates``.
    """
    thresholds = kth_scores - ROUNDING_MARGIN * (
        1 + queries.norms[query_rows] * candidates.norms[candidate_idx].max()
    )
    thresholds[kth_scores == _NO_SCORE] = -np.inf
    query_idx = np.arange(len(query_rows))
    mask = queries.ids[query_rows, None] != candidates.ids[candidate_idx]
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        mask &= (
            query_stats[query_rows[query_idx]] @ candidate_stats[candidate_idx].T
            > thresholds[query_idx, None]
        )
        row_mask = mask.any(axis=1)
        column_mask = mask.any(axis=0)
        query_idx = query_idx[row_mask]
        candidate_idx = candidate_idx[column_mask]
        mask = mask[row_mask].compress(column_mask, 1)
    row, column = np.nonzero(mask)
    return query_idx[row], candidate_idx[column]


def _inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(left_idx), np.int64)
    for start in range(0, len(left_idx), PAIRS_PER_BATCH):
        chunk = slice(start, start + PAIRS_PER_BATCH)
        products = np.einsum(
            "ij,ij->i",
            left.take(left_idx[chunk], axis=0),
            right.take(right_idx[chunk], axis=0),
        )
        scores[chunk] = products.clip(-_MAX_SCORE, _MAX_SCORE)
    return scores


def _merge_top_k(
    top_indices: np.ndarray,
    top_scores: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    n_queries, k = top_indices.shape
    query_idx = np.append(np.repeat(np.arange(n_queries), k), query_idx)
    candidate_idx = np.append(top_indices, candidate_idx)
    scores = np.append(top_scores, scores)
    order = np.lexsort((candidate_idx, ~scores, query_idx))
    selected = order[
        np.searchsorted(query_idx[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    return candidate_idx[selected], scores[selected]
