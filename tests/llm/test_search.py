import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from acreline.llm import queries, queries_sql
from acreline.llm.search import quantize, segment_statistics, top_inner_products
from tests.compare import assert_matches_sql, assert_rows, to_tuples


def make_vectors(spark, rows: list[tuple]):
    ids, vectors = zip(*rows) if rows else ((), ())
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "vector": pa.array(vectors, pa.list_(pa.int64())),
        }
    )
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(("tile", "score", "rank"), F.lit("extra"))
    )


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidate_rows
            if i != query_id
        )
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        ]
    return results


def test_lower_bounds_tighten_monotonically_to_exact_distance():
    a, b = np.random.default_rng(6).integers(-9, 9, (2, 200, 32))
    bounds = [
        np.square(segment_statistics(a, n) - segment_statistics(b, n)).sum(axis=1)
        for n in (16, 4, 2, 1)
    ]
    assert (np.diff(bounds, axis=0) >= -1e-9).all()
    assert bounds[-1] == pytest.approx(np.square(a - b).sum(axis=1))


@pytest.mark.parametrize("largest", [2, 10**7])
def test_multi_block_search_with_ties_duplicates_and_ragged_vectors_matches_brute_force(
    spark, largest
):
    rng = np.random.default_rng(7)
    rows = [
        (i, rng.integers(-largest, largest, rng.integers(0, 21)).tolist())
        for i in range(-50, 550)
    ]
    rows += [(1000 + i, [largest] * 20) for i in range(300)] + rows[:30]
    query_rows = rows[:900:9]
    result_df = top_inner_products(
        make_vectors(spark, query_rows * 2),
        make_vectors(spark, rows),
        7,
        (16, 4, 2),
        40,
        400,
    )
    assert_rows(result_df, brute_force_top_k(query_rows, rows, 7))


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = make_vectors(
        spark,
        [(1, [2**62]), (2, [-4]), (3, None), (4, [1, None]), (None, [5]), (5, [1])],
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id IN (1, 3, 4)"), vectors_df, 20
    )
    assert_rows(result_df, [(1, 1, 5, 2**62), (1, 2, 2, 1 - 2**63)])


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    quantized_df = spark.createDataFrame(rows, "x array<float>").select(
        quantize(F.col("x"), 64)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [32, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_vectors(spark, [(1, [1]), (2, [2])])
    empty_df = make_vectors(spark, [])
    assert (
        to_tuples(top_inner_products(vectors_df, empty_df, 3))
        == to_tuples(top_inner_products(empty_df, vectors_df, 3))
        == []
    )


def test_query_matches_reference_sql(spark, sample_source):
    assert_matches_sql(
        queries.nearest_embeddings(spark, sample_source),
        sample_source,
        queries_sql.NEAREST_EMBEDDINGS,
    )
