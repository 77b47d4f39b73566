"""Tests for top-k inner product search. Results with pruning must match a brute-force search."""

import numpy as np
import pytest

from claimloom.llm.inner_products import (
    compute_upper_bound_vectors,
    quantize,
    top_inner_products,
)
from claimloom.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tests.support.results import assert_matches_sql, values

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = [
            (-int(np.dot(vectors[query_id], vector)), vec_id)
            for vec_id, vector in enumerate(vectors)
        ]
        top_k = sorted(score for score in scores if score[1] != query_id)[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


@pytest.mark.parametrize("block", [1 << 20, 100], ids=["one tile", "many tiles"])
def test_matches_brute_force_with_varied_norms_ties_and_duplicate_vectors(spark, block):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (300, 6)) * rng.choice(
        [0, 1, 1, 5, 40, 10**8], (300, 1)
    )
    vectors[::3] = vectors[1] + 1
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result = top_inner_products(df.filter("vec_id % 7 = 0"), df, 5, block=block)
    assert values(result, *result.columns) == brute_force_top_k(
        vectors, range(0, 300, 7), 5
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [2, 1]),
        (2, [-1]),
        (3, []),
        (4, [1, 1, 9]),
        (4, [5, 5]),
        (4, [1, 1, 9]),
    ]
    invalid_rows = [(None, [9, 9]), (5, None), (6, [9, None]), (7, [2**40, 0])]
    df = spark.createDataFrame(valid_rows + invalid_rows, SCHEMA).selectExpr(
        "*", "'x' AS length", "1 AS shard", "0 AS rank"
    )
    queries = df.filter("vec_id IN (1, 5, 6)")
    assert values(
        top_inner_products(queries, df, 5), "query_id", "rank", "vec_id", "score"
    ) == [
        (1, 1, 4, 3),
        (1, 2, 3, 0),
        (1, 3, 2, -2),
    ]
    assert values(
        top_inner_products(queries, df, 1, skip_own_id=False), "vec_id", "score"
    ) == [(1, 5)]
    assert top_inner_products(df, df.limit(0), 5).collect() == []
    assert top_inner_products(df.limit(0), df, 5).collect() == []


def test_quantize_rounds_down_and_nulls_invalid_values(spark):
    embedding = [0.5, -0.001, float("nan"), float("inf"), None, 1e30]
    df = spark.createDataFrame([(embedding,), (None,)], "embedding array<float>")
    assert [row[0] for row in df.select(quantize("embedding", 256)).collect()] == [
        [128, -1, *[None] * 4],
        None,
    ]


def test_upper_bounds_hold_and_are_tight_for_nearly_low_rank_data():
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(500, 32))
        * 1000
        * 0.4 ** np.arange(32)
        @ rng.normal(size=(32, 32))
    ).astype(int)
    query_bound_vectors, bound_vectors = compute_upper_bound_vectors(
        vectors[:20], vectors
    )
    bounds = query_bound_vectors @ bound_vectors.T
    exact_scores = vectors[:20] @ vectors.T
    assert bound_vectors.shape[1] <= 4 and (bounds >= exact_scores).all()
    assert (bounds >= np.sort(exact_scores)[:, -5:-4]).mean() < 0.1


def test_query_matches_reference_sql(spark, sample_folder):
    sf_dir = sample_folder("sf0.01")
    assert (
        assert_matches_sql(
            nearest_embeddings(spark, sf_dir), sf_dir, NEAREST_EMBEDDINGS_SQL
        )
        > 0
    )
