"""Tests for exact top-k inner product search against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgermill.llm import queries, top_k
from tests.support import (
    assert_same_rows,
    make_df,
    plan_of,
    run_sql,
    read_table_rows,
    tuples,
)

EMBEDDINGS_SCHEMA = (
    "vec_id bigint, embedding array<float>, vector string, block string, score string"
)


def brute_force(vectors: dict[int, list[int]], k: int, every: int = 1) -> list[tuple]:
    results = []
    for query_id, query in sorted(
        item for item in vectors.items() if item[0] % every == 0
    ):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return results


def make_quantized_df(spark, rows):
    return top_k.quantize(
        make_df(spark, EMBEDDINGS_SCHEMA, [(*row, "a", "b", "c") for row in rows])
    )


@pytest.mark.parametrize("shard", [30, 3])
def test_sharded_search_is_exact_with_ties_and_edge_case_vectors(spark, shard):
    rng = np.random.default_rng(1)
    valid_vectors = dict(enumerate((rng.integers(-4, 5, (90, 5)) / 4096 * 3).tolist()))
    valid_vectors |= {vec_id: valid_vectors[0] for vec_id in range(100, 130)}
    valid_vectors |= {
        200: [0.0] * 5,
        201: [],
        202: [0.5],
        203: [2.0**20, -(2.0**19), 1, 1, 1, 1],
    }
    invalid_vectors = [None, [None, 1.0], [math.nan], [1.0, math.inf], [-math.inf]]
    rows = [
        *valid_vectors.items(),
        (5, valid_vectors[5]),
        *enumerate(invalid_vectors, 300),
        (None, [1.0]),
    ]
    vectors_df = make_quantized_df(spark, rows)
    result_df = top_k.find_top_inner_products(
        vectors_df, vectors_df, 7, block_queries=50, shard_candidates=shard
    )
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert tuples(result_df) == brute_force(quantized, 7)
    assert "Cartesian" not in plan_of(result_df) and "NestedLoop" not in plan_of(
        result_df
    )


def test_handles_fewer_than_k_or_no_candidates(spark):
    vectors_df = make_quantized_df(spark, [(1, [1.0]), (2, [-0.5])])
    expected = [(1, 1, 2, -524288), (2, 1, 1, -524288)]
    assert tuples(top_k.find_top_inner_products(vectors_df, vectors_df)) == expected
    assert top_k.find_top_inner_products(vectors_df, vectors_df.limit(0)).isEmpty()


def test_large_vectors_raise_only_when_a_returned_score_overflows(spark):
    vectors_df = make_quantized_df(
        spark, [(1, [1.0, 0.0]), (2, [4e6, 0.0]), (3, [0.5, 3e38]), (4, [-3e38])]
    )
    result_df = top_k.find_top_inner_products(
        vectors_df.where("vec_id < 3"), vectors_df, 2
    )
    expected_scores = [(2, 4e6), (3, 0.5), (1, 4e6), (3, 2e6)]
    assert [row[2:] for row in tuples(result_df)] == [
        (vec_id, score * 2**20) for vec_id, score in expected_scores
    ]
    with pytest.raises(Exception, match="score of 1 and 4 does not fit"):
        top_k.find_top_inner_products(
            vectors_df.where("vec_id = 1"), vectors_df, 3
        ).collect()


def test_search_terminates_early_with_exact_scores():
    vectors = np.random.default_rng(2).integers(-9, 10, (1000, 4))
    vectors[[3, 500, 900], :3], vectors[[3, 500, 900], 3] = 1000, [1, -1, 0]
    top_indices, scores, depths = top_k.SortedListIndex(vectors).search(
        np.array([[1, 1, 1, 5]]), 3
    )
    assert top_indices.tolist() == [[3, 500, 900]] and scores.tolist() == [
        [3005, 2995, 3000]
    ]
    assert depths[0] <= 500


def test_threshold_from_earlier_shards_reduces_scan_depth_without_losing_results():
    earlier_shard, later_shard, query_vectors = np.random.default_rng(3).integers(
        -99, 100, (3, 2000, 16)
    )
    query_vectors = query_vectors[:50]
    index = top_k.SortedListIndex(later_shard[:200])
    thresholds = np.sort(query_vectors @ earlier_shard.T)[:, -5]
    top_indices, scores, depths = index.search(query_vectors, 5, thresholds)
    assert depths.mean() < 0.9 * index.search(query_vectors, 5)[2].mean()
    for true_scores, threshold, rows, top_scores in zip(
        query_vectors @ later_shard[:200].T, thresholds, top_indices, scores
    ):
        assert (true_scores[rows] == top_scores).all()
        assert {
            row for row in np.argsort(-true_scores)[:5] if true_scores[row] >= threshold
        } <= set(rows)


def test_query_matches_brute_force_and_reference_sql(spark, shared_dir):
    embeddings = pq.read_table(f"{shared_dir}/embeddings.parquet")
    expected = run_sql(queries.NEAREST_VECTORS_SQL, shared_dir, embeddings=embeddings)
    result_df = queries.nearest_vectors(spark, shared_dir)
    # Allow one shuffle each for the queries, the search partitions and the top-k merge.
    assert plan_of(result_df).count("Exchange") <= 3
    assert_same_rows(result_df, expected)
    quantized = {
        row["vec_id"]: [math.floor(1024 * x) for x in row["embedding"]]
        for row in read_table_rows(shared_dir, "embeddings")
    }
    assert tuples(result_df) == brute_force(quantized, 10, every=100)
