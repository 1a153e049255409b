"""Test top-k search against brute-force scoring of all pairs."""

import math
import random

import pytest

from panelrank.llm import queries, queries_sql
from panelrank.llm.top_k_search import SearchSettings, search_top_k, to_sparse_vectors
from panelrank.session import create_small_dataframe
from tests.comparing import assert_same_rows, run_sql, collect_tuples
from tests.llm.samples import with_clashing_columns


def make_sparse_rows(spark, vectors):
    rows = [*enumerate(vectors), *enumerate(vectors[:2]), (None, [1.0])]
    return to_sparse_vectors(
        with_clashing_columns(
            create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
        )
    )


def brute_force_top_k(vectors, k):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in enumerate(vectors)
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = []
    for query_id, query in quantized.items():
        scores = {
            candidate_id: sum(x * y for x, y in zip(query, candidate))
            for candidate_id, candidate in quantized.items()
            if candidate_id != query_id
        }
        top_ids = sorted(
            scores, key=lambda candidate_id: (-scores[candidate_id], candidate_id)
        )[:k]
        results += [
            (query_id, rank, candidate_id, scores[candidate_id])
            for rank, candidate_id in enumerate(top_ids, 1)
        ]
    return results


@pytest.mark.parametrize(
    "settings",
    [SearchSettings(), SearchSettings(k=3, part_rows=16), SearchSettings(k=200)],
)
def test_search_matches_brute_force_on_sparse_dense_tied_and_edge_case_vectors(
    spark, settings
):
    rng = random.Random(8)
    sparse_vectors = [
        [rng.gauss(0, 1) * (dim < 2 or rng.random() < 0.04) for dim in range(50)]
        for _ in range(50)
    ]
    edge_cases = [
        None,
        [],
        [0.0],
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [-0.001],
        [1e5, -1e5],
        [-1.0] * 70,
    ]
    vectors = [*sparse_vectors, *edge_cases, *[[0.5, 0.5]] * 12]
    rng.shuffle(vectors)
    vectors_df = make_sparse_rows(spark, vectors)
    assert collect_tuples(
        search_top_k(vectors_df, vectors_df, settings)
    ) == brute_force_top_k(vectors, settings.k)


def test_scores_are_clamped_to_int64_range(spark):
    vectors_df = make_sparse_rows(spark, [[1e12], [1e12], [-1e30], [1.0]])
    actual = collect_tuples(
        search_top_k(vectors_df.filter("vec_id = 0"), vectors_df),
        "rank",
        "vec_id",
        "score",
    )
    assert actual == [(1, 1, 2**63 - 1), (2, 3, 256 * 256 * 10**12), (3, 2, -(2**63))]


@pytest.mark.parametrize("vectors", [[], [[1.0]]])
def test_returns_no_results_for_fewer_than_two_vectors(spark, vectors):
    vectors_df = make_sparse_rows(spark, vectors)
    assert search_top_k(vectors_df, vectors_df).isEmpty()


def test_query_matches_sql(spark, corpus_dir):
    assert_same_rows(
        queries.top_k_search(spark, corpus_dir),
        run_sql(queries_sql.LARGEST_INNER_PRODUCTS, corpus_dir),
    )
