"""Test exact top-k vector search against a brute-force implementation."""

import numpy as np
import pytest

from tests.llm.corpus import add_conflicting_columns
from tests.support import collect_sorted_rows
from wardline.llm import vector_search


def search_brute_force(vectors, queries, k):
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(results)


def run_search(spark, vectors, queries, k, **options):
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(vectors, "vec_id long, vector array<long>"), "pivot"
    )
    queries_df = add_conflicting_columns(
        spark.createDataFrame(queries, "query_id long, vector array<long>"), "rank"
    )
    index = vector_search.build_index(vectors_df, **options)
    return sorted(
        collect_sorted_rows(
            vector_search.search(index, queries_df, k, skip_own_id=True)
        )
    )


def generate_clustered_vectors(count):
    rng = np.random.default_rng(4)
    centroids = rng.integers(-900, 900, (6, 8))
    return centroids[rng.integers(6, size=count)] + rng.integers(-40, 40, (count, 8))


def test_search_matches_brute_force_with_clusters_ties_and_duplicates(
    spark, monkeypatch
):
    for name, size in {
        "CELL_VECTORS": 150,
        "LANE_QUERIES": 20,
        "ANNULUS_VECTORS": 16,
    }.items():
        monkeypatch.setattr(vector_search, name, size)
    matrix = generate_clustered_vectors(1_500)
    matrix[::3], matrix[1::50] = matrix[0], matrix[1::50] // 9
    vectors = list(enumerate(matrix.tolist()))
    queries = [*vectors[::31], (-1, [0] * 8)]
    actual = run_search(spark, vectors, queries, 7, vectors_per_pivot=100)
    assert actual == search_brute_force(vectors, queries, 7)


def test_score_upper_bounds_hold_and_prune_distant_clusters(spark):
    matrix = generate_clustered_vectors(1_200)
    vectors_df = spark.createDataFrame(
        list(enumerate(matrix.tolist())), "vec_id long, vector array<long>"
    )
    index = vector_search.build_index(vectors_df, vectors_per_pivot=100)
    pivots = [
        pivot
        for _, pivot in sorted(collect_sorted_rows(index.entries, "vec_id", "pivot"))
    ]
    extents = index.inner_radii, index.outer_radii, index.squared_lengths
    bounds = vector_search.score_bounds(matrix[:50], index.pivots, *extents)[:, pivots]
    scores = matrix[:50] @ matrix.T
    assert (bounds >= scores).all() and (
        bounds < np.sort(scores)[:, [-10]]
    ).mean() > 0.6


def test_search_handles_edge_cases_and_skips_invalid_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [-1, 0, 5]),
        (5, [2**30 + 1, 2**30 + 3]),
    ]
    invalid_rows = [(6, None), (7, [1, None]), (None, [9, 9]), (8, [2**62])]
    queries = [*dict(valid_rows).items(), (9, [2**30 + 1, 2**30 + 5])]
    actual = run_search(
        spark, valid_rows + invalid_rows, queries + queries + invalid_rows, 10
    )
    assert actual == search_brute_force(valid_rows, queries, 10)


@pytest.mark.parametrize(("vectors", "queries"), [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_input_returns_no_results(spark, vectors, queries):
    assert run_search(spark, vectors, queries, 3) == []
