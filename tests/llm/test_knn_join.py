"""Test the kNN join against a brute-force inner product search."""

from math import inf, nan
from operator import mul

import numpy as np
import pytest

from namepoll.llm import knn_join
from namepoll.llm.knn_join import SearchLayout, top_inner_products
from namepoll.llm.queries import nearest_embeddings
from tests.llm.support import write_corpus
from tests.support import assert_same_rows, create_dataframe

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(queries, data, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def assert_matches_brute_force(spark, vectors, k, layout=SearchLayout()):
    data = list(enumerate(vectors))
    input_dfs = create_dataframe(spark, data[::5], VECTORS_SCHEMA), create_dataframe(
        spark, data, VECTORS_SCHEMA
    )
    result_df = top_inner_products(*input_dfs, k, layout)
    assert_same_rows(result_df.collect(), brute_force_knn(data[::5], data, k))


def test_search_prunes_distant_clusters_and_stays_exact(strained_spark, monkeypatch):
    rng = np.random.default_rng(0)
    candidate_counts = []
    original_map_groups = knn_join.map_groups
    vectors = 1000 * np.eye(12, dtype=int).repeat(100, axis=0) + rng.integers(
        -9, 9, (1200, 12)
    )

    def map_groups_spy(tiles_df, *args):
        candidate_counts.append(tiles_df.filter("not is_query").count())
        return original_map_groups(tiles_df, *args)

    monkeypatch.setattr(knn_join, "map_groups", map_groups_spy)
    assert_matches_brute_force(
        strained_spark, vectors.tolist(), 7, SearchLayout(64, 20, 50)
    )
    assert candidate_counts[0] <= 3 * len(vectors)


def test_handles_ties_duplicates_and_mixed_dimensions(strained_spark):
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-2, 3, (300, 4)) * rng.integers(0, 30, (300, 1))).tolist()
    vectors += [[5, 5, 5, 5]] * 200 + [[], [7], [1, 1, 1, 1, 90]] * 2
    assert_matches_brute_force(strained_spark, vectors, 20, SearchLayout(16, 30, 100))


def test_scores_stay_exact_beyond_double_precision(spark):
    assert_matches_brute_force(spark, [[2**30 + i % 3, i] for i in range(12)], 20)
    with pytest.raises(OverflowError):
        assert_matches_brute_force(spark, [[2**40], [1]], 1)


def test_excludes_invalid_vectors(spark, tmp_path):
    rows = [
        (0, [0.5, -0.01]),
        (1, [1, 1]),
        (1, [1, 1]),
        (None, [9, 9]),
        (2, [-1, 0.25]),
    ]
    rows += [(20, None), (40, [1, None]), (60, [nan, 1]), (3, [1, -inf])]
    result_df = nearest_embeddings(spark, write_corpus(tmp_path, embeddings=rows))
    assert_same_rows(
        result_df.collect(), [(0, 1, 1, 32 * 64 - 64), (0, 2, 2, -32 * 64 - 16)]
    )
