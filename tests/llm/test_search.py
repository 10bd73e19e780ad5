from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql.functions import col

from swapmeet.llm.search import quantize, segment_lengths, summarize, search_top_k
from tests.llm.support import with_conflicting_columns
from tests.support import collect_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries, candidates, k, metric):
    def score(a, b):
        pairs = zip_longest(a, b, fillvalue=0)
        return sum(
            x * y if metric == "inner_product" else -((x - y) ** 2) for x, y in pairs
        )

    neighbors = []
    for query_id, query in queries:
        ranked = sorted(
            (-score(query, vector), i) for i, vector in candidates if i != query_id
        )
        neighbors += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        ]
    return neighbors


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_top_k_matches_brute_force_with_ties_and_duplicate_vectors(spark, metric):
    vectors = np.random.default_rng(0).integers(-3, 4, (1500, 37)).cumsum(axis=1)
    vectors[::3] = vectors[0]
    vectors[20] = 0
    rows = list(enumerate(vectors.tolist()))
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    neighbors_df = search_top_k(df.filter("vec_id % 20 = 0"), df, 5, metric, 40, 800)
    assert sorted(collect_rows(neighbors_df)) == brute_force(
        rows[::20], rows, 5, metric
    )


def test_bounds_tighten_from_coarse_to_fine_and_prune_smooth_vectors():
    vectors = np.random.default_rng(1).integers(-9, 10, (500, 64)).cumsum(axis=1)
    levels = [summarize(vectors, length) for length in segment_lengths(64)] + [vectors]
    distances = np.array([np.square(level - level[0]).sum(axis=1) for level in levels])
    assert (np.diff(distances, axis=0) > -1e-6).all()
    assert (distances[1] > np.sort(distances[-1])[5]).mean() > 0.9


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(i, [2**30, i]) for i in range(1, 600)]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert collect_rows(search_top_k(df.filter("vec_id = 1"), df, 1)) == [
        (1, 1, 599, 2**60 + 599)
    ]


def test_quantize_returns_null_for_vectors_with_null_or_non_finite_elements(spark):
    embeddings = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    actual = [row[0] for row in df.select(quantize(col("embedding"))).collect()]
    assert actual == [[128, -1], [], None, None, None, None]


def test_handles_edge_case_inputs(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [4]), (3, [])]
    invalid_rows = [(1, [1, 2, 3]), (2, [5]), (4, None), (5, [1, None]), (None, [9])]
    df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, VECTOR_SCHEMA),
        "score",
        "query_block",
    )
    assert sorted(collect_rows(search_top_k(df, df, 5))) == brute_force(
        valid_rows, valid_rows, 5, "inner_product"
    )
    assert (
        search_top_k(df.limit(0), df, 5).count()
        == search_top_k(df, df.limit(0), 5).count()
        == 0
    )
