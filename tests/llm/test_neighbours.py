import math

import numpy as np
import pytest

from tests.llm.corpora import table
from tests.support import assert_same_rows, collect_dicts
from wardlake.llm.kernels import kd_tree
from wardlake.llm.kernels.kd_tree import EUCLIDEAN, INNER_PRODUCT, Metric
from wardlake.llm.neighbours import KdIndex, quantize

VECTOR_SCHEMA = "vec_id long, vector array<long>"
SCORE_FUNCTIONS = {
    INNER_PRODUCT: lambda query, point: sum(a * b for a, b in zip(query, point)),
    EUCLIDEAN: lambda query, point: -sum((a - b) ** 2 for a, b in zip(query, point)),
}


def brute_force_knn(rows, queries, k, metric):
    for query_id, query in queries:
        ranked = sorted(
            (-SCORE_FUNCTIONS[metric](query, v), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -neg_score,
            }


@pytest.mark.parametrize(
    "metric", [INNER_PRODUCT, EUCLIDEAN], ids=["product", "distance"]
)
@pytest.mark.parametrize("largest", [3, 2**28], ids=["many ties", "beyond doubles"])
def test_search_over_shards_and_blocks_matches_brute_force(spark, metric, largest):
    points = np.random.default_rng(5).integers(-largest, largest, (600, 6))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = KdIndex.build(
        spark.createDataFrame(rows, VECTOR_SCHEMA), shard_values=360, leaf_rows=4
    )
    neighbours_df = index.search(
        spark.createDataFrame(rows[::20], VECTOR_SCHEMA), 5, metric, block_values=70
    )
    assert index.shards == 10
    assert_same_rows(
        collect_dicts(neighbours_df), list(brute_force_knn(rows, rows[::20], 5, metric))
    )


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [(0, [1.0, -0.001]), (1, [0.5]), (1, [0.5]), (2, [])]
    invalid_rows = [
        (3, None),
        (4, [None, 1.0]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (None, [9.0]),
    ]
    embeddings = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in valid_rows + invalid_rows
    ]
    embeddings_df = table(spark, "embeddings", embeddings)
    vectors_df = embeddings_df.withColumn(
        "vector", quantize(embeddings_df.embedding, 256)
    )
    neighbours_df = KdIndex.build(vectors_df).search(
        vectors_df.where("vec_id <> 2"), k=5
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 1, 32768),
        (0, 2, 1, 32768),
        (0, 3, 2, 0),
        (1, 1, 0, 32768),
        (1, 2, 2, 0),
    ]


def test_bounds_prune_most_leaves_and_initial_threshold_prunes_all():
    points = np.random.default_rng(6).integers(0, 10_000, (4096, 2))
    visits = []
    tree = kd_tree.build(np.arange(4096), points, leaf_rows=16)
    counting_metric = Metric(
        lambda *args: visits.append(1) or EUCLIDEAN.scores(*args), EUCLIDEAN.bound
    )
    for threshold, max_visits in ((kd_tree.LOWEST, 6), (1, 0)):
        visits.clear()
        top_k = kd_tree.TopK(np.array([threshold]), np.array([kd_tree.HIGHEST]), k=3)
        kd_tree.search(tree, points[:1], None, top_k, counting_metric)
        assert len(visits) <= max_visits and len(top_k.found()[0]) == min(3, max_visits)
