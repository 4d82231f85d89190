"""KD-tree over integer vectors, stored as a node table, with batched nearest-neighbour search."""

import heapq
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Node n has children 2n and 2n + 1. Only leaves store `ids` and flattened `points`.
NODE_SCHEMA = pa.schema(
    {"node": pa.int64(), "least_id": pa.int64()}
    | dict.fromkeys(("low", "high", "ids", "points"), pa.list_(pa.int64()))
)


@dataclass(frozen=True)
class Metric:
    """Query-to-point `scores` (higher is closer) and their upper `bound` over a bounding box."""

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bound: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=1)


INNER_PRODUCT = Metric(
    lambda queries, points: queries @ points.T,
    lambda queries, low, high: queries @ low + np.maximum(queries, 0) @ (high - low),
)
# The score is the negative squared distance.
EUCLIDEAN = Metric(
    lambda queries, points: 2 * queries @ points.T
    - _squared_norms(queries)[:, None]
    - _squared_norms(points),
    lambda queries, low, high: -_squared_norms(queries - np.clip(queries, low, high)),
)


def to_padded_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded to `num_dims` columns."""
    vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def build(ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> pa.Table:
    """Build a tree with tight bounding boxes, median-splitting the widest axis to `leaf_rows`."""
    nodes, stack = [], [(1, np.arange(len(ids)))]
    while stack:
        node, rows = stack.pop()
        node_points = points[rows]
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        nodes.append(
            {"node": node, "least_id": ids[rows].min(), "low": low, "high": high}
        )
        if len(rows) <= leaf_rows:
            nodes[-1] |= {"ids": ids[rows], "points": node_points.ravel()}
        else:
            # Break ties by ID so that a search can prune all but the first few duplicate points.
            rows = rows[
                np.lexsort(
                    (ids[rows], node_points[:, np.argmax(high.astype(float) - low)])
                )
            ]
            stack += zip((2 * node, 2 * node + 1), np.array_split(rows, 2))
    return pa.Table.from_pylist(nodes, NODE_SCHEMA)


class TopK:
    """Running top `k` points per query, initialised with a threshold that results must outrank."""

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        self._bar = threshold_scores[:, None], threshold_ids[:, None]
        self.scores, self.ids = (np.repeat(values, k, axis=1) for values in self._bar)

    def is_beaten(
        self, query_rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each candidate outranks its query's k-th result. Lower IDs win ties."""
        kth_scores = self.scores[query_rows, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[query_rows, -1])
        )

    def admit(
        self, query_rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge each candidate into the top k of the corresponding query in `query_rows`."""
        updated_rows = np.unique(query_rows)
        k = self.scores.shape[1]
        query_rows = np.concatenate([query_rows, np.repeat(updated_rows, k)])
        scores = np.concatenate([scores, self.scores[updated_rows].ravel()])
        ids = np.concatenate([ids, self.ids[updated_rows].ravel()])
        order = np.lexsort((ids, ~scores, query_rows))
        top_indices = order[
            np.searchsorted(query_rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.scores[updated_rows], self.ids[updated_rows] = (
            scores[top_indices],
            ids[top_indices],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query rows, IDs and scores of results that outrank the initial threshold."""
        is_result = (self.scores != self._bar[0]) | (self.ids != self._bar[1])
        return np.nonzero(is_result)[0], self.ids[is_result], self.scores[is_result]


def search(
    tree: pa.Table,
    queries: np.ndarray,
    query_ids: np.ndarray | None,
    top_k: TopK,
    metric: Metric,
) -> None:
    """Search the tree and update `top_k` in place, excluding self-matches if `query_ids` is given.

    Nodes are visited best-first by upper bound. Each node is evaluated only for the queries whose
    k-th result it could still improve.
    """
    num_dims = queries.shape[1]
    low, high = to_padded_matrix(tree["low"], num_dims), to_padded_matrix(
        tree["high"], num_dims
    )
    # Floating point is much faster, and is exact as long as all sums stay below 2**53.
    max_abs = max(np.abs(values, dtype=float).max() for values in (low, high, queries))
    dtype = float if 4 * num_dims * max_abs**2 < 2**53 else object
    low, high, queries = (values.astype(dtype) for values in (low, high, queries))
    node_to_row = {node: row for row, node in enumerate(tree["node"].to_pylist())}
    min_ids, heap = tree["least_id"].to_numpy(), []

    def enqueue(node: int, query_rows: np.ndarray, vectors: np.ndarray) -> None:
        bounds = _to_int64(
            metric.bound(vectors, low[node_to_row[node]], high[node_to_row[node]])
        )
        heapq.heappush(
            heap,
            (-int(bounds.max()), min_ids[node_to_row[node]], node, query_rows, bounds),
        )

    enqueue(1, np.arange(len(queries)), queries)
    while heap:
        _, min_id, node, query_rows, bounds = heapq.heappop(heap)
        query_rows = query_rows[top_k.is_beaten(query_rows, bounds, min_id)]
        if not query_rows.size:
            continue
        vectors = queries[query_rows]
        if 2 * node in node_to_row:
            enqueue(2 * node, query_rows, vectors)
            enqueue(2 * node + 1, query_rows, vectors)
            continue
        ids, points = (
            tree[name][node_to_row[node]].values.to_numpy()
            for name in ("ids", "points")
        )
        scores = _to_int64(
            metric.scores(vectors, points.reshape(len(ids), num_dims).astype(dtype))
        )
        is_better = top_k.is_beaten(query_rows[:, None], scores, ids)
        if query_ids is not None:
            is_better &= query_ids[query_rows, None] != ids
        query_indices, point_indices = np.nonzero(is_better)
        top_k.admit(
            query_rows[query_indices],
            scores[query_indices, point_indices],
            ids[point_indices],
        )


def _to_int64(values: np.ndarray) -> np.ndarray:
    if values.dtype == object:
        values = np.clip(values, LOWEST + 1, HIGHEST)
    return values.astype(np.int64)
