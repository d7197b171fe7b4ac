"""Approximate nearest neighbours on robustly pruned directed graphs.

Each block of vectors gets a graph of its own. A vector's neighbours are proposed by a
greedy search for it; of these, one is dropped if a neighbour already kept is clearly nearer
to it than the vector itself. That leaves few but diverse edges, over which a beam search
reaches a query's surroundings in a few steps. It starts at the nearest of many entry points, half
of them far apart and half random, so that clusters without an edge between them are reached too.
Searches run side by side as array operations.

Equal vectors are one node, which stands for all their ids. Vectors that are NULL, zero or
hold a NULL or non-finite component take no part; empty ones neither. Rows with equal ids
never find each other. Fewer candidates than asked for are all returned.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from starling.llm.tables import gather_lists, read_table
from starling.llm.vector_blocks import Search, finite_vectors, search_blocks, spread_rows

#: Vectors of one graph.
GRAPH_ROWS = 20_000
#: Edges of a node at most, nodes that a search keeps in view while the graph is built and
#: later, and how much nearer a kept neighbour must be to drop another one.
EDGES, BUILD_BEAM, BEAM, RELAXED = 24, 64, 160, 1.2
#: Entry points of a graph, and how many of them a search starts from.
ENTRIES, STARTS = 512, 8


class NeighbourGraph:
    """Directed graph over the rows of ``points``; edges that a node lacks lead to itself."""

    def __init__(self, points: np.ndarray, seed: int = 3):
        self.points = points.astype(np.float32)
        self._squares = np.einsum("ij,ij->i", self.points, self.points)
        size, random = len(points), np.random.default_rng(seed)
        self.edges = random.integers(0, size, (size, EDGES))
        self._entries = np.unique(np.append(spread_rows(self.points, ENTRIES // 2), random.permutation(size)[:ENTRIES // 2]))
        for batch in np.array_split(random.permutation(size), -(-size // 256)):
            seen, _ = self.search(self.points[batch], BUILD_BEAM)
            self.edges[batch] = self._prune(batch, np.concatenate([seen, self.edges[batch]], axis=1))
            self._add_back(batch)

    def _distances(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Squared distances, less the query's own square, to each query's ``rows``."""
        return self._squares[rows] - 2 * np.einsum("ijk,ik->ij", self.points[rows], queries)

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """For each query the ``beam`` nearest rows met, nearest first, and their distances.
        Where fewer were met, the rest is row 0 at an infinite distance."""
        count = len(queries)
        rows = np.zeros((count, beam), np.int64)
        distance = np.full((count, beam), np.inf, np.float32)
        done = np.ones((count, beam), bool)
        met = np.zeros((count, len(self.points)), bool)
        entries, starts = self._entries, min(STARTS, len(self._entries))
        far = self._squares[entries] - 2 * queries @ self.points[entries].T
        rows[:, :starts] = first = entries[np.argpartition(far, starts - 1, axis=1)[:, :starts]]
        distance[:, :starts], done[:, :starts] = self._distances(queries, first), False
        met[np.arange(count)[:, None], first] = True
        active = np.arange(count)
        while len(active):
            nearest = np.where(done[active], np.inf, distance[active]).argmin(axis=1)
            done[active, nearest] = True
            near = self.edges[rows[active, nearest]]
            far = np.where(met[active[:, None], near], np.inf, self._distances(queries[active], near))
            met[active[:, None], near] = True
            distances = np.concatenate([distance[active], far.astype(np.float32)], axis=1)
            order = np.argsort(distances, axis=1)[:, :beam]
            distance[active] = np.take_along_axis(distances, order, 1)
            rows[active] = np.take_along_axis(np.concatenate([rows[active], near], axis=1), order, 1)
            unseen = np.concatenate([done[active], np.isinf(far)], axis=1)
            done[active] = np.take_along_axis(unseen, order, 1)
            active = active[~done[active].all(axis=1)]
        return rows, distance

    def _prune(self, nodes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Up to ``EDGES`` diverse neighbours of each of ``nodes`` among its ``rows``."""
        own = self._squares[nodes][:, None] + self._distances(self.points[nodes], rows)
        order = np.argsort(own, axis=1)
        rows, own = np.take_along_axis(rows, order, 1), np.take_along_axis(own, order, 1)
        points, kept = self.points[rows], np.repeat(nodes[:, None], EDGES, axis=1)
        left, every = rows != nodes[:, None], np.arange(len(nodes))
        for place in range(EDGES):
            first = left.argmax(axis=1)
            some = left[every, first]
            if not some.any():
                break
            chosen = rows[every, first]
            kept[some, place] = chosen[some]
            between = (self._squares[chosen][:, None] + self._squares[rows]
                       - 2 * np.einsum("ijk,ik->ij", points, self.points[chosen]))
            left &= (RELAXED**2 * between > own) & (rows != chosen[:, None])
        return kept

    def _add_back(self, nodes: np.ndarray) -> None:
        """Offer each of ``nodes`` to its neighbours as one of theirs."""
        target, source = self.edges[nodes].ravel(), np.repeat(nodes, EDGES)
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        starts = np.flatnonzero(np.diff(target, prepend=-1))
        sizes = np.diff(np.append(starts, len(target)))
        targets = target[starts]
        offered = np.repeat(targets[:, None], min(int(sizes.max()), 2 * EDGES), axis=1)
        place = np.arange(len(target)) - np.repeat(starts, sizes)
        fits = place < offered.shape[1]
        offered[np.repeat(np.arange(len(targets)), sizes)[fits], place[fits]] = source[fits]
        self.edges[targets] = self._prune(targets, np.concatenate([self.edges[targets], offered], axis=1))


def _graph_search(k: int):
    def build(ids: np.ndarray, vectors: np.ndarray) -> Search:
        points, node = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, node.ravel()))
        ids, sizes = ids[order], np.bincount(node.ravel(), minlength=len(points))
        starts, graph, exact = np.cumsum(sizes) - sizes, NeighbourGraph(points), points.astype(np.float64)

        def search(_: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            rows, distance = graph.search(queries.astype(np.float32))
            apart = np.sqrt(((exact[rows] - queries[:, None].astype(np.float64)) ** 2).sum(axis=2))
            apart[np.isinf(distance)] = np.inf
            # k + 1 nodes, and as many ids of each, hold the k best rows besides the query's own
            last = min(k, apart.shape[1] - 1)
            query, place = np.nonzero(np.isfinite(apart) & (apart <= np.partition(apart, last, axis=1)[:, last:last + 1]))
            row, score = rows[query, place], apart[query, place]
            found, edges = gather_lists(row, starts, np.minimum(sizes, k + 1), ids)
            times = np.diff(edges)
            return np.repeat(query, times), found, np.repeat(score, times)

        return search

    return build


def nearest_neighbours(table: DataFrame, is_query, k: int, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for each row that fits ``is_query``, a condition on
    ``vec_id``: ``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean distance."""
    vectors = finite_vectors(table, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    return search_blocks(vectors, is_query, _graph_search(k), k, GRAPH_ROWS, T.DoubleType())


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
