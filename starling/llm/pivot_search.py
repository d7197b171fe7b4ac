"""Exact search for the largest inner products, by elimination with a table of pivots.

Vectors become whole numbers, ``floor(scale * x)``, so that scores are exact. One more
component, which queries lack, lifts all candidates to the same length; the largest inner
product is then the smallest distance. The distances from every candidate to many pivots, chosen
far apart, are computed once. Candidates with the same nearest pivot form a group, of which the
least and the largest distance to each pivot are kept. By the triangle inequality these bound the
distance from a query to the whole group from below, each pivot on its own, and the largest bound
counts. Many queries are answered at once: a group meets only those queries whose bound allows a
score as good as those found, in one matrix product.

Vectors with components so large that floating-point sums would round are compared in whole
numbers of any size instead. Scores that no 64-bit integer holds count as the nearest one.
Vectors that are NULL, empty or hold a NULL or non-finite component take no part. Ties go to the
smaller id; fewer candidates than asked for are all returned.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from starling.llm.tables import read_table
from starling.llm.vector_blocks import Search, best_rows, finite_vectors, search_blocks, spread_rows

#: Candidates of one table of pivots, and pivots in it.
BLOCK_ROWS, PIVOTS = 20_000, 256


class PivotTable:
    """Groups of ``vectors``, whole numbers small enough for exact sums, with their distances to
    pivots. Finds each query's ``k`` largest products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        # equal vectors have equal products, so only the first of them can be among the best
        _, same = np.unique(vectors, axis=0, return_inverse=True)
        first = best_rows(same.ravel(), ids, np.zeros(len(ids)), k)
        ids, vectors = ids[first], vectors[first]
        squares = (vectors**2).sum(axis=1)
        self._k, self._longest = k, squares.max()
        lifted = np.column_stack([vectors, np.sqrt(self._longest - squares)])
        self._pivots = lifted[spread_rows(lifted.astype(np.float32), PIVOTS)]
        table = self._to_pivots(lifted)
        nearest = table.argmin(axis=1)
        order = np.argsort(nearest, kind="stable")
        self._ids, self._vectors = ids[order], {kind: vectors[order].astype(kind) for kind in (np.float32, np.float64)}
        starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
        self._groups = list(zip(starts, [*starts[1:], len(order)], strict=True))
        self._low, self._high = (edge.reduceat(table[order], starts) for edge in (np.minimum, np.maximum))

    def _to_pivots(self, points: np.ndarray) -> np.ndarray:
        squares = (points**2).sum(axis=1)[:, None] + (self._pivots**2).sum(axis=1) - 2 * points @ self._pivots.T
        return np.sqrt(np.maximum(0, squares)).astype(np.float32)

    def _most(self, queries: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """The largest product that each group may have with each query."""
        own = self._to_pivots(np.column_stack([queries, np.zeros(len(queries))]))
        apart = np.array([np.maximum(low - own, own - high).max(axis=1)
                          for low, high in zip(self._low, self._high, strict=True)], np.float64)
        rounding = 1e-6 * (np.sqrt(squares) + np.sqrt(self._longest))
        return (squares + self._longest - np.maximum(0, apart - rounding) ** 2) / 2 + 1e-3

    def largest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query places, ids and scores of the rows with the largest products."""
        squares = (queries**2).sum(axis=1)
        most = self._most(queries, squares)
        # sums below 2^24 are exact in half the room
        kind = np.float32 if squares.max() * self._longest < 2.0**48 else np.float64
        vectors, asked = self._vectors[kind], queries.astype(kind)
        least = np.full(len(queries), -np.inf, kind)
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind)
        found, rows, enough = [best], 0, self._k
        # the groups that promise most to any query come first
        for group in np.argsort(-most.max(axis=1)):
            start, end = self._groups[group]
            asks = np.flatnonzero(most[group] >= least)
            scores = asked[asks] @ vectors[start:end].T
            query, row = np.divmod(np.flatnonzero(scores >= least[asks, None]), end - start)
            found.append((asks[query], start + row, scores[query, row]))
            rows += end - start
            if rows >= enough:
                best, enough = self._best(found), 2 * rows
                found = [best]
                full = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == self._k)
                ends = np.cumsum(np.bincount(best[0], minlength=len(queries))) - 1
                least[full] = best[2][ends[full]]
        query, row, scores = self._best(found)
        return query, self._ids[row], scores.astype(np.int64)

    def _best(self, found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        query, row, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        best = best_rows(query, self._ids[row], -scores, self._k)
        return query[best], row[best], scores[best]


def largest_of_any_size(vectors: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of at least the ``k`` rows with the largest products, for whole numbers of any size. Rounded sums tell which rows may
    be among the best; only their products are computed in full."""
    rows, asked = (x / max(1.0, np.abs(x).max()) for x in (vectors, query))
    about, rounding = rows @ asked, (len(query) + 4) * 2.0**-50 * (np.abs(rows) @ np.abs(asked)) + 1e-300
    low = about - rounding
    near = np.flatnonzero(about + rounding >= np.partition(low, -min(k, len(low)))[-min(k, len(low))])
    factors = [int(x) for x in query]
    top = (1 << 63) - 1
    return near, np.array([max(-top - 1, min(top, sum(int(x) * y for x, y in zip(row, factors, strict=True))))
                           for row in vectors[near].tolist()], np.int64)


def pivot_search(k: int, scale: int, ids: np.ndarray, vectors: np.ndarray) -> Search:
    """Search one block for each query's ``k`` best rows besides its own."""
    def whole(points: np.ndarray) -> np.ndarray:
        return np.floor(np.clip(points.astype(np.float64) * scale, -1e300, 1e300))

    def large(points: np.ndarray) -> np.ndarray:
        return np.abs(points).max(axis=-1) >= np.sqrt(2.0**52 / points.shape[-1])

    vectors = whole(vectors)
    wide = large(vectors)
    # one more than asked for, as the query itself may be among them
    table = PivotTable(ids[~wide], vectors[~wide], k + 1) if not wide.all() else None

    def search(_: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        queries = whole(queries)
        far = large(queries)
        found = [(np.zeros(0, np.int64), ids[:0], np.zeros(0, np.int64))]
        if table and not far.all():
            place, row_ids, scores = table.largest(queries[~far])
            found.append((np.flatnonzero(~far)[place], row_ids, scores))
        for group, asks in ((np.flatnonzero(wide), np.arange(len(queries))), (np.flatnonzero(~wide), np.flatnonzero(far))):
            for place in asks if len(group) else ():
                rows, scores = largest_of_any_size(vectors[group], queries[place], k + 1)
                found.append((np.full(len(rows), place), ids[group[rows]], scores))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    return search


def largest_products(table: DataFrame, is_query, k: int, scale: int = 64, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """The ``k`` other rows with the largest inner product for each row that fits
    ``is_query``, a condition on ``vec_id``: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    vectors = finite_vectors(table, id_col, vector_col).where(F.size("vector") > 0)
    return search_blocks(vectors, is_query, lambda ids, matrix: pivot_search(k, scale, ids, matrix), k, BLOCK_ROWS,
                         T.LongType(), descending=True)


def product_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest products of every twentieth embedding."""
    return largest_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
