"""Searches of many query vectors against a table of vectors, block by block.

Vectors are dealt into blocks by the hash of their id, so copies of one vector spread over
all blocks. Every query visits every block; a task holds one block and meets the queries in
batches. Each block returns a query's best rows, of which the best overall are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

#: ``search(query_ids, queries)`` returns rows as ``(query place, id, score)``.
Search = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def finite_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose id and vector are set and finite."""
    vector = F.col(f"`{vector_col}`")
    infinite = F.lit(float("inf"))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite))
    return table.select(F.col(f"`{id_col}`").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(bad, F.lit(True)))


def spread_rows(points: np.ndarray, count: int) -> np.ndarray:
    """Places of up to ``count`` rows far apart: each next one is farthest from all before it."""
    chosen, apart = [0], np.full(len(points), np.inf)
    while True:
        apart = np.minimum(apart, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        farthest = int(apart.argmax())
        if len(chosen) == count or not apart[farthest] > 0:
            return np.array(chosen)
        chosen.append(farthest)


def best_rows(query: np.ndarray, ids: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's first ``k`` rows by ``order``, then by id."""
    places = np.lexsort((ids, order, query))
    query = query[places]
    starts = np.flatnonzero(np.diff(query, prepend=-1))
    rank = np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query))))
    return places[rank < k]


def search_blocks(vectors: DataFrame, is_query: Column, build: Callable[[np.ndarray, np.ndarray], Search],
                  k: int, block_rows: int, score: T.DataType, descending: bool = False) -> DataFrame:
    """Each query's ``k`` best other rows as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors(vec_id, vector)`` holds queries and candidates. ``build(ids, matrix)`` returns
    the search of one block, which returns at least a query's ``k`` best other rows. Vectors
    of different length never meet.
    """
    # at least a block for each core, so that a small table uses all of them
    blocks = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-vectors.count() // block_rows))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    members = vectors.select(F.size("vector").alias("length"), block.alias("block"), F.lit(False).alias("asks"),
                             "vec_id", "vector")
    queries = vectors.where(is_query).select(
        F.size("vector").alias("length"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.lit(True).alias("asks"), "vec_id", "vector")
    dealt = members.unionAll(queries).repartitionByRange(blocks, "length", "block").sortWithinPartitions(
        "length", "block", "asks", "vec_id")
    kind = vectors.schema["vec_id"].dataType
    schema = T.StructType([T.StructField("query_id", kind), T.StructField("vec_id", kind),
                           T.StructField("score", score)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, ask = None, [], None
        for batch in batches:
            keys = np.stack([batch[name].cast(pa.int32()).to_numpy(zero_copy_only=False)
                             for name in ("length", "block", "asks")])
            edges = [0, *(np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1), len(batch)]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if start == end:
                    continue
                length, number, asks = keys[:, start]
                if now != (length, number):
                    now, held, ask = (length, number), [], None
                run = batch.slice(start, end - start)
                ids, matrix = run["vec_id"].to_numpy(), run["vector"].flatten().to_numpy().reshape(-1, length)
                if not asks:
                    held.append((ids, matrix))
                elif held:
                    ask = ask or build(*(np.concatenate(x) for x in zip(*held, strict=True)))
                    for at in range(0, len(ids), 256):
                        query, found, scores = ask(ids[at:at + 256], matrix[at:at + 256])
                        other = ids[at + query] != found
                        query, found, scores = query[other], found[other], scores[other]
                        best = best_rows(query, found, -scores if descending else scores, k)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[at + query[best]]), pa.array(found[best]), pa.array(scores[best])],
                            names=schema.names)

    order = F.col("score").desc() if descending else F.col("score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return dealt.mapInArrow(search, schema).withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
