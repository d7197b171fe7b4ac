"""Compress vectors to a byte for each of their parts, with codebooks fitted to all vectors.

Components become whole numbers. Vectors are cut into equal parts, and each part position has
a codebook of at most 256 entries. The codebooks start as the parts of the vectors with the
smallest ids. Each round gives every part the nearest entry and then moves entries to the mean of
their parts, all in whole numbers, so results are exact and do not depend on partitions.

Most distances need not be computed. For every part and group of entries, a bound says how near
any of them could be, and carries the round in which it was measured. All earlier codebooks are
kept, so a bound shrinks only by the distance that an entry is now from where it was then. That is
less than the sum of its single moves, as moves partly cancel out. Only groups whose bound does not
exceed the distance to the part's own entry are measured again.

Vectors that are NULL or hold NULL, NaN or infinite components are left out. Shorter vectors
count as if zeros followed, up to the longest one and a multiple of the number of parts. Components
too large for a squared distance to fit into a long count as the largest that do. Of equal ids
the vector that sorts first comes first, and NULL ids come last. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starling.llm.tables import hand_back_memory, read_table, store
from starling.operators.joins import lookup_join

ENTRIES = 256
#: Entries that share a bound.
GROUP = 16
#: Vectors handled at once inside a task.
BATCH_ROWS = 4096
MOST_INT, MOST_LONG = 2**31 - 1, 2**63 - 1


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every entry, both in whole numbers."""
    most = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    if 4 * points.shape[1] * most**2 < 2**53:  # every sum is exact in double precision
        a, b = points.astype(float), entries.astype(float)
        return ((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)).astype(np.int64)
    return np.stack([((points - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def group_moves(history: list[np.ndarray]) -> np.ndarray:
    """How far an entry is at most from where it was, as ``(round, part, group)``. ``history``
    holds the codebooks of every round, each as ``(part, entry, place)``."""
    now = history[-1].astype(float)
    apart = np.array([np.sqrt(((now - then) ** 2).sum(axis=2)) for then in history])
    return np.maximum.reduceat(apart, np.arange(0, apart.shape[2], GROUP), axis=2)


def assign(points: np.ndarray, book: np.ndarray, moves: np.ndarray, codes: np.ndarray, bounds: np.ndarray,
           rounds: np.ndarray) -> np.ndarray:
    """Give each point the nearest entry of ``book``, the first of equals, and return its squared
    distance. ``moves`` is the part's slice of ``group_moves``.

    Updates ``codes``, and for each group ``bounds``, the least distance to an entry other than
    the point's own, and ``rounds``, in which they were measured."""
    own = ((points - book[codes]) ** 2).sum(axis=1)
    best, old = own.copy(), codes.copy()
    least = bounds - moves[rounds, np.arange(moves.shape[1])]
    renewed = least <= np.sqrt(own)[:, None] + 1e-3  # more than rounding can be off
    measured = []
    for group in np.flatnonzero(renewed.any(axis=0)):
        some, start = np.flatnonzero(renewed[:, group]), group * GROUP
        apart = squared_distances(points[some], book[start:start + GROUP])
        place = apart.argmin(axis=1)
        found, code = apart[np.arange(len(some)), place], start + place
        better = (found < best[some]) | ((found == best[some]) & (code < codes[some]))
        best[some[better]], codes[some[better]] = found[better], code[better]
        measured.append((group, some, apart))

    # the entry that a point has left is now one of the others
    left = np.flatnonzero(codes != old)
    before = old[left] // GROUP
    least[left, before] = np.minimum(least[left, before], np.sqrt(own[left]))
    renewed[left, before] = True
    for group, some, apart in measured:
        mine = codes[some] - group * GROUP
        inside = np.flatnonzero((mine >= 0) & (mine < apart.shape[1]))
        apart[inside, mine[inside]] = MOST_LONG
        least[some, group] = np.sqrt(apart.min(axis=1))
    bounds[renewed] = np.clip(np.floor(least[renewed]), 0, MOST_INT)
    rounds[renewed] = len(moves) - 1
    return best


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(kind)


def _assign_all(table: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``table`` with every vector's codes, bounds and error under the latest codebooks."""
    moves, books = group_moves(history), history[-1]
    names = table.columns

    @hand_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                parts = np.split(_matrix(batch["vector"], np.int64), len(books), axis=1)
                codes, bounds, rounds = (_matrix(batch[name], np.int64) for name in ("codes", "bounds", "rounds"))
                bounds, rounds = (x.reshape(len(batch), len(books), -1) for x in (bounds, rounds))
                error = np.zeros(len(batch), np.int64)
                for part, points in enumerate(parts):
                    state = codes[:, part].copy(), bounds[:, part].copy(), rounds[:, part].copy()
                    error += assign(points, books[part], moves[:, part], *state)
                    codes[:, part], bounds[:, part], rounds[:, part] = state
                done = {name: batch[name] for name in names} | {"error": pa.array(error)}
                for name, values in (("codes", codes), ("bounds", bounds), ("rounds", rounds)):
                    values = values.reshape(len(batch), -1)
                    edges = pa.array(np.arange(len(batch) + 1) * values.shape[1], pa.int32())
                    done[name] = pa.ListArray.from_arrays(edges, pa.array(values.ravel(), pa.int32()))
                yield pa.RecordBatch.from_pydict(done)

    return table.mapInArrow(run, table.schema)


def _next_codebooks(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """Entries moved to the mean of their parts, rounded down; unused entries stay."""
    parts, entries, length = books.shape

    @hand_back_memory
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, length), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            slots = (_matrix(batch["codes"], np.int64) + np.arange(parts) * entries).ravel()
            np.add.at(sums, slots, _matrix(batch["vector"], np.int64).reshape(-1, length))
            counts += np.bincount(slots, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, length)), pa.array(np.tile(np.arange(length), len(used))),
             pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], length))],
            names=["slot", "place", "total", "n"])

    sums = coded.select("vector", "codes").mapInArrow(add_up, "slot long, place long, total long, n long")
    moved = books.reshape(-1, length).copy()
    # a row for each component of the codebooks, whatever the number of vectors
    for row in sums.groupBy("slot", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
                                                 F.sum("n").alias("n")).collect():
        moved[row["slot"], row["place"]] = int(row["total"]) // row["n"]
    return moved.reshape(books.shape)


def whole_vectors(table: DataFrame, parts: int, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, in whole numbers and all of one length."""
    infinite, vector = F.lit(float("inf")), F.col(f"`{vector_col}`")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != infinite))
    kept = table.where(vector.isNotNull() & F.coalesce(finite, F.lit(False)))
    longest = kept.agg(F.max(F.size(vector))).first()[0] or 1
    length = -(-longest // parts) * parts
    most = float(int((MOST_LONG * parts / length) ** 0.5 / 2) - 1)

    def whole(x):
        return F.floor(F.greatest(F.lit(-most), F.least(F.lit(most), x.cast("double") * scale))).cast("int")

    padded = F.concat(F.transform(vector, whole), F.array_repeat(F.lit(0), F.lit(length) - F.size(vector)))
    return kept.select(F.col(f"`{id_col}`").alias("vec_id"), F.col(f"`{label_col}`").alias("label"), padded.alias("vector"))


def compress_vectors(table: DataFrame, parts: int = 4, rounds: int = 4, scale: int = 1024, id_col: str = "vec_id",
                     vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``codes`` and ``error`` (squared distance to what the codes stand
    for) of every vector, and the codebooks as ``(part, entry, place)``."""
    vectors = whole_vectors(table, parts, scale, id_col, vector_col, label_col)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").collect()
    books = np.array([row["vector"] for row in first] or [[0] * parts], np.int64)
    history = [np.stack(np.split(books, parts, axis=1))]

    groups = parts * -(-len(books) // GROUP)
    none = lambda count: F.array_repeat(F.lit(0), count)
    state = vectors.select("*", none(parts).alias("codes"), none(groups).alias("bounds"), none(groups).alias("rounds"),
                           F.lit(0).cast("long").alias("error"))
    for _ in range(rounds):
        state = store(_assign_all(state, history), "codes")
        history.append(_next_codebooks(state, history[-1]))
    return store(_assign_all(state, history).select("vec_id", "label", "codes", "error"), "codes"), history[-1]


def code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with the errors of equal labels added up and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, folder, "embeddings"))
    labels = coded.groupBy("label").agg(F.sum(F.col("error").cast("decimal(38,0)")).alias("total"))
    labels = store(labels.select("label", F.least("total", F.lit(MOST_LONG)).cast("long").alias("label_error")), "labels")
    code = F.array_join(F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0")), "")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return lookup_join(coded, labels, [("label", "label")], ["label_error"], null_safe=True, rows=labels.count()).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
