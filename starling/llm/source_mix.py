"""Mix sources to target weights by taking some documents more often than others.

A source's target is its weight's share of all words, at most ``cap`` times its own size;
what that leaves goes to the other sources by weight. Target over size gives each document
its copies: a whole number, and a fraction that pivotal rounding turns into zero or one.
Two documents are paired and words move from one's fraction to the other's, in a random
direction, until one fraction is zero or one. The other goes on to the next pair. This
keeps every document's expected copies and every source's number of words.

Documents are paired within their source and size class, in chunks of their ids. What stays
open in each chunk is paired in ever larger groups of chunks, until each source has at most
one two open documents per size class. Of those the mix takes the ones that fit the words still owed.

All draws come from ids, so reruns agree however rows are spread. NULL and empty texts have
size zero and are never taken. NULL is a source like any other. Rows with equal ids each
count. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starling.llm.tables import read_table, store
from starling.operators.keys import dense_ids

#: Documents in a chunk, and chunks at least, so that small tables spread as well.
CHUNK_ROWS, LEAST_CHUNKS = 50_000, 64
#: Groups of chunks that are joined in one step. Pairing stops at two groups, which leaves
#: enough open documents to choose from for an exact fit.
JOINED = 32
#: A fraction this close to zero or one is taken as such.
CLOSE = 1e-9


def count_words(text: Column) -> Column:
    """Number of words, that is runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: float = 3.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``sized(source, size)``. Sources take
    ``weights`` in turn, by code point with NULL last."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = dense_ids(totals.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"], "place").df
    sources = store(ranked.select(
        "source", "source_size",
        F.get(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights)).cast("int")).alias("weight")),
        "sources")
    most, share, capped = F.col("source_size") * cap, 0.0, -1
    while True:
        full = most <= F.col("weight") * share
        now = sources.agg(F.sum("source_size").alias("words"), F.sum(F.when(full, most)).alias("taken"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight"), F.count_if(full).alias("full")).first()
        if now["full"] == capped or not now["weight"]:
            return sources.select("source", "source_size", F.least(most, F.col("weight") * share).alias("target"))
        capped, share = now["full"], (now["words"] - (now["taken"] or 0)) / now["weight"]


def _pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle documents in pairs within runs of equal groups. ``part`` becomes 0 or 1, but
    for the one document of a run that may stay open."""
    def rows() -> Iterator[list]:
        for batch in batches:
            yield from map(list, zip(*(column.to_pylist() for column in batch.columns), strict=True))

    def settled() -> Iterator[list]:
        # a row ends with source, class, group, size, draw, part
        held = None
        for row in rows():
            if held and held[-6:-3] != row[-6:-3]:
                yield held
                held = None
            if held and CLOSE < row[-1] < 1 - CLOSE:
                a, b, p, q = held[-3], row[-3], held[-1], row[-1]
                up, down = min(a * (1 - p), b * q), min(a * p, b * (1 - q))
                moved = up if row[-2] * (up + down) < down else -down
                held[-1], row[-1] = p + moved / a, q - moved / b
            for one in (held, row):
                if one and not CLOSE < one[-1] < 1 - CLOSE:
                    one[-1] = float(round(one[-1]))
                    yield one
            held = next((one for one in (held, row) if one and CLOSE < one[-1] < 1 - CLOSE), None)
        if held:
            yield held

    done = []
    for row in settled():
        done.append(row)
        if len(done) == 10_000:
            yield done
            done = []
    yield done


def _settle_last(open_docs: pd.DataFrame) -> pd.DataFrame:
    """Settle a source's last open documents: take those that together come nearest to the
    words still owed. Where over 20 are open, the smallest of them are left out."""
    docs = open_docs.sort_values(["size", "draw"], ascending=False)
    sums = np.zeros(1)
    for size in docs["size"].head(20):
        sums = np.concatenate([sums, sums + size])
    chosen = int(np.abs(sums - (docs["size"] * docs["part"]).sum()).argmin())
    return docs.assign(part=[float(chosen >> place & 1) for place in range(len(docs))])


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: float = 3.0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", draw_by: tuple[str, ...] = ()) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``size`` (words), ``source_size``, ``target``
    (words of its source in the mix), ``copies`` and ``taken`` (words the mix takes of it).

    Draws come from the columns ``draw_by`` where given, for ids that may differ in a rerun."""
    seed = [F.xxhash64(*[F.col(f"`{name}`") for name in draw_by]).alias("seed")] if draw_by else []
    sized = store(docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{source_col}`").alias("source"),
                              count_words(F.col(f"`{text_col}`")).alias("size"), *seed), "sizes")
    drawn = "seed" if draw_by else "doc_id"
    chunks = max(LEAST_CHUNKS, sized.count() // CHUNK_ROWS)
    targets = source_targets(sized, weights, cap)
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    rows = rows.select(
        "doc_id", "source_size", "target", F.floor(copies + CLOSE).alias("whole"), "source",
        F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int").alias("class"),
        F.pmod(F.xxhash64(drawn), F.lit(chunks)).alias("group"), "size",
        (F.shiftrightunsigned(F.xxhash64(F.lit("draw"), drawn), 11) / 2.0**53).alias("draw"),
        F.greatest(F.lit(0.0), copies - F.floor(copies + CLOSE)).alias("part"))

    names = rows.columns

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def seen() -> Iterator[pa.RecordBatch]:
            nonlocal schema
            for batch in batches:
                schema = batch.schema
                yield batch

        for done in _pair_up(seen()):
            if done:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind.type) for column, kind in zip(zip(*done, strict=True), schema, strict=True)],
                    names=names)

    is_open = (F.col("part") > 0) & (F.col("part") < 1)
    finished = []
    keys = ["group"]
    while True:
        dealt = rows.repartition(*keys).sortWithinPartitions("group", "source", "class", "draw", "doc_id", "size")
        paired = store(dealt.mapInArrow(pair_up, rows.schema), "mix")
        finished.append(paired.where(~is_open))
        rows, keys = paired.where(is_open), ["group", "source", "class"]
        if chunks <= 2:
            break
        chunks = -(-chunks // JOINED)
        rows = rows.withColumn("group", F.floor(F.col("group") / JOINED))
    finished.append(rows.groupBy("source").applyInPandas(_settle_last, rows.schema))
    mixed = finished[0]
    for part in finished[1:]:
        mixed = mixed.unionAll(part)
    copies = F.col("whole") + F.col("part").cast("long")
    return mixed.select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                        (F.col("size") * copies).alias("taken"))


def repeat_by_mix(docs: DataFrame, mix: DataFrame, id_col: str) -> DataFrame:
    """``docs`` with each row as often as ``mix`` has copies of it. ``id_col``, from which the
    mix was made, must be unique and never NULL."""
    copies = mix.where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"))
    return docs.join(copies, docs[f"`{id_col}`"] == F.col("_id")).withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))).select(
        *[docs[f"`{name}`"] for name in docs.columns])


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents with source weights 1, 2, 3 in turn, at most three copies each."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
