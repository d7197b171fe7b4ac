"""Turns a table of documents into token ids for training.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the source tables, and
works on all that the stage before it kept. ``run`` stores what each stage returns, so a
lost executor costs one stage at most. Ids may be missing or repeated: stages that pick or
repeat documents tell rows apart by a key of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starling.llm.line_chunks import drop_repeated_chunks
from starling.llm.simhash import near_duplicates
from starling.llm.source_mix import mix_sources, repeat_by_mix
from starling.llm.subword_classifier import fit_quality_model, held_out, score_quality
from starling.llm.tables import read_table, store, tokenizer_file
from starling.llm.word_bpe import RankMap, encode_texts, read_ranks


def number_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique number for each row, stored so that it stays the same, and the name
    of the column that holds it."""
    name = "_row"
    while name in docs.columns:
        name += "_"
    return store(docs.withColumn(name, F.monotonically_increasing_id()), "documents"), name


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones finds good."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = score_quality(docs, fit_quality_model(docs, labels), score_col="_quality")
    return scored.where("_quality >= 0.5").drop("_quality")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that repeat those of earlier rows."""
    rows, row = number_rows(docs)
    packed = rows.select(F.col(row).alias("doc_id"), "text", F.struct(*[f"`{name}`" for name in docs.columns]).alias("whole"))
    return drop_repeated_chunks(packed).select(
        *["text" if name == "text" else F.col("whole")[name].alias(name) for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates. Of rows with the
    same id the earliest counts, and rows without an id come last."""
    rows, row = number_rows(docs)
    groups = near_duplicates(rows, words=4, max_bits=4, id_col=row).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    first = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(F.min(order)["row"].alias("_first"))
    return rows.join(first, rows[row] == F.col("_first"), "left_semi").drop(row)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    rows, row = number_rows(docs)
    mix = mix_sources(rows, id_col=row, draw_by=("doc_id", "text"))
    return repeat_by_mix(rows, mix, id_col=row).drop(row)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, RankMap(read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, folder), "documents")
    return STAGES[-1][1](spark, docs, folder)
