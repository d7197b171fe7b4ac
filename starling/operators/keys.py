"""Stable surrogate ids and materialised intermediates.

Dimension members are numbered 1, 2, 3, ... in ascending natural-key order (NULLs
first), so ids never depend on partitioning and a rerun gives the same ids. The
numbering is distributed: members are range-sorted across partitions, each row is
tagged with its partition and position, the tagged rows are checkpointed to the shared
checkpoint folder (fixing those tags even if an executor is lost), and a one-row-per-
partition table of offsets — bounded by the partition count, not by the data — is
broadcast back. No step gathers the members into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from starling.session import checkpoint_root


@dataclass
class Sized:
    """A table with its exact row count or a proven upper bound on it, so a broadcast of
    it can be decided by size."""

    df: DataFrame
    rows: int


def materialize(df: DataFrame) -> Sized:
    """Checkpoint ``df`` to the shared checkpoint folder (cutting its lineage) and count it."""
    checkpoint_root(df.sparkSession)
    saved = df.checkpoint(eager=True)
    return Sized(saved, saved.count())


def dense_ids(members: DataFrame, order_cols: list[str], id_col: str, start: int = 0) -> Sized:
    """Number distinct ``members`` ``start+1, start+2, ...`` in ascending ``order_cols``
    order with NULLs first. ``members`` must be distinct on ``order_cols``.

    Returns the members with ``id_col`` first, and their count.
    """
    spark = members.sparkSession
    checkpoint_root(spark)
    ordered = members.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order_cols])
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_pos"))
    tagged = tagged.checkpoint(eager=True)
    sizes = sorted(
        (r["_part"], r["_first"], r["_n"])
        for r in tagged.groupBy("_part").agg(F.min("_pos").alias("_first"),
                                             F.count(F.lit(1)).alias("_n")).collect())
    offsets, running = [], start
    for part, first, n in sizes:
        offsets.append((part, first, running))
        running += n
    offset_df = spark.createDataFrame(offsets, "_part int, _first bigint, _offset bigint")
    numbered = tagged.join(F.broadcast(offset_df), "_part").select(
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias(id_col),
        *[F.col(f"`{c}`") for c in members.columns])
    return Sized(numbered, running - start)
