"""Top-n per group and shares, over already aggregated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_n_per_group(counts: DataFrame, group_cols: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` and number them 1..n.

    Meant for aggregated input (one row per group and item); Spark plans the rank
    filter with a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def with_share(df: DataFrame, count_col: str, share_col: str, partition_cols=(),
               scale: int = 2) -> DataFrame:
    """Add ``100 * count / total`` rounded half up (NULL when the total is 0).

    With ``partition_cols`` the total is a window sum per group (partitioned by the
    group). Without, it is a scalar subquery over all rows — computed once, shared with
    the main plan, and never funnelling the rows through one partition."""
    if partition_cols:
        total = F.sum(count_col).over(Window.partitionBy(*partition_cols))
    else:
        total = df.select(F.sum(count_col)).scalar()
    return df.withColumn(share_col, F.round(F.try_divide(F.col(count_col) * 100.0, total), scale))
