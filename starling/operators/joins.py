"""Lookup joins with a size-checked broadcast.

A lookup side is broadcast only when its exact row count is known and below a bound;
otherwise the join is left to the planner (shuffle join, re-planned by AQE, with
skew-join splitting for hot keys).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

#: Largest lookup, in rows, that is ever broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int | None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``rows`` is known and at most ``max_rows``, else ``df``."""
    if rows is not None and rows <= max_rows:
        return F.broadcast(df)
    return df


def lookup_join(left: DataFrame, lookup: DataFrame, pairs: list[tuple[str, str]],
                take: list[str] | dict[str, str], how: str = "left", null_safe: bool = False,
                rows: int | None = None) -> DataFrame:
    """Join ``left`` to ``lookup`` on ``pairs`` of (left column, lookup column) and add the
    lookup columns in ``take`` (a list, or a mapping lookup column -> output name).

    ``null_safe`` makes NULL match NULL. The lookup is broadcast when ``rows`` proves
    it small.
    """
    if not isinstance(take, dict):
        take = {c: c for c in take}
    right_cols = {r for _, r in pairs} | set(take)
    alias = {c: f"_lk_{i}" for i, c in enumerate(sorted(right_cols))}
    right = lookup.select(*[F.col(f"`{c}`").alias(a) for c, a in alias.items()])
    right = broadcast_if_small(right, rows)

    def eq(lc: str, rc: str) -> Column:
        a, b = left[f"`{lc}`"], right[alias[rc]]
        return a.eqNullSafe(b) if null_safe else a == b

    cond = reduce(lambda x, y: x & y, [eq(lc, rc) for lc, rc in pairs])
    joined = left.join(right, cond, how)
    return joined.select(*[left[f"`{c}`"] for c in left.columns],
                         *[right[alias[c]].alias(out) for c, out in take.items()])
