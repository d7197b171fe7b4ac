"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def title_case(col: Column) -> Column:
    """Title case by letter runs: each maximal run of letters (any script) gets its first
    letter upper-cased and the rest lower-cased; every other character is kept.

    ``GUINEA-BISSAU`` -> ``Guinea-Bissau``, ``john's`` -> ``John'S``, ``1ST AVE`` ->
    ``1St Ave``. Spark's ``initcap`` only restarts after spaces, hence this expression:
    split into letter / non-letter runs, fix each letter run, join.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
        ).otherwise(run),
    )
    return F.when(col.isNotNull(), F.array_join(fixed, ""))


def upper_case(col: Column) -> Column:
    """Upper case in place; spaces are not trimmed."""
    return F.upper(col)
