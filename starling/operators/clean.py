"""The generic cleaner: drop sparse columns, repeated rows and empty rows.

Order matters and is kept: the sparse-column decision comes first (a one-scan
aggregate over the columns that are not protected), then whole-row deduplication
(NULL equal to NULL), then removal of rows whose every column is missing.

In a large table most rows have no copy. Where a column tells most rows apart,
:func:`row_copies` shuffles and compares only the others in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType

from starling.functions.missing import is_missing
from starling.operators.joins import BROADCAST_MAX_ROWS
from starling.operators.keys import materialize
from starling.operators.profile import missing_profile


def sparse_columns(df: DataFrame, threshold: float = 90.0, keep=(), loose: bool = False) -> list[str]:
    """Columns whose missing share is strictly above ``threshold`` percent, sorted.

    strict (default): NULL or NaN, share rounded half-even to 2 decimals first;
    loose: also empty text and text containing None/NULL, unrounded.
    Columns in ``keep`` are never returned and not even profiled; when every column is
    kept no job runs. Only one number per column reaches the driver.
    """
    candidates = [c for c in df.columns if c not in set(keep)]
    if not candidates:
        return []
    profile = missing_profile(df.select(*[F.col(f"`{c}`") for c in candidates]),
                              loose=loose, rounded=not loose)
    return sorted(r["col_name"] for r in profile.collect()
                  if r["perc"] is not None and r["perc"] > threshold)


def all_missing(df: DataFrame) -> F.Column:
    """True when every column of the row is missing (NULL, or NaN in float columns)."""
    tests = [is_missing(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    if not tests:
        return F.lit(True)
    out = tests[0]
    for t in tests[1:]:
        out = out & t
    return out


def drop_all_missing_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose every column is missing (NULL or NaN)."""
    return df.na.drop(how="all")


def index_columns(df: DataFrame) -> list[str]:
    """Leftover row-index columns: the lower-cased name contains ``unnamed``."""
    return [c for c in df.columns if "unnamed" in c.lower()]


def row_copies(df: DataFrame, key: str | None = None, keep_empty: bool = True) -> DataFrame:
    """The distinct rows of ``df`` (NULL equal to NULL, NaN equal to NaN) with ``_copies``, the
    number of times each occurs. Rows whose every column is missing go unless ``keep_empty``.

    ``key`` names a column that few rows share, if there is one. Its values that are missing or
    occur more than once are found first, by a job that shuffles nothing else. Rows with any
    other value have no copy and stay where they are; only the rest are shuffled and compared in
    full. Only they can be empty, so no other row is tested for that. If more such values are found
    than a broadcast may hold, all rows are compared."""
    columns = [F.col(f"`{c}`") for c in df.columns]

    def compared(rows: DataFrame) -> DataFrame:
        counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
        return counted if keep_empty else counted.na.drop(how="all", subset=df.columns)

    if key is None:
        return compared(df)
    found = materialize(df.groupBy(F.col(f"`{key}`").alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
                          .where((F.col("_n") > 1) | is_missing(F.col("_key"), df.schema[key].dataType)).select("_key"))
    if found.rows > BROADCAST_MAX_ROWS:
        return compared(df)  # joins with so many values would shuffle every row twice
    shared = F.broadcast(found.df)
    same = F.col(f"`{key}`").eqNullSafe(F.col("_key"))
    # zero has two signs, which grouping makes one
    plain = [F.when(c == 0, F.lit(0).cast(f.dataType)).otherwise(c).alias(f.name)
             if isinstance(f.dataType, (DoubleType, FloatType)) else c for c, f in zip(columns, df.schema.fields, strict=True)]
    single = df.join(shared, same, "left_anti").select(*plain, F.lit(1).cast("bigint").alias("_copies"))
    return single.unionAll(compared(df.join(shared, same, "left_semi")))


def clean_table(df: DataFrame, keep=(), drop=(), threshold: float = 90.0, loose: bool = False,
                drop_index: bool = True, key: str | None = None) -> tuple[DataFrame, list[str]]:
    """Generic clean. Returns the cleaned table and the dropped column names.

    ``drop`` columns are removed without profiling; ``keep`` columns are protected from
    the sparse rule. Deduplication is an exact whole-row distinct; a hot group of copies
    collapses map-side before the shuffle. With a ``key``, :func:`row_copies` saves most of
    that shuffle by a job of its own. Index columns are dropped last, so rows differing only
    in their index both stay.
    """
    forced = [c for c in drop if c in df.columns]
    rest = df.drop(*forced)
    dropped = forced + sparse_columns(rest, threshold, keep, loose)
    kept = df.drop(*dropped)
    if key in kept.columns:
        cleaned = row_copies(kept, key, keep_empty=False).drop("_copies")
    else:
        cleaned = drop_all_missing_rows(kept.distinct())
    if drop_index:
        index = [c for c in index_columns(cleaned) if c not in dropped]
        cleaned = cleaned.drop(*index)
        dropped = dropped + index
    return cleaned, dropped


def row_counts_with_distinct(df: DataFrame, key: str | None = None, **distinct_aggs) -> DataFrame:
    """One row: ``rows`` (all rows), ``distinct_rows`` (whole-row distinct, NULL equal to
    NULL, NaN equal to NaN) and any further aggregates named in ``distinct_aggs``
    evaluated over the distinct rows. For ``key`` see :func:`row_copies`."""
    return row_copies(df, key if key in df.columns else None).agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"),
                      F.count(F.lit(1)).alias("distinct_rows"),
                      *[agg.alias(n) for n, agg in distinct_aggs.items()])


def clean_report(df: DataFrame, table_name: str, keep=(), threshold: float = 90.0,
                 loose: bool = False, key: str | None = None) -> DataFrame:
    """What the generic cleaner removes from ``df``, as one row:
    ``(table_name, rows_in, dropped_columns, duplicate_rows, empty_rows, rows_out)``.

    duplicate_rows = rows minus distinct rows over the remaining columns; empty_rows
    counts all-missing rows after deduplication (both from :func:`row_counts_with_distinct`).
    """
    return removed_rows(df, sparse_columns(df, threshold, keep, loose), table_name, key)


def removed_rows(df: DataFrame, dropped: list[str], table_name: str, key: str | None = None) -> DataFrame:
    """The report of :func:`clean_report` once the dropped columns are known."""
    rest = df.drop(*dropped)
    counts = row_counts_with_distinct(rest, key, empty_rows=F.count_if(all_missing(rest)))
    names = F.array(*[F.lit(c) for c in sorted(dropped)]).cast("array<string>")
    return counts.select(
        F.lit(table_name).alias("table_name"), F.col("rows").alias("rows_in"),
        names.alias("dropped_columns"),
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"), "empty_rows",
        (F.col("distinct_rows") - F.col("empty_rows")).alias("rows_out"))
