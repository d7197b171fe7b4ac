"""Profiling: shape, missing shares, column summary, duplicates, histogram.

Every profile is one aggregate per table (a single scan with map-side partial
aggregation) whose one-row result is turned into rows per column with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starling.functions.missing import is_missing, is_missing_loose


def _q(name: str):
    return F.col(f"`{name}`")


def unpivot_stats(one_row: DataFrame, rows: list[dict]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry of ``rows``; each entry maps output
    column names to Column expressions over the aggregate."""
    return one_row.select(F.inline(F.array(*[
        F.struct(*[expr.alias(name) for name, expr in row.items()]) for row in rows])))


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, row_count, column_count)``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"))


def missing_profile(df: DataFrame, table_name: str | None = None, loose: bool = False,
                    rounded: bool = True) -> DataFrame:
    """Percent of missing values per column: ``(col_name, perc)``.

    Strict missing is NULL or NaN; ``loose`` also counts empty text and text containing
    None/NULL. ``rounded`` rounds half-even to 2 decimals. An empty table gives NULL.
    """
    test = is_missing_loose if loose else is_missing
    fields = df.schema.fields
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.count_if(test(_q(f.name), f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)])
    rows = []
    for i, f in enumerate(fields):
        perc = F.when(F.col("_rows") > 0, F.col(f"_m{i}") * 100.0 / F.col("_rows"))
        rows.append({"col_name": F.lit(f.name),
                     "perc": F.bround(perc, 2) if rounded else perc})
    out = unpivot_stats(one, rows)
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "col_name", "perc")
    return out


def column_summary(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, col_name, position, data_type, non_null)``; non_null counts values
    that are neither NULL nor NaN."""
    fields = df.schema.fields
    one = df.agg(*[F.count_if(~is_missing(_q(f.name), f.dataType)).alias(f"_n{i}")
                   for i, f in enumerate(fields)])
    rows = [{"table_name": F.lit(table_name), "col_name": F.lit(f.name),
             "position": F.lit(i + 1), "data_type": F.lit(f.dataType.simpleString()),
             "non_null": F.col(f"_n{i}")} for i, f in enumerate(fields)]
    return unpivot_stats(one, rows)


def distinct_row_check(df: DataFrame, table_name: str, key: str | None = None) -> DataFrame:
    """``(table_name, rows, distinct_rows, surplus, all_unique)`` over whole rows; NULL
    equals NULL and NaN equals NaN. The distinct count uses the exact whole-row
    deduplication of the cleaner (partial aggregation first, so a hot group of copies
    collapses before the shuffle). ``key`` names a column that few rows share."""
    from starling.operators.clean import row_counts_with_distinct

    counts = row_counts_with_distinct(df, key)
    return counts.select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
                         (F.col("rows") - F.col("distinct_rows")).alias("surplus"),
                         (F.col("rows") == F.col("distinct_rows")).alias("all_unique"))


def histogram(values: DataFrame, value_col: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of the non-NULL values of ``value_col``.

    ``lo``/``hi`` are the extremes; bin b (1..bins) holds lo+(b-1)*w <= v < lo+b*w and the
    last bin also holds hi. Every bin is returned (empty ones with count 0); lo = hi gives
    a single bin with lower = upper = lo; no values give no rows.
    Output: ``(bin, lower, upper, count)``. The extremes are scalar subqueries, so the
    whole histogram is one lazy plan: a stats aggregate, then one grouping by bin.
    """
    spark = values.sparkSession
    present = values.select(F.col(value_col).alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = present.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"))
    lo, hi, n = (stats.select(c).scalar() for c in ("lo", "hi", "n"))
    width = (hi - lo) / F.lit(bins)
    single = hi == lo

    def lower_of(b):
        return F.when(single, lo).otherwise(lo + (b - F.lit(1)).cast("double") * width)

    def upper_of(b):
        return F.when(single, lo).otherwise(lo + b.cast("double") * width)

    guess = F.least(F.greatest(F.floor(F.try_divide(F.col("v") - lo, width)).cast("int") + 1,
                               F.lit(1)), F.lit(bins))
    # Correct floating-point guesses so membership follows the stated edges exactly.
    b = F.when((guess > 1) & (F.col("v") < lower_of(guess)), guess - 1).otherwise(guess)
    b = F.when((b < bins) & (F.col("v") >= lower_of(b + 1)), b + 1).otherwise(b)
    b = F.when(single, F.lit(1)).otherwise(b)
    counts = present.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    axis = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
                 .where((n > 0) & (~single | (F.col("bin") == 1))))
    return (axis.join(counts, "bin", "left")
                .select("bin", lower_of(F.col("bin")).alias("lower"), upper_of(F.col("bin")).alias("upper"),
                        F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))
