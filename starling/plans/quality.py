"""Quality checks of the warehouse: row counts, primary keys, foreign keys,
completeness, and the combined gate that fails a run on a broken key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starling.plans.model import WarehouseBuild
from starling.schemas import FACT_FOREIGN_KEYS, WAREHOUSE_TABLES
from starling.session import scratch_folder
from starling.sources.sinks import read_parquet, write_parquet


class QualityGateError(RuntimeError):
    """A primary-key check failed."""


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count, passed)``: passed when the table has at least one row. A
    failed check is a row, not an error."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", (F.col("row_count") >= 1).alias("passed"))
        for name, df in tables.items()])


def primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, key_column, null_keys, surplus_keys, passed)`` per table. Surplus
    keys = non-NULL key rows minus distinct non-NULL keys; the distinct count runs as a
    partial aggregation on the key."""
    frames = []
    for name, df in tables.items():
        key = WAREHOUSE_TABLES[name][1]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(per_key.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.coalesce(F.sum(F.when(F.col(key).isNotNull(), F.col("_n") - 1)), F.lit(0)).cast("bigint")
            .alias("surplus_keys"))
            .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "null_keys",
                    "surplus_keys", ((F.col("null_keys") == 0) & (F.col("surplus_keys") == 0)).alias("passed")))
    return _union(frames)


def foreign_keys(tables: dict[str, DataFrame], fact_name: str = "fact_immigration") -> DataFrame:
    """``(fk_column, ref_table, matched, orphans, nulls)`` for every fact foreign key.

    Aggregate first, then join: the nine key columns are stacked into (column, value)
    pairs and counted per distinct pair in one scan of the fact (map-side partial
    aggregation, so a hot value collapses before the shuffle). Only those distinct
    pairs — bounded by the keys' domains, not by the fact — meet the target key sets.
    Values compare as text, which is exact for text keys and for integers.
    """
    fact = tables[fact_name]
    pairs = F.inline(F.array(*[
        F.struct(F.lit(fk).alias("fk_column"), F.col(fk).cast("string").alias("value"))
        for fk in FACT_FOREIGN_KEYS]))
    counted = fact.select(pairs).groupBy("fk_column", "value").agg(F.count(F.lit(1)).alias("n"))
    targets = None
    for fk, (table, key) in FACT_FOREIGN_KEYS.items():
        keys = (tables[table].select(F.col(key).cast("string").alias("value"))
                .where(F.col("value").isNotNull()).distinct()
                .select(F.lit(fk).alias("fk_column"), "value", F.lit(True).alias("hit")))
        targets = keys if targets is None else targets.unionByName(keys)
    joined = counted.join(targets, ["fk_column", "value"], "left")
    found = F.col("hit").isNotNull()
    present = F.col("value").isNotNull()
    per_column = joined.groupBy("fk_column").agg(
        F.sum(F.when(present & found, F.col("n")).otherwise(0)).cast("bigint").alias("matched"),
        F.sum(F.when(present & ~found, F.col("n")).otherwise(0)).cast("bigint").alias("orphans"),
        F.sum(F.when(~present, F.col("n")).otherwise(0)).cast("bigint").alias("nulls"))
    refs = tables[fact_name].sparkSession.createDataFrame(
        [(fk, table) for fk, (table, _) in FACT_FOREIGN_KEYS.items()], "fk_column string, ref_table string")
    out = refs.join(per_column, "fk_column", "left")
    return out.select("fk_column", "ref_table", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                                  for c in ("matched", "orphans", "nulls")])


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Row-count, primary-key and foreign-key checks in one table:
    ``(check, table_name, column_name, value, passed)``. Orphan foreign keys are
    reported, not failures."""
    rc = row_counts(tables).select(F.lit("row_count").alias("check"), "table_name",
                                   F.lit(None).cast("string").alias("column_name"),
                                   F.col("row_count").alias("value"), "passed")
    pk = primary_keys(tables).select(F.lit("primary_key").alias("check"), "table_name",
                                     F.col("key_column").alias("column_name"),
                                     (F.col("null_keys") + F.col("surplus_keys")).alias("value"), "passed")
    fk = foreign_keys(tables).select(F.lit("foreign_key").alias("check"),
                                     F.lit("fact_immigration").alias("table_name"),
                                     F.col("fk_column").alias("column_name"),
                                     F.col("orphans").alias("value"), F.lit(True).alias("passed"))
    return _union([rc, pk, fk])


# ---- queries over a raw source folder ---------------------------------------------------------


def check_row_counts(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Each of the eight warehouse tables must hold at least one row."""
    return row_counts(WarehouseBuild(spark, source_dir, warehouse_dir).tables())


def check_primary_keys(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """NULL and repeated primary keys of the eight warehouse tables."""
    return primary_keys(WarehouseBuild(spark, source_dir, warehouse_dir).tables())


def check_foreign_keys(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Matched, orphan and NULL rows of each of the fact's nine foreign keys."""
    return foreign_keys(WarehouseBuild(spark, source_dir, warehouse_dir).tables())


def check_completeness(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Reconcile source and fact: raw rows and ids, cleaned rows, fact rows, and ids of
    cleaned records missing from the fact.

    The three tables are counted together per record id, so only ids and counts are shuffled."""
    build = WarehouseBuild(spark, source_dir, warehouse_dir)
    tables = {"source": build.conformed, "clean": build.clean, "fact": build.fact}
    ids = _union([table.select("cicid", *[F.lit(int(name == other)).alias(other) for other in tables])
                  for name, table in tables.items()])
    per_id = ids.groupBy("cicid").agg(*[F.sum(name).alias(name) for name in tables])
    known = F.col("cicid").isNotNull()
    row = per_id.agg(
        F.coalesce(F.sum("source"), F.lit(0)).alias("source_rows"),
        F.count_if(known & (F.col("source") > 0)).alias("source_ids"),
        F.coalesce(F.sum("clean"), F.lit(0)).alias("clean_rows"),
        F.coalesce(F.sum("fact"), F.lit(0)).alias("fact_rows"),
        F.count_if(known & (F.col("clean") > 0) & (F.col("fact") == 0)).alias("lost_ids"))
    return row.select("*", ((F.col("lost_ids") == 0) & (F.col("fact_rows") == F.col("clean_rows"))).alias("passed"))


def warehouse_quality_report(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, output_dir: str | None = None,
                             fail_on_broken_key: bool = True) -> DataFrame:
    """Quality gate after a load: writes the combined report as a table and raises
    :class:`QualityGateError` when a primary-key check fails. Returns the stored report."""
    folder = output_dir or scratch_folder(spark, "quality")
    report = quality_report(WarehouseBuild(spark, source_dir, warehouse_dir).tables())
    write_parquet(report.coalesce(1), folder, "quality_report")
    stored = read_parquet(spark, folder, "quality_report")
    if fail_on_broken_key:
        broken = stored.where((F.col("check") == "primary_key") & ~F.col("passed")).collect()
        if broken:
            raise QualityGateError(f"primary key check failed: {[r['table_name'] for r in broken]}")
    return stored
