"""Merge monthly extracts in which earlier records return in a later version.

A record may come first without its departure and again, complete, in the extract of a later
month. The table ``merged_records`` holds every record once, in the version of its latest
extract, and is partitioned by that extract's year and month and by whether the record has
departed. A load compares only record ids with the months held before, then rewrites just the
parts that returning records leave. Those are mostly records without a departure, so a month
is not written again and again as its last travellers leave.

The loaded month is written first. A load that stops before the other parts are rewritten
leaves returning records in both versions until it is run again; none is ever lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from starling.plans.warehouse import read_or_none
from starling.schemas import MERGE_REPORT_SCHEMA
from starling.session import scratch_folder
from starling.sources.sinks import table_path, write_parquet

#: Year and month of the extract that a record's held version came with.
EXTRACT_COLUMNS = ["extract_year", "extract_month"]
#: Partition columns of the table; ``departed`` is 1 or 0.
PART_COLUMNS = [*EXTRACT_COLUMNS, "departed"]
TABLE = "merged_records"


def one_version(extract: DataFrame) -> DataFrame:
    """Rows of one extract, each record id once: where rows differ, the one with the latest
    departure, then the largest other values. Rows without an id are left out."""
    others = [name for name in extract.columns if name not in ("cicid", "depdate", *EXTRACT_COLUMNS)]
    best = F.max(F.struct("depdate", *others)).alias("best")
    return extract.where("cicid IS NOT NULL").groupBy("cicid").agg(best).select("cicid", "best.*")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once, so that later steps read just the columns they need."""
    return df.sparkSession.read.schema(df.schema).parquet(write_parquet(df, scratch_folder(df.sparkSession, "merge"), name))


def _replace_parts(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` over the parts of the table that occur in them."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PART_COLUMNS).parquet(table_path(folder, TABLE)))


def _empty_parts(held: DataFrame, folder: str, parts: set[tuple[int, ...]]) -> None:
    """Empty parts that no row is left to name."""
    for part in parts:
        place = "/".join(f"{column}={value}" for column, value in zip(PART_COLUMNS, part, strict=True))
        write_parquet(held.drop(*PART_COLUMNS).limit(0), table_path(folder, TABLE), place)


def _part_sizes(rows: DataFrame) -> dict[tuple[int, ...], int]:
    return {tuple(row)[:-1]: row["count"] for row in rows.groupBy(*PART_COLUMNS).count().collect()}


def merge_extract(extract: DataFrame, folder: str, year: int, month: int) -> tuple[int, int]:
    """Merge the extract of one month into the table below ``folder``. Returns how many of its
    records are new and how many were held before.

    Versions from later extracts stay, so that loading an extract again changes nothing. Records
    that an extract no longer holds when it is loaded again stay too.
    """
    this = [F.lit(year).alias("extract_year"), F.lit(month).alias("extract_month")]
    delivered = _stored(one_version(extract), "delivered")
    count = delivered.count()
    rows = delivered.select("*", *this, F.col("depdate").isNotNull().cast("int").alias("departed"))
    held = read_or_none(extract.sparkSession, folder, TABLE)
    if held is None:
        if count:
            _replace_parts(rows, folder)
        return count, 0

    held_in, now = F.struct(*EXTRACT_COLUMNS), F.struct(*this)
    returning = _stored(held.select("cicid", *PART_COLUMNS).join(delivered.select("cicid"), "cicid"), "returning")
    own = held.where((F.col("extract_year") == year) & (F.col("extract_month") == month))
    current = rows.join(returning.where(held_in > now).select("cicid"), "cicid", "left_anti")
    before = _part_sizes(own)
    if before:  # loaded again
        current = _stored(current.unionByName(own.join(delivered.select("cicid"), "cicid", "left_anti")), "current")
    _replace_parts(current, folder)
    if before:
        _empty_parts(held, folder, before.keys() - _part_sizes(current).keys())

    moved = returning.where(held_in < now)
    leaving = _part_sizes(moved)
    if leaving:
        in_parts = reduce(Column.__or__, [reduce(Column.__and__, [F.col(column) == value for column, value in zip(PART_COLUMNS, part, strict=True)])
                                          for part in leaving])
        left = held.where(in_parts)
        sizes = _part_sizes(left)
        _replace_parts(left.join(moved.select("cicid"), "cicid", "left_anti"), folder)
        _empty_parts(held, folder, {part for part, size in sizes.items() if leaving[part] == size})
    revised = returning.select("cicid").distinct().count()
    return count - revised, revised


def merge_extracts(deliveries: DataFrame, folder: str) -> DataFrame:
    """Merge all extracts of ``deliveries``, typed arrival records with ``extract_year`` and
    ``extract_month``, in ascending order. Returns per extract the records that were new and
    revised, and after its load all records held and those without a departure."""
    spark = deliveries.sparkSession
    months = sorted(tuple(row) for row in deliveries.select(*EXTRACT_COLUMNS).na.drop().distinct().collect())
    report = []
    for year, month in months:
        rows = deliveries.where((F.col("extract_year") == year) & (F.col("extract_month") == month))
        changes = merge_extract(rows.drop(*EXTRACT_COLUMNS), folder, year, month)
        held = read_or_none(spark, folder, TABLE)
        totals = held.agg(F.count("*"), F.count_if(F.col("departed") == 0)).first() if held else (0, 0)
        report.append((year, month, *changes, *totals))
    return spark.createDataFrame(report, MERGE_REPORT_SCHEMA)
