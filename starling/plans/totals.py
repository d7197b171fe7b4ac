"""Stored arrival totals for dashboards.

Each extract month has totals for every way of grouping its arrivals by residence country, state
of stay and visa class. All measures add up, so the month's arrivals are aggregated once, by all
three columns, and the coarser groups are sums of those rows. A refresh rewrites one month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starling.plans.analyses import stay_days
from starling.plans.cleaning import clean_arrivals_df
from starling.plans.model import MONTH_COLUMNS, WarehouseBuild
from starling.plans.warehouse import extract_months, replace_month
from starling.session import scratch_folder
from starling.sources.conform import extract_month
from starling.sources.sinks import read_parquet
from starling.sources.tables import read_declared

#: Columns that can be grouped -> flag that tells whether they are.
SLICES = {"i94res": "by_residence", "i94addr": "by_state", "i94visa": "by_visa"}
MEASURES = ("arrivals", "no_departure", "stays", "stay_days")


def month_totals(clean: DataFrame) -> DataFrame:
    """Totals of cleaned arrivals by extract month for all eight ways of grouping."""
    keys = [*MONTH_COLUMNS, *SLICES]
    finest = clean.groupBy(*keys).agg(
        F.count("*").alias("arrivals"), F.count_if(F.col("depdate").isNull()).alias("no_departure"),
        F.count(stay_days()).alias("stays"), F.coalesce(F.sum(stay_days()), F.lit(0)).alias("stay_days"))
    ways = [[]]
    for column in SLICES:
        ways += [[*way, column] for way in ways]
    groups = finest.groupingSets([[F.col(c) for c in (*MONTH_COLUMNS, *way)] for way in ways], *[F.col(c) for c in keys])
    return groups.agg(*[(F.grouping(column) == 0).alias(flag) for column, flag in SLICES.items()],
                      *[F.sum(name).alias(name) for name in MEASURES])


def refresh_totals(spark: SparkSession, source_dir: str, folder: str, year: int | None, month: int | None) -> None:
    """Replace one month's totals in the table ``arrival_totals``."""
    rows = extract_month(read_declared(spark, source_dir, "arrivals"), year, month)
    replace_month(month_totals(clean_arrivals_df(rows)), folder, "arrival_totals", year, month, empty=rows.isEmpty())


def read_totals(spark: SparkSession, folder: str, by: tuple[str, ...] | None = None) -> DataFrame:
    """Stored totals: all of them, or those grouped by exactly the columns ``by``."""
    table = read_parquet(spark, folder, "arrival_totals")
    if by is not None:
        for column, flag in SLICES.items():
            table = table.where(F.col(flag) == F.lit(column in by))
    return table.select(*[F.col(c).cast("int") for c in MONTH_COLUMNS], *SLICES.values(), *SLICES, *MEASURES)


def refresh_dashboard_totals(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the totals of every extract month, one after another, refresh the earliest again, and
    return what is stored."""
    folder = output_dir or scratch_folder(spark, "totals")
    months = extract_months(WarehouseBuild(spark, source_dir).conformed)
    for year, month in months + months[:1]:
        refresh_totals(spark, source_dir, folder, year, month)
    return read_totals(spark, folder)
