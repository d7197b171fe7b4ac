"""Impose a declared schema on a table, binding columns by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import (
    DoubleType, FloatType, IntegerType, LongType, StringType, StructType,
)

from starling.functions.numbers import to_double, to_int, to_long
from starling.schemas import ARRIVAL_SCHEMA
from starling.sources.tables import MissingColumnError


def conform_schema(df: DataFrame, declared: StructType) -> DataFrame:
    """Select the declared columns by name and convert each to its declared type.

    Integer targets truncate fractions toward zero; NaN, junk text and out-of-range
    values become NULL. Text stays unchanged. An absent declared column raises
    :class:`MissingColumnError` before any job runs.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"declared columns absent from input: {missing}")
    out = []
    for field in declared.fields:
        col, source = F.col(f"`{field.name}`"), present[field.name]
        target = field.dataType
        if isinstance(target, IntegerType):
            value = to_int(col, source)
        elif isinstance(target, LongType):
            value = to_long(col, source)
        elif isinstance(target, (DoubleType, FloatType)):
            value = to_double(col, source)
        elif isinstance(target, StringType):
            value = col if isinstance(source, StringType) else col.try_cast("string")
        else:
            value = col.try_cast(target)
        out.append(value.alias(field.name))
    return df.select(*out)


def conform_arrivals_df(raw: DataFrame) -> DataFrame:
    """Typed arrival records: one row per input row, repeats kept."""
    return conform_schema(raw, ARRIVAL_SCHEMA)


def extract_month(raw: DataFrame, year: int | None, month: int | None) -> DataFrame:
    """Typed arrival rows of one extract month; None stands for rows without a year or month.
    A range filter on the raw doubles reaches the Parquet scan (row groups outside the month
    are skipped); the exact test runs on the converted values."""
    for name, value in (("i94yr", year), ("i94mon", month)):
        if value is not None:
            raw = raw.where((F.col(name) >= value) & (F.col(name) < value + 1))
    return conform_arrivals_df(raw).where(
        F.col("i94yr").eqNullSafe(F.lit(year)) & F.col("i94mon").eqNullSafe(F.lit(month)))
