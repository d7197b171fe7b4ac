"""First looks at the raw sources: shape, missing values, schema, duplicates, date
coverage and type fit. Each report is one aggregate per table, unioned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from starling.functions.missing import NULL_TOKENS, null_if_token
from starling.functions.numbers import to_int, to_long
from starling.operators.profile import (
    column_summary as column_summary_df, distinct_row_check as distinct_row_check_df,
    missing_profile, table_shape as table_shape_df, unpivot_stats,
)
from starling.plans.cleaning import RAW_TABLES
from starling.schemas import ARRIVAL_SCHEMA
from starling.sources.tables import read_source

_PROFILED = ("arrivals", "arrival_sample", "temperature", "demographics", "airports")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of each raw source."""
    return _union([table_shape_df(read_source(spark, source_dir, t), t) for t in RAW_TABLES])


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of NULL (or NaN, in float columns) values per raw column, rounded half-even."""
    return _union([missing_profile(read_source(spark, source_dir, t), t) for t in _PROFILED])


def column_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, stored type and count of present values of each raw column."""
    return _union([column_summary_df(read_source(spark, source_dir, t), t) for t in RAW_TABLES])


def distinct_row_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-row uniqueness per raw table. Arrivals are told apart by their record id first."""
    return _union([distinct_row_check_df(read_source(spark, source_dir, t), t, key="cicid") for t in _PROFILED])


def temperature_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage of the temperature source, as stored text and as parsed dates."""
    raw = read_source(spark, source_dir, "temperature").select("dt")
    parsed = F.try_to_date(F.col("dt"), "yyyy-MM-dd")
    return raw.agg(F.min("dt").alias("min_text"), F.max("dt").alias("max_text"),
                   F.min(parsed).alias("min_date"), F.max(parsed).alias("max_date"),
                   F.count_if(parsed.isNull()).alias("rows_unparsed"))


def check_column_types_df(sample: DataFrame, declared=ARRIVAL_SCHEMA, tokens=NULL_TOKENS) -> DataFrame:
    """Per declared column of a text extract: present values (not NULL, not a null token)
    and misfits (present numeric text that does not read as a decimal number within the
    target type's range; text columns always fit)."""
    aggs, rows = [], []
    for i, field in enumerate(declared.fields):
        value = null_if_token(F.col(f"`{field.name}`"), tokens)
        present = value.isNotNull()
        if isinstance(field.dataType, IntegerType):
            fits = to_int(value, StringType()).isNotNull()
        elif isinstance(field.dataType, LongType):
            fits = to_long(value, StringType()).isNotNull()
        else:
            fits = F.lit(True)
        aggs += [F.count_if(present).alias(f"_p{i}"), F.count_if(present & ~fits).alias(f"_m{i}")]
        rows.append({"col_name": F.lit(field.name), "declared_type": F.lit(field.dataType.simpleString()),
                     "present": F.col(f"_p{i}"), "misfits": F.col(f"_m{i}")})
    return unpivot_stats(sample.agg(*aggs), rows)


def check_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type check of the arrival text extract against the declared arrival types."""
    return check_column_types_df(read_source(spark, source_dir, "arrival_sample"))


def read_arrival_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """The arrival text extract as typed arrival records: index column dropped, null
    tokens read as missing, numbers parsed as decimals and truncated."""
    from starling.sources.text_extract import read_arrival_sample_df

    return read_arrival_sample_df(read_source(spark, source_dir, "arrival_sample"))
