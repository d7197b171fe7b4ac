"""Text extracts: every field arrives as text, missing values as tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType, StructType

from starling.functions.missing import NULL_TOKENS, null_if_token
from starling.operators.clean import index_columns
from starling.schemas import ARRIVAL_SCHEMA
from starling.sources.conform import conform_schema


def read_text_extract(df: DataFrame, declared: StructType, tokens=NULL_TOKENS) -> DataFrame:
    """Drop index columns, turn null tokens into NULL, then conform to ``declared``."""
    df = df.drop(*index_columns(df))
    cleaned = [
        (null_if_token(F.col(f"`{f.name}`"), tokens) if isinstance(f.dataType, StringType)
         else F.col(f"`{f.name}`")).alias(f.name)
        for f in df.schema.fields
    ]
    return conform_schema(df.select(*cleaned), declared)


def read_arrival_sample_df(sample: DataFrame) -> DataFrame:
    """Arrival text extract -> typed arrival records (one row per input row)."""
    return read_text_extract(sample, ARRIVAL_SCHEMA)
