"""Delimited text sources (comma or semicolon CSV with a header line).

Every field is read as text; text equal to a null token becomes NULL, except in
columns exempted by the caller (an airfield's continent ``NA`` is North America, not
a gap); a blank first header (a leftover row index) is named ``Unnamed: 0`` so the
cleaners recognise it. Types come afterwards, from a declared schema bound by name —
no inference pass over the data.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starling.functions.missing import NULL_TOKENS, null_if_token
from starling.schemas import RAW_DEMOGRAPHICS_SCHEMA, SOURCE_SCHEMAS
from starling.session import scratch_folder
from starling.sources.conform import conform_schema
from starling.sources.sinks import read_parquet, write_parquet


def read_delimited(spark: SparkSession, path: str, sep: str = ",", tokens=NULL_TOKENS,
                   keep_tokens_in=(), declared: StructType | None = None,
                   multi_line: bool = False) -> DataFrame:
    """Read delimited text with a header. ``keep_tokens_in`` lists columns whose token-like
    text stays as it is; ``declared`` optionally converts to typed columns by name. ``multi_line`` allows line breaks
    within quoted fields; a file is then read by one task."""
    raw = (spark.read.option("header", "true").option("sep", sep).option("quote", '"')
           .option("escape", '"').option("multiLine", multi_line).option("inferSchema", "false")
           .csv(path))
    names = ["Unnamed: 0" if (i == 0 and c.startswith("_c0")) else c for i, c in enumerate(raw.columns)]
    raw = raw.toDF(*names)
    cols = [(F.col(f"`{c}`") if c in keep_tokens_in else null_if_token(F.col(f"`{c}`"), tokens)).alias(c)
            for c in raw.columns]
    out = raw.select(*cols)
    return conform_schema(out, declared) if declared is not None else out


def read_with_broken_records(spark: SparkSession, path: str, declared: StructType, sep: str = ",", tokens=NULL_TOKENS,
                             multi_line: bool = False) -> DataFrame:
    """Read delimited text with a header so that no record is lost: those with the declared number
    of fields as typed columns, any other as it was written, in ``broken_record``, with NULL in
    the other columns. ``file_name`` tells where a record stands.

    Header names must be those of ``declared``, in that order. Store the result before asking
    for ``broken_record`` alone, which Spark does not read from text by itself."""
    text = StructType([*[StructField(name, StringType()) for name in declared.names], StructField("broken_record", StringType())])
    # with pruned columns, a short record would pass for a whole one
    raw = spark.read.schema(text).options(
        header=True, enforceSchema=False, sep=sep, quote='"', escape='"', multiLine=multi_line, columnPruning=False,
        mode="PERMISSIVE", columnNameOfCorruptRecord="broken_record").csv(path).select("*", "_metadata.file_name")
    whole = F.col("broken_record").isNull()
    known = raw.select(*[F.when(whole, null_if_token(F.col(f"`{name}`"), tokens)).alias(name) for name in declared.names],
                       "broken_record", "file_name")
    return conform_schema(known, StructType([*declared.fields, *known.schema.fields[-2:]]))


def scan_airports_text(spark: SparkSession, path: str, output_dir: str | None = None) -> DataFrame:
    """Airfields from comma-separated text, whose quoted fields may hold line breaks. ``NA`` is
    North America, not a gap. Stores the records in the table ``airports``, broken ones apart
    from the others and with the name of their file, and returns all of them."""
    folder = output_dir or scratch_folder(spark, "airports")
    read = read_with_broken_records(spark, path, SOURCE_SCHEMAS["airports"], multi_line=True,
                                    tokens=[token for token in NULL_TOKENS if token != "NA"])
    write_parquet(read.withColumn("broken", F.col("broken_record").isNotNull()), folder, "airports", partition_by=["broken"])
    return read_parquet(spark, folder, "airports").drop("broken", "file_name")


def read_demographics_text(spark: SparkSession, path: str) -> DataFrame:
    """City demographics from semicolon-separated text. Headers such as ``Foreign-born`` name
    the column ``foreign_born``; quoted fields may hold line breaks."""
    raw = read_delimited(spark, path, sep=";", multi_line=True)
    named = raw.toDF(*[re.sub("[ -]", "_", name.lower()) for name in raw.columns])
    return conform_schema(named, RAW_DEMOGRAPHICS_SCHEMA)
