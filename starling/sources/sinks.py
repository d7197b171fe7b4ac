"""Parquet and CSV sinks and their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructType


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (exactly one separator)."""
    return f"{folder.rstrip('/')}/{name}"


def write_parquet(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> str:
    """Write ``df`` as table ``name`` under ``folder``, replacing an earlier copy."""
    path = table_path(folder, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}

QUOTED_EMPTY = "\0empty"


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as a folder of comma-separated files with one header line each,
    fields quoted with double quotes when needed, NULL as an empty field, dates as
    ``YYYY-MM-DD``; an earlier export is replaced."""
    path = table_path(folder, name)
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """Read a CSV export back with its table's schema. An empty field is NULL, a quoted empty
    one is empty text; a marker that no text holds keeps them apart."""
    table = (spark.read.options(**CSV_OPTIONS).options(multiLine="true", emptyValue=QUOTED_EMPTY)
                  .schema(schema).csv(table_path(folder, name)))
    return table.select(*[
        F.when(F.col(f.name) == QUOTED_EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema.fields])
