"""Raw source tables: one Parquet dataset per source under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.schemas import SOURCE_SCHEMAS


class MissingColumnError(ValueError):
    """A declared column is absent from the input."""


def source_path(source_dir: str, name: str) -> str:
    """Path of a raw source table (``<dir>/<name>.parquet``)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw source table. Reads are lazy, so later projections and filters reach
    the Parquet scan (column pruning and predicate pushdown)."""
    return spark.read.parquet(source_path(source_dir, name))


def read_declared(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw source table with its declared columns and types. An absent column raises
    :class:`MissingColumnError`, and a type that does not fit is an error too, both before any
    job runs."""
    table, declared = read_source(spark, source_dir, name), SOURCE_SCHEMAS[name]
    missing = sorted(set(declared.names) - set(table.columns))
    if missing:
        raise MissingColumnError(f"{name} lacks the columns {missing}")
    return table.to(declared)
