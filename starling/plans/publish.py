"""Publish the eight warehouse tables together, so that readers never meet half a load.

Every build writes to a new folder. Only when all its tables are complete does one row in the
table ``versions`` name that folder as the next version. A build that stops on the way leaves no
such row, and readers stay with the latest version named. Folders of earlier versions stay, so
running queries can finish. One build publishes at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from starling.plans.model import WarehouseBuild, read_warehouse_table
from starling.plans.warehouse import WAREHOUSE_ORDER, write_warehouse
from starling.sources.sinks import read_parquet, table_path, write_parquet


class NotPublishedError(LookupError):
    """A folder has no published version yet."""


def latest_version(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """Number and table folder of the latest published version."""
    try:
        versions = read_parquet(spark, folder, "versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = versions.orderBy(F.desc("version")).first()
    return row and (row["version"], table_path(folder, row["build"]))


def publish_warehouse(build: WarehouseBuild, folder: str) -> int:
    """Write all tables of ``build`` and publish them as the next version, which is returned."""
    name = f"build-{uuid.uuid4().hex[:12]}"
    write_warehouse(build, table_path(folder, name))
    latest = latest_version(build.spark, folder)
    version = latest[0] + 1 if latest else 1
    # a single file, which appears whole or not at all
    row = build.spark.createDataFrame([(version, name)], "version int, build string").coalesce(1)
    write_parquet(row, folder, "versions", mode="append")
    return version


def read_published(spark: SparkSession, folder: str) -> tuple[int, dict[str, DataFrame]]:
    """The latest published version and its eight tables."""
    latest = latest_version(spark, folder)
    if latest is None:
        raise NotPublishedError(f"no version is published in {folder}")
    version, tables = latest
    return version, {name: read_warehouse_table(spark, tables, name) for name in WAREHOUSE_ORDER}
