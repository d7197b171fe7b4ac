"""Extracts with returning records, and extracts whose columns differ. All rows are made up for the
tests."""

import pytest

from starling.plans.revisions import merge_extract, merge_extracts
from starling.schemas import schema
from starling.sources.sinks import read_parquet

VERSIONS = schema("cicid bigint, depdate int, gender string, extract_year int, extract_month int")


def held(spark, folder):
    return sorted(map(tuple, read_parquet(spark, folder, "merged_records").select(*VERSIONS.names).collect()))


def test_returning_records_are_held_once_in_their_latest_version(spark, tmp_path):
    folder = str(tmp_path)
    rows = [(1, None, "F", 2015, 12), (2, None, "M", 2015, 12), (3, 5, None, 2016, 1), (1, 9, "F", 2016, 1),
            (2, 7, "M", 2016, 2), (1, 9, "F", 2016, 2), (4, None, "F", 2016, 2), (4, 8, "F", 2016, 2),
            (None, 1, "F", 2016, 2), (5, 1, "F", None, 2)]
    deliveries = spark.createDataFrame(rows, VERSIONS)
    report = [tuple(row) for row in merge_extracts(deliveries, folder).collect()]
    assert report == [(2015, 12, 2, 0, 2, 2), (2016, 1, 1, 1, 3, 1), (2016, 2, 1, 2, 4, 0)]
    last = [(1, 9, "F", 2016, 2), (2, 7, "M", 2016, 2), (3, 5, None, 2016, 1), (4, 8, "F", 2016, 2)]
    assert held(spark, folder) == last  # December has no record left
    for year, month in [(2015, 12), (2016, 1), (2016, 2)]:
        again = deliveries.where(f"extract_year = {year} AND extract_month = {month}").drop("extract_year", "extract_month")
        assert merge_extract(again, folder, year, month)[0] == 0
        assert held(spark, folder) == last


def test_loads_leave_departed_records_where_they_are(spark, tmp_path):
    folder, files = str(tmp_path), []
    rows = [(1, 5, "F", 2016, 1), (2, None, "M", 2016, 1), (3, None, "F", 2016, 1), (2, 40, "M", 2016, 2)]
    for month in (1, 2):
        extract = spark.createDataFrame([row for row in rows if row[4] == month], VERSIONS).drop("extract_year", "extract_month")
        merge_extract(extract, folder, 2016, month)
        table = read_parquet(spark, folder, "merged_records")
        files.append({row[0] for row in table.where("cicid = 1").select("_metadata.file_path").collect()})
    assert files[0] == files[1] and held(spark, folder) == [rows[0], rows[3], rows[2]]
    # loaded again, the record without a departure has one
    merge_extract(spark.createDataFrame([(3, 9, "F")], "cicid bigint, depdate int, gender string"), folder, 2016, 1)
    assert held(spark, folder) == [rows[0], rows[3], (3, 9, "F", 2016, 1)]


def test_no_deliveries(spark, tmp_path):
    assert merge_extracts(spark.createDataFrame([], VERSIONS), str(tmp_path)).count() == 0
