"""The data dictionary and the stored totals."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starling.plans.dictionary import column_fill, warehouse_data_dictionary
from starling.plans.reference_sql import WAREHOUSE_DATA_DICTIONARY_SQL
from starling.plans.totals import MEASURES, month_totals, read_totals, refresh_totals
from starling.schemas import FACT_FOREIGN_KEYS, WAREHOUSE_TABLES
from tests.compare import assert_same
from tests.rows import raw_arrivals


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_dictionary_matches_reference(spark, request, folder):
    source = request.getfixturevalue(folder)
    found = warehouse_data_dictionary(spark, source).cache()
    keys = F.when(F.col("key_role") == "PK", "PK").alias("key_role")
    assert_same(found.select("table_name", "column_name", "position", "data_type", keys, "non_null", "distinct_values"),
                source, WAREHOUSE_DATA_DICTIONARY_SQL)
    rows = found.collect()
    assert {r["column_name"]: r["ref_table"] for r in rows if r["key_role"] == "FK"} == {
        column: table for column, (table, _) in FACT_FOREIGN_KEYS.items()}
    assert len(rows) == sum(len(declared.fields) for declared, _ in WAREHOUSE_TABLES.values())
    assert all(r["description"] for r in rows)


def test_values_are_counted_as_they_compare(spark):
    rows = [(0.0, "a", None), (-0.0, "A", None), (1.5, "a", None), (None, "", None)]  # made up for the test
    found = column_fill(spark.createDataFrame(rows, "x double, y string, z int")).orderBy("position").collect()
    assert [tuple(row) for row in found] == [(1, 3, 2), (2, 4, 3), (3, 0, 0)]
    assert column_fill(spark.createDataFrame([], "x int")).count() == 0


def test_groups_add_up_and_a_refresh_touches_one_month(spark, tmp_path):
    # made up for the test
    rows = [{"cicid": float(n), "i94mon": float(1 + n % 2), "i94res": [1.0, 2.0, None][n % 3], "i94addr": ["NY", None][n % 2],
             "depdate": [20550.0, None, 20540.0][n % 3]} for n in range(30)]
    for name, some in (("old", rows), ("new", rows[:9])):
        raw_arrivals(spark, some).write.parquet(str(tmp_path / name / "arrivals.parquet"))
    out = str(tmp_path / "out")
    for month in (1, 2):
        refresh_totals(spark, str(tmp_path / "old"), out, 2016, month)
    stored = read_totals(spark, out).collect()
    for by in [(), ("i94res",), ("i94addr", "i94visa"), ("i94res", "i94addr", "i94visa")]:
        part = read_totals(spark, out, by).agg(*[F.sum(name) for name in MEASURES]).first()
        assert tuple(part) == (30, 10, 10, 50)
    refresh_totals(spark, str(tmp_path / "old"), out, 2016, 1)
    assert Counter(read_totals(spark, out).collect()) == Counter(stored)
    refresh_totals(spark, str(tmp_path / "new"), out, 2016, 1)
    whole = {row["i94mon"]: row["arrivals"] for row in read_totals(spark, out, ()).collect()}
    assert whole == {1: 5, 2: 15}
    refresh_totals(spark, str(tmp_path / "new"), out, 2016, 7)  # a month without arrivals
    assert {row["i94mon"] for row in read_totals(spark, out, ()).collect()} == {1, 2}
