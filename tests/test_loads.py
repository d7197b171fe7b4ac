"""Monthly loads with their audit, and publishing. All rows are made up for the tests."""

import pytest
from starling.plans.cleaning import clean_arrivals_loose
from starling.schemas import SOURCE_SCHEMAS, schema
from starling.sources.sinks import read_csv, read_parquet, write_csv
from starling.sources.tables import MissingColumnError, read_declared
from tests.rows import raw_arrivals


def sources(spark, folder, arrivals):
    """A source folder with the given arrivals and no other rows."""
    raw_arrivals(spark, arrivals).write.parquet(f"{folder}/arrivals.parquet")
    for name, declared in SOURCE_SCHEMAS.items():
        if name != "arrivals":
            spark.createDataFrame([], declared).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_a_missing_source_column_fails_the_job(spark, tmp_path):
    spark.createDataFrame([("x", "y")], "ident string, type string").write.parquet(str(tmp_path / "airports.parquet"))
    with pytest.raises(MissingColumnError, match="coordinates"):
        read_declared(spark, str(tmp_path), "airports")


def test_csv_keeps_outer_spaces_and_empty_text(spark, tmp_path):
    declared = schema("a string, b int, c string")
    rows = [(" a ", 1, ""), ("", None, None), (" ", 2, 'say "x", \n y'), (None, 3, ","), ("\t", 4, "\\")]
    write_csv(spark.createDataFrame(rows, declared), str(tmp_path), "t")
    assert sorted(map(tuple, read_csv(spark, str(tmp_path), "t", declared).collect()), key=str) == sorted(rows, key=str)


def test_loose_cleaner_stores_its_reports(spark, tmp_path):
    rows = [{"cicid": 1.0, "occup": "None"}, {"cicid": 1.0, "occup": "None"}, {"cicid": 2.0, "occup": ""}]
    source = sources(spark, tmp_path / "a", rows)
    kept = clean_arrivals_loose(spark, source, str(tmp_path / "out"))
    assert kept.count() == 2
    columns = {r["col_name"]: (r["perc"], r["dropped"]) for r in read_parquet(spark, str(tmp_path / "out"), "column_report").collect()}
    assert columns["occup"] == (100.0, True) and columns["cicid"] == (0.0, False) and len(columns) == 28
    removed = read_parquet(spark, str(tmp_path / "out"), "row_report").first()
    assert (removed["rows_in"], removed["duplicate_rows"], removed["empty_rows"], removed["rows_out"]) == (3, 1, 0, 2)
    assert "occup" in removed["dropped_columns"]
