import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starling.functions import (
    calendar_parts, epoch_days_to_date, is_missing_loose, signed_coordinate, split_coordinates,
    title_case, to_int, to_long,
)
from starling.sources.conform import MissingColumnError, conform_schema
from starling.schemas import schema


def _values(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_title_case_restarts_after_any_non_letter(spark):
    words = ["GUINEA-BISSAU", "john's", "1ST AVE", "CÔTE D'IVOIRE", None, ""]
    got = [r[0] for r in _values(spark, words).select(title_case(F.col("v"))).collect()]
    assert got == ["Guinea-Bissau", "John'S", "1St Ave", "Côte D'Ivoire", None, ""]


def test_title_case_agrees_with_python_on_letters_and_punctuation(spark):
    words = ["hello WORLD", "o'neil-smith", "ÉCOLE normale", "a1b2c3", "x  y", "ßtraße"]
    got = [r[0] for r in _values(spark, words).select(title_case(F.col("v"))).collect()]
    assert got[:5] == [w.title() for w in words[:5]]


def test_signed_coordinate(spark):
    values = ["57.05N", "10.33W", "-3.5N", "3.5s", "57N", None, "18.71S"]
    got = [r[0] for r in _values(spark, values).select(signed_coordinate(F.col("v"))).collect()]
    assert got == [57.05, -10.33, 3.5, 3.5, None, None, -18.71]


def test_split_coordinates(spark):
    values = ["-74.5, 40.25", "0,0", "junk", None, "1.5,x"]
    lon, lat = split_coordinates(F.col("v"))
    got = [tuple(r) for r in _values(spark, values).select(lon, lat).collect()]
    assert got == [(-74.5, 40.25), (0.0, 0.0), (None, None), (None, None), (1.5, None)]


def test_day_numbers_and_weekday(spark):
    df = _values(spark, [20545], "int").select(epoch_days_to_date(F.col("v")).alias("d"))
    row = df.select("d", *[c.alias(n) for n, c in calendar_parts(F.col("d")).items()]).first()
    assert row["d"] == datetime.date(2016, 4, 1)
    assert (row["year"], row["month"], row["day"], row["weekday"]) == (2016, 4, 1, 6)


def test_numeric_text_converts_through_decimal(spark):
    df = _values(spark, ["56582674633.0", "20545.0", "-3.9", "abc", "3e10"])
    rows = df.select(to_long(F.col("v"), StringType()).alias("l"), to_int(F.col("v"), StringType()).alias("i")).collect()
    assert [r["l"] for r in rows] == [56582674633, 20545, -3, None, 30000000000]
    assert [r["i"] for r in rows] == [None, 20545, -3, None, None]


def test_double_to_int_truncates_and_nan_is_null(spark):
    df = _values(spark, [20545.7, float("nan"), -2.9, None, 1e12], "double")
    assert [r[0] for r in df.select(to_int(F.col("v"))).collect()] == [20545, None, -2, None, None]


def test_loose_missing(spark):
    values = ["None", "Nonesuch", "xNULL", "", None, "none", " "]
    got = [r[0] for r in _values(spark, values).select(is_missing_loose(F.col("v"), StringType())).collect()]
    assert got == [True, True, True, True, True, False, False]


def test_conform_fails_on_absent_column(spark):
    df = _values(spark, ["1"])
    with pytest.raises(MissingColumnError):
        conform_schema(df, schema("v int, w string"))
