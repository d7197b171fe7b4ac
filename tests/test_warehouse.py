import datetime

from starling.plans.cleaning import (
    clean_airports_df, clean_arrivals_df, clean_demographics_df, clean_temperature_df,
)
from starling.plans.model import (
     airport_dimension, country_temperature_dimension, fact_from_clean,
    state_demographics, state_demographics_city_once, surrogate_dimension,
)
from starling.sources.conform import conform_arrivals_df
from starling.sources.sinks import read_parquet
from starling.sources.text_extract import read_arrival_sample_df
from tests.rows import raw_arrivals


def test_arrivals_cleaner_upper_cases_after_dedupe(spark):
    raw = raw_arrivals(spark, [{"cicid": 1.0, "i94addr": "ny"}, {"cicid": 1.0, "i94addr": "ny"},
                               {"cicid": 2.0, "i94addr": "NY"}, {"cicid": 2.0, "i94addr": "ny"}])
    clean = clean_arrivals_df(conform_arrivals_df(raw))
    assert sorted((r["cicid"], r["i94addr"]) for r in clean.collect()) == [(1, "NY"), (2, "NY"), (2, "NY")]
    assert "occup" not in clean.columns and len(clean.columns) == 25


def test_temperature_cleaner(spark):
    rows = [("1743-11-01", 1.0, 0.1, "A", "x", "1.00N", "2.00E"),
            ("2009-12-31", 1.0, 0.1, "A", "x", "1.00N", "2.00E"),
            ("2010-01-01", 1.0, None, "A", "GUINEA-BISSAU", "1.00S", "2.00W"),
            ("2010-02-01", None, None, "A", "x", "1.00N", "2.00E"),
            ("2010-13-01", 1.0, 0.1, "A", "x", "1.00N", "2.00E")]
    raw = spark.createDataFrame(rows, "dt string, AverageTemperature double, "
                                "AverageTemperatureUncertainty double, City string, Country string, "
                                "Latitude string, Longitude string")
    out = clean_temperature_df(raw).collect()
    assert len(out) == 1
    assert out[0]["dt"] == datetime.date(2010, 1, 1) and out[0]["Country"] == "Guinea-Bissau"
    assert (out[0]["Latitude"], out[0]["Longitude"]) == (-1.0, -2.0)


def test_airport_cleaner_nulls_sentinels_and_keeps_na_continent(spark):
    rows = [("A1", "t", "BIG FIELD", 1.0, "NA", "C", "C-1", "m", "g", "0", "l", "0, 0"),
            ("A2", "t", "x", None, "EU", "C", "C-1", "m", "g", "P1", None, "-74.5, 40.25")]
    raw = spark.createDataFrame(rows, "ident string, type string, name string, elevation_ft double, "
                                "continent string, iso_country string, iso_region string, "
                                "municipality string, gps_code string, iata_code string, "
                                "local_code string, coordinates string")
    out = {r["ident"]: r for r in clean_airports_df(raw).collect()}
    assert out["A1"]["name"] == "Big Field" and out["A1"]["continent"] == "NA"
    assert out["A1"]["iata_code"] is None and out["A1"]["longitude"] is None
    assert (out["A2"]["longitude"], out["A2"]["latitude"]) == (-74.5, 40.25)


def _demo(spark, rows):
    return spark.createDataFrame(rows, "city string, state string, median_age double, "
                                 "male_population double, female_population double, total_population bigint, "
                                 "number_of_veterans double, foreign_born double, average_household_size double, "
                                 "state_code string, race string, count bigint")


def test_state_rollup_counts_race_rows_unless_cities_once(spark):
    rows = [("c", "S", 30.0, 50.0, 50.0, 100, 1.0, 5.0, 2.0, "s1", f"g{i}", 10) for i in range(3)]
    clean = clean_demographics_df(_demo(spark, rows))
    assert clean.first()["state_code"] == "S1"
    assert state_demographics(clean).first()["total_population"] == 300
    assert state_demographics_city_once(clean).first()["total_population"] == 100


def test_state_rollup_skips_nan_gaps(spark):
    rows = [("a", "S", 30.0, 10.0, 1.0, 11, 1.0, 1.0, 2.0, "S1", "g", 1),
            ("b", "S", 30.0, float("nan"), 1.0, 11, 1.0, 1.0, 2.0, "S1", "g", 1)]
    assert state_demographics(clean_demographics_df(_demo(spark, rows))).first()["male_population"] == 10


def test_airport_dimension_keeps_smallest_ident(spark):
    cols = ["ident", "type", "name", "elevation_ft", "continent", "iso_country", "iso_region",
            "municipality", "gps_code", "iata_code", "local_code", "longitude", "latitude"]
    rows = [("B", "t", "n", None, "EU", "c", "r", "m", "g", "P1", None, None, None),
            ("A", "t", "n", None, "EU", "c", "r", "m", "g", "P1", None, None, None),
            ("C", "t", "n", None, "EU", "c", "r", "m", "g", None, None, None, None),
            ("D", "t", "n", None, "EU", "c", "r", "m", "g", None, None, None, None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'double' if c in ('elevation_ft', 'longitude', 'latitude') else 'string'}" for c in cols))
    got = airport_dimension(df).collect()
    assert [(r["iata_code"], r["ident"]) for r in got] == [("P1", "A")]


def test_country_dimension_keeps_codes_without_readings(spark):
    countries = spark.createDataFrame([(1, "Aland"), (2, "Bland"), (3, "Bland")], "country_code int, country_name string")
    temps = spark.createDataFrame([("Bland", 10.0, 1.0), ("Cland", 5.0, 1.0)],
                                  "Country string, AverageTemperature double, AverageTemperatureUncertainty double")
    got = {r["country_code"]: r["average_temperature"] for r in country_temperature_dimension(temps, countries).collect()}
    assert got == {1: None, 2: 10.0, 3: 10.0}


def test_fact_keeps_null_keys_unless_strict(spark):
    raw = raw_arrivals(spark, [{"cicid": 1.0, "visapost": None}, {"cicid": 2.0}])
    clean = clean_arrivals_df(conform_arrivals_df(raw))
    dims = {n: surrogate_dimension(clean, n) for n in ("visa", "status", "migrant")}
    assert fact_from_clean(clean, dims).count() == 2
    assert [r["cicid"] for r in fact_from_clean(clean, dims, null_safe=False).collect()] == [2]


def test_text_extract_reads_tokens_and_drops_index(spark, sf001):
    sample = spark.read.parquet(f"{sf001}/arrival_sample.parquet")
    typed = read_arrival_sample_df(sample)
    assert "unnamed_0" not in typed.columns and typed.count() == sample.count()
    assert dict(typed.dtypes)["cicid"] == "bigint"


def test_quality_gate_raises_on_a_broken_key(spark):
    from starling.plans.quality import primary_keys

    tables = {"migrant": spark.createDataFrame([(1,), (1,), (None,)], "migrant_id bigint")}
    row = primary_keys(tables).first()
    assert (row["null_keys"], row["surplus_keys"], row["passed"]) == (1, 1, False)
