"""Visitors present and country names by hand-worked rows, all made up for the tests."""

import datetime
import random
from collections import defaultdict

from starling.plans.analyses import visitors_present_by_state
from starling.plans.country_names import country_name_overrides, match_country_names
from starling.sources.sinks import read_parquet
from tests.rows import raw_arrivals


def test_visitors_are_counted_day_by_day(spark, tmp_path):
    pick = random.Random(1)
    rows = [{"cicid": float(n), "i94addr": pick.choice(["NY", "CA", None]), "arrdate": float(pick.randint(100, 120)),
             "depdate": pick.choice([None, float(pick.randint(95, 140))])} for n in range(80)]
    rows += [{"cicid": 900.0, "arrdate": None, "i94addr": "TX"}, {"cicid": 901.0, "arrdate": 200.0, "depdate": 150.0}]
    raw_arrivals(spark, rows).write.parquet(str(tmp_path / "arrivals.parquet"))
    stays = [(r["i94addr"], r["arrdate"], r["depdate"]) for r in rows
             if r["arrdate"] is not None and (r["depdate"] is None or r["depdate"] >= r["arrdate"])]
    days = range(int(min(s[1] for s in stays)), int(max(s[1] for s in stays)) + 1)
    expected = {(state, datetime.date(1960, 1, 1) + datetime.timedelta(day)): (
        sum(s[0] == state and s[1] == day for s in stays), sum(s[0] == state and s[2] == day for s in stays),
        sum(s[0] == state and s[1] <= day and (s[2] is None or s[2] >= day) for s in stays))
        for state in {s[0] for s in stays} for day in days}
    found = visitors_present_by_state(spark, str(tmp_path)).collect()
    assert len(found) == len(expected) and {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected


def test_no_stays_give_no_days(spark, tmp_path):
    raw_arrivals(spark, [{"arrdate": None}]).write.parquet(str(tmp_path / "arrivals.parquet"))
    assert visitors_present_by_state(spark, str(tmp_path)).count() == 0


def test_longest_name_at_the_start_wins(spark):
    names = ["Nor", "Nor Tal", "Norba", "Tal", "Vin, Kor", "Vin"]
    labels = {"Nor Tal Island": "Nor Tal", "Nor": None, "Norbas": None, "Norb": None, "Invalid: Tal": "Tal", "Nor, Old": "Nor",
              "Invalid: Nor Tal, Old": "Nor Tal", "The Tal": None, "Vin, Kor": None, "Vin, Kor (Old)": "Vin, Kor", "Vin,Kor": "Vin",
              "nor x": None, "": None, "Tal-Nor": None}
    table = spark.createDataFrame(list(enumerate(labels)), "country_code int, country_name string")
    found = match_country_names(table, spark.createDataFrame([(name,) for name in names], "Country string"))
    assert {r["country_name"]: r["temperature_country"] for r in found.collect()} == {k: v for k, v in labels.items() if v}


def test_overrides_move_arrivals_out_of_the_unknown_climate(spark, sf0001, tmp_path):
    from starling.plans.analyses import arrivals_by_climate

    overrides = country_name_overrides(spark, sf0001, output_dir=str(tmp_path)).collect()
    before = {r["climate"]: r["arrivals"] for r in arrivals_by_climate(spark, sf0001).collect()}
    after = {r["climate"]: r["arrivals"] for r in read_parquet(spark, str(tmp_path), "arrivals_by_climate").collect()}
    moved = defaultdict(int)
    for row in overrides:
        moved[row["climate"]] += row["arrivals"]
    assert moved["cooler"] + moved["warmer"] > 0 and sum(before.values()) == sum(after.values())
    assert after["cooler"] == before["cooler"] + moved["cooler"] and after["warmer"] == before["warmer"] + moved["warmer"]
