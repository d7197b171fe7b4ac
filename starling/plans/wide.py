"""One flat table of all arrivals, for tools that don't join tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starling.operators.joins import lookup_join
from starling.operators.keys import materialize
from starling.plans.model import WarehouseBuild
from starling.session import run_concurrently, scratch_folder
from starling.sources.sinks import read_parquet, write_parquet

#: Dimension, its key, the fact's key, and dimension column -> column of the flat table.
ATTRIBUTES = [
    ("date", "date_id", "date_id_arrdate", {"date": "arrival_date"}),
    ("date", "date_id", "date_id_depdate", {"date": "departure_date"}),
    ("country_temperature", "country_code", "country_code_i94cit", {"country_name": "citizenship_country"}),
    ("country_temperature", "country_code", "country_code_i94res",
     {"country_name": "residence_country", "average_temperature": "residence_temperature"}),
    ("airport", "iata_code", "port_code",
     {"name": "airport_name", "type": "airport_type", "iso_region": "airport_region"}),
    ("states", "state_code", "state_code",
     {"state": "state", "total_population": "state_population", "foreign_born": "state_foreign_born"}),
    ("visa", "visa_id", "visa_id", {name: name for name in ("i94visa", "visatype", "visapost")}),
    ("status", "status_flag_id", "status_flag_id",
     {name: name for name in ("arrival_flag", "departure_flag", "match_flag")}),
    ("migrant", "migrant_id", "migrant_id", {name: name for name in ("birth_year", "gender")}),
]

WIDE_COLUMNS = [
    "cicid", "arrival_date", "departure_date", "citizenship_country", "residence_country", "residence_temperature",
    "port_code", "airport_name", "airport_type", "airport_region", "i94mode", "state_code", "state",
    "state_population", "state_foreign_born", "i94visa", "visatype", "visapost", "arrival_flag", "departure_flag",
    "match_flag", "birth_year", "gender", "airline", "admnum", "fltno",
]


def states_once(demographics: DataFrame) -> DataFrame:
    """State demographics with each code once: the first of its names, and summed figures."""
    return demographics.where("state_code IS NOT NULL").groupBy("state_code").agg(
        F.min("state").alias("state"), F.sum("total_population").alias("total_population"),
        F.sum("foreign_born").alias("foreign_born"))


def widen_fact(build: WarehouseBuild) -> DataFrame:
    """Every fact row with the attributes of its dimensions. Each dimension is computed and counted
    first, and sent to all tasks only if it is small, so that the fact needs no shuffle."""
    tables = build.tables()
    sources = {name: tables[name] for name in ("date", "country_temperature", "airport", "visa", "status", "migrant")}
    sources["states"] = states_once(tables["demographics"])
    sized = run_concurrently({name: (lambda table=table: materialize(table)) for name, table in sources.items()})
    rows = tables["fact_immigration"].withColumnsRenamed(
        {"iata_code_i94port": "port_code", "state_code_i94addr": "state_code"})
    for name, key, fact_key, take in ATTRIBUTES:
        rows = lookup_join(rows, sized[name].df, [(fact_key, key)], take, rows=sized[name].rows)
    return rows.select(*WIDE_COLUMNS)


def arrivals_wide(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                  warehouse_dir: str | None = None) -> DataFrame:
    """Write the flat table ``arrivals_wide`` and return it as stored."""
    folder = output_dir or scratch_folder(spark, "wide")
    write_parquet(widen_fact(WarehouseBuild(spark, source_dir, warehouse_dir)), folder, "arrivals_wide")
    return read_parquet(spark, folder, "arrivals_wide")
