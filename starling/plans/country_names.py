"""Country codes whose labels carry more text than the country's name.

Labels such as ``Name, Region Of`` or ``Invalid: Name`` match no country of the temperature
readings, so their arrivals count as of unknown climate. Here such a label is cut back to the
longest country name at its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starling.operators.joins import lookup_join
from starling.plans.analyses import COOLER_BELOW_C, arrivals_by_climate_df, climate_of
from starling.plans.cleaning import clean_readings
from starling.plans.model import WarehouseBuild
from starling.session import scratch_folder
from starling.sources.sinks import read_parquet, write_parquet

#: Text before the names of countries that are no longer valid.
RETIRED = "^Invalid: "


def match_country_names(labels: DataFrame, names: DataFrame) -> DataFrame:
    """``labels(country_code, country_name)`` with ``temperature_country``, the longest of
    ``names(Country)`` that the label begins with, up to its end, a space or a comma. Labels
    that are such a name themselves, or begin with none, are left out.

    Each label is looked up by all its beginnings, so names are matched by an equi-join."""
    name = F.regexp_replace("country_name", RETIRED, "")
    ends = F.filter(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))),
                    lambda n: F.substr(name, n + 1, F.lit(1)).isin("", " ", ","))
    beginnings = F.explode(F.transform(ends, lambda n: F.substr(name, F.lit(1), n)))
    unmatched = labels.join(names, F.col("country_name") == F.col("Country"), "left_anti")
    found = unmatched.select("country_code", "country_name", beginnings.alias("Country")).join(names, "Country")
    return found.groupBy("country_code", "country_name").agg(F.max_by("Country", F.length("Country")).alias("temperature_country"))


def country_name_overrides(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                           output_dir: str | None = None) -> DataFrame:
    """Codes whose label hides a country of the regional temperature readings, with that
    country's mean temperature and climate and the code's arrivals.

    Stores them as the table ``country_name_overrides``, and next to it the climate split of
    all arrivals with these countries known, as ``arrivals_by_climate``."""
    folder = output_dir or scratch_folder(spark, "country-names")
    build = WarehouseBuild(spark, source_dir, warehouse_dir)
    means = clean_readings(build.raw("temperature_by_region"), ["Region"]).groupBy("Country").agg(
        F.round(F.avg("AverageTemperature"), 2).alias("average_temperature"))
    matched = match_country_names(build.countries, means.select("Country"))
    known = lookup_join(matched, means, [("temperature_country", "Country")], ["average_temperature"])
    arrivals = build.fact_natural.groupBy("country_code_i94res").agg(F.count("*").alias("arrivals"))
    counted = lookup_join(known, arrivals, [("country_code", "country_code_i94res")], ["arrivals"])
    write_parquet(counted.select(
        "country_code", "country_name", "temperature_country", "average_temperature",
        climate_of(F.col("average_temperature"), COOLER_BELOW_C).alias("climate"),
        F.coalesce("arrivals", F.lit(0)).alias("arrivals")), folder, "country_name_overrides")
    overrides = read_parquet(spark, folder, "country_name_overrides")

    temperatures = lookup_join(build.country_temperature, overrides, [("country_code", "country_code")],
                               {"average_temperature": "_found"})
    temperatures = temperatures.withColumn("average_temperature", F.coalesce("average_temperature", "_found"))
    write_parquet(arrivals_by_climate_df(build, temperatures=temperatures), folder, "arrivals_by_climate")
    return overrides
