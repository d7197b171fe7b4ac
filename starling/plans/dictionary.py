"""Data dictionary of the warehouse: what each column holds, and how full it is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType

from starling.plans.model import WarehouseBuild
from starling.schemas import FACT_FOREIGN_KEYS, WAREHOUSE_TABLES

#: What the columns hold and where they come from.
COLUMN_NOTES = {
    "migrant": {
        "migrant_id": "number of the combination, given when it is first loaded",
        "birth_year": "traveller's year of birth, from arrivals",
        "gender": "traveller's gender code, from arrivals",
    },
    "status": {
        "status_flag_id": "number of the combination, given when it is first loaded",
        "arrival_flag": "how the traveller was admitted, from arrivals",
        "departure_flag": "how the stay ended, from arrivals",
        "match_flag": "M if arrival and departure records pair up, from arrivals",
    },
    "visa": {
        "visa_id": "number of the combination, given when it is first loaded",
        "i94visa": "visa class: 1 business, 2 pleasure, 3 student, from arrivals",
        "visatype": "class of admission, such as B2, from arrivals",
        "visapost": "post that issued the visa, from arrivals",
    },
    "demographics": {
        "state_code": "two-letter code of the state, from demographics",
        "state": "name of the state, from demographics",
        "median_age": "mean of its cities' median ages, from demographics",
        "total_population": "inhabitants of its cities, summed over race rows, from demographics",
        "male_population": "male inhabitants, summed alike, from demographics",
        "female_population": "female inhabitants, summed alike, from demographics",
        "foreign_born": "inhabitants born abroad, summed alike, from demographics",
        "average_household_size": "mean of its cities' household sizes, from demographics",
    },
    "airport": {
        "iata_code": "three-letter code, to which ports of entry are matched, from airports",
        "ident": "the airfield's own identifier, from airports",
        "type": "kind and size of the airfield, from airports",
        "name": "name in title case, from airports",
        "elevation_ft": "height above sea level in feet, from airports",
        "continent": "continent code; NA is North America, from airports",
        "iso_country": "country code, from airports",
        "iso_region": "country and region code, from airports",
        "municipality": "town that it serves, from airports",
        "gps_code": "code used in navigation, from airports",
        "local_code": "code used within the country, from airports",
    },
    "country_temperature": {
        "country_code": "country code as used in arrivals, from the code labels",
        "country_name": "name in title case, from the code labels",
        "average_temperature": "mean temperature since 2010 in degrees Celsius, from temperature",
        "average_temperature_uncertainty": "mean uncertainty of these readings, from temperature",
    },
    "date": {
        "date_id": "days since 1960-01-01, from the days in arrivals",
        "date": "calendar date, derived from date_id",
        "year": "calendar year, derived from date_id",
        "month": "month from 1 to 12, derived from date_id",
        "day": "day of the month, derived from date_id",
        "weekday": "day of the week, 1 for Sunday, derived from date_id",
    },
    "fact_immigration": {
        "cicid": "number of the admission record, from arrivals",
        "date_id_arrdate": "day of arrival, from arrivals",
        "date_id_depdate": "day of departure, from arrivals",
        "country_code_i94cit": "country of citizenship, from arrivals",
        "country_code_i94res": "country of residence, from arrivals",
        "iata_code_i94port": "port of entry, from arrivals",
        "i94mode": "way of travel: 1 air, 2 sea, 3 land, 9 not reported, from arrivals",
        "state_code_i94addr": "state of stay in upper case, from arrivals",
        "visa_id": "visa class, admission class and post, found in visa",
        "status_flag_id": "arrival, departure and match flags, found in status",
        "migrant_id": "birth year and gender, found in migrant",
        "airline": "carrier code, from arrivals",
        "admnum": "admission number, from arrivals",
        "fltno": "flight number, from arrivals",
    },
}


def column_fill(table: DataFrame) -> DataFrame:
    """``position`` (from 1), ``non_null`` and ``distinct_values`` of every column of ``table``,
    in one scan. Values of all columns are stacked and counted, so repeated values meet before
    the shuffle, and a column with very many values spreads over all tasks."""
    def text(field) -> F.Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, DoubleType):
            value = F.when(value == 0, 0.0).otherwise(value)  # zero has two signs, which are equal
        return value.cast("string")

    values = F.array(*[F.struct(F.lit(n).alias("position"), text(field).alias("value"))
                       for n, field in enumerate(table.schema.fields, 1)])
    # NULLs stay, so that a column without values has a row as well
    counted = table.select(F.inline(values)).groupBy("position", "value").agg(F.count("*").alias("n"))
    return counted.groupBy("position").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("non_null"),
        F.count("value").alias("distinct_values"))


def table_dictionary(table: DataFrame, name: str) -> DataFrame:
    """Dictionary rows of one warehouse table."""
    declared, key = WAREHOUSE_TABLES[name]
    rows = []
    for position, field in enumerate(declared.fields, 1):
        reference = FACT_FOREIGN_KEYS.get(field.name, (None,))[0] if name == "fact_immigration" else None
        role = "PK" if field.name == key else "FK" if reference else None
        rows.append((name, field.name, position, field.dataType.simpleString(), role, reference, COLUMN_NOTES[name][field.name]))
    known = table.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, key_role string, "
              "ref_table string, description string")
    filled = known.join(column_fill(table.select(*declared.names)), "position", "left")
    return filled.select("table_name", "column_name", "position", "data_type", "key_role", "ref_table",
                         F.coalesce("non_null", F.lit(0)).alias("non_null"),
                         F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "description")


def warehouse_data_dictionary(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Every column of the eight warehouse tables with its type, key role, number of values and of
    distinct values, and a description."""
    tables = WarehouseBuild(spark, source_dir, warehouse_dir).tables()
    return reduce(DataFrame.unionByName, [table_dictionary(tables[name], name) for name in WAREHOUSE_TABLES])
