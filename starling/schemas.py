"""Declared schemas and keys of the raw sources and the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

_T = {"bigint": LongType(), "int": IntegerType(), "string": StringType(),
      "double": DoubleType(), "date": DateType(), "boolean": BooleanType()}


def schema(spec: str) -> StructType:
    """``"a bigint, b string"`` -> nullable StructType."""
    fields = []
    for part in spec.split(","):
        name, kind = part.strip().rsplit(" ", 1)
        fields.append(StructField(name, _T[kind], True))
    return StructType(fields)


#: Typed arrival record, in source order. Ids are 64-bit; codes, days and years are 32-bit.
ARRIVAL_SCHEMA = schema(
    "cicid bigint, i94yr int, i94mon int, i94cit int, i94res int, i94port string, arrdate int, "
    "i94mode int, i94addr string, depdate int, i94bir int, i94visa int, count int, dtadfile string, "
    "visapost string, occup string, entdepa string, entdepd string, entdepu string, matflag string, "
    "biryear int, dtaddto string, gender string, insnum string, airline string, admnum bigint, "
    "fltno string, visatype string")

#: Arrival columns that are almost always empty and never reach the warehouse.
ARRIVAL_SPARSE_COLUMNS = ("occup", "entdepu", "insnum")

#: Columns kept by the arrivals cleaner, in source order.
CLEAN_ARRIVAL_COLUMNS = tuple(f.name for f in ARRIVAL_SCHEMA.fields
                              if f.name not in ARRIVAL_SPARSE_COLUMNS)

#: Raw arrivals as the binary extract delivers them: numbers as doubles, text as strings.
RAW_ARRIVAL_SCHEMA = StructType([
    StructField(f.name, StringType() if isinstance(f.dataType, StringType) else DoubleType(), True)
    for f in ARRIVAL_SCHEMA.fields])

TEMPERATURE_SCHEMA = schema(
    "dt date, AverageTemperature double, AverageTemperatureUncertainty double, City string, "
    "Country string, Latitude double, Longitude double")

DEMOGRAPHICS_SCHEMA = schema(
    "city string, state string, median_age double, male_population bigint, female_population bigint, "
    "total_population bigint, number_of_veterans bigint, foreign_born bigint, "
    "average_household_size double, state_code string, race string, count bigint")

#: City demographics as the source delivers them, gaps turning counts into decimals.
RAW_DEMOGRAPHICS_SCHEMA = schema(
    "city string, state string, median_age double, male_population double, female_population double, "
    "total_population bigint, number_of_veterans double, foreign_born double, "
    "average_household_size double, state_code string, race string, count bigint")

AIRPORT_SCHEMA = schema(
    "ident string, type string, name string, elevation_ft double, continent string, "
    "iso_country string, iso_region string, municipality string, gps_code string, "
    "iata_code string, local_code string, longitude double, latitude double")

_READINGS = "dt string, AverageTemperature double, AverageTemperatureUncertainty double, "

#: Raw source table -> the columns that jobs read from it.
SOURCE_SCHEMAS = {
    "arrivals": RAW_ARRIVAL_SCHEMA,
    "temperature": schema(_READINGS + "City string, Country string, Latitude string, Longitude string"),
    "temperature_by_region": schema(_READINGS + "Region string, Country string"),
    "demographics": RAW_DEMOGRAPHICS_SCHEMA,
    "airports": schema(
        "ident string, type string, name string, elevation_ft double, continent string, iso_country string, "
        "iso_region string, municipality string, gps_code string, iata_code string, local_code string, "
        "coordinates string"),
    "code_label_lines": schema("line_no bigint, line string"),
}

CATALOG_SCHEMA = schema("format string, code string, label string")

# ---- warehouse -------------------------------------------------------------------------

MIGRANT_SCHEMA = schema("migrant_id bigint, birth_year int, gender string")
STATUS_SCHEMA = schema(
    "status_flag_id bigint, arrival_flag string, departure_flag string, match_flag string")
VISA_SCHEMA = schema("visa_id bigint, i94visa int, visatype string, visapost string")
STATE_DEMOGRAPHICS_SCHEMA = schema(
    "state_code string, state string, median_age double, total_population bigint, "
    "male_population bigint, female_population bigint, foreign_born bigint, "
    "average_household_size double")
AIRPORT_DIM_SCHEMA = schema(
    "iata_code string, ident string, type string, name string, elevation_ft double, "
    "continent string, iso_country string, iso_region string, municipality string, "
    "gps_code string, local_code string")
COUNTRY_TEMPERATURE_SCHEMA = schema(
    "country_code int, country_name string, average_temperature double, "
    "average_temperature_uncertainty double")
DATE_SCHEMA = schema("date_id int, date date, year int, month int, day int, weekday int")
FACT_SCHEMA = schema(
    "cicid bigint, date_id_arrdate int, date_id_depdate int, country_code_i94cit int, "
    "country_code_i94res int, iata_code_i94port string, i94mode int, state_code_i94addr string, "
    "visa_id bigint, status_flag_id bigint, migrant_id bigint, airline string, admnum bigint, "
    "fltno string")

LOAD_AUDIT_SCHEMA = schema(
    "i94yr int, i94mon int, rows_loaded bigint, rows_replaced bigint, new_migrants bigint, "
    "new_statuses bigint, new_visas bigint, new_dates bigint")

MERGE_REPORT_SCHEMA = schema(
    "year int, month int, new_records bigint, revised_records bigint, records bigint, no_departure bigint")

#: Warehouse table name -> (schema, primary key column).
WAREHOUSE_TABLES = {
    "migrant": (MIGRANT_SCHEMA, "migrant_id"),
    "status": (STATUS_SCHEMA, "status_flag_id"),
    "visa": (VISA_SCHEMA, "visa_id"),
    "demographics": (STATE_DEMOGRAPHICS_SCHEMA, "state_code"),
    "airport": (AIRPORT_DIM_SCHEMA, "iata_code"),
    "country_temperature": (COUNTRY_TEMPERATURE_SCHEMA, "country_code"),
    "date": (DATE_SCHEMA, "date_id"),
    "fact_immigration": (FACT_SCHEMA, "cicid"),
}

#: Fact foreign key -> (dimension table, dimension key).
FACT_FOREIGN_KEYS = {
    "date_id_arrdate": ("date", "date_id"),
    "date_id_depdate": ("date", "date_id"),
    "country_code_i94cit": ("country_temperature", "country_code"),
    "country_code_i94res": ("country_temperature", "country_code"),
    "iata_code_i94port": ("airport", "iata_code"),
    "state_code_i94addr": ("demographics", "state_code"),
    "visa_id": ("visa", "visa_id"),
    "status_flag_id": ("status", "status_flag_id"),
    "migrant_id": ("migrant", "migrant_id"),
}

#: Surrogate-key dimensions: name -> (id column, [(arrival column, dimension column)]).
SURROGATE_DIMENSIONS = {
    "visa": ("visa_id", [("i94visa", "i94visa"), ("visatype", "visatype"),
                         ("visapost", "visapost")]),
    "status": ("status_flag_id", [("entdepa", "arrival_flag"), ("entdepd", "departure_flag"),
                                  ("matflag", "match_flag")]),
    "migrant": ("migrant_id", [("biryear", "birth_year"), ("gender", "gender")]),
}
