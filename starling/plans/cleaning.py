"""Source cleaners and the cleaning reports.

Every column a cleaner outputs is protected from the sparse-column rule, so no profiling job
is needed before the data flows. The whole-row deduplication is each cleaner's one shuffle;
that of arrivals first finds the rows that may have copies and shuffles only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starling.functions.dates import parse_date
from starling.functions.geo import signed_coordinate, split_coordinates
from starling.functions.missing import nan_to_null
from starling.functions.numbers import to_long
from starling.functions.text import title_case
from starling.operators.clean import clean_report, clean_table, removed_rows
from starling.operators.profile import missing_profile
from starling.schemas import ARRIVAL_SPARSE_COLUMNS, CLEAN_ARRIVAL_COLUMNS
from starling.session import run_concurrently, scratch_folder
from starling.sources.conform import conform_arrivals_df
from starling.sources.sinks import read_parquet, write_parquet
from starling.sources.tables import read_declared, read_source

RAW_TABLES = ("arrivals", "arrival_sample", "temperature", "demographics", "airports",
              "code_label_lines")

# ---- arrivals ------------------------------------------------------------------------


def clean_arrivals_df(conformed: DataFrame) -> DataFrame:
    """Typed arrivals -> cleaned arrivals.

    The three near-empty columns are dropped, every other column is kept; rows equal in
    all kept columns are kept once, all-NULL rows dropped, then ``i94addr`` upper-cased
    in place (after deduplication, so rows differing only in its case both stay).
    """
    cleaned, _ = clean_table(conformed, keep=CLEAN_ARRIVAL_COLUMNS, drop=ARRIVAL_SPARSE_COLUMNS, key="cicid")
    return cleaned.withColumn("i94addr", F.upper("i94addr")).select(*CLEAN_ARRIVAL_COLUMNS)


def conform_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw arrival records with the declared types (ids 64-bit, codes and days 32-bit,
    NaN as NULL); one row per input row."""
    return conform_arrivals_df(read_declared(spark, source_dir, "arrivals"))


def clean_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned arrival records (25 columns)."""
    return clean_arrivals_df(conform_arrivals(spark, source_dir))


def clean_arrivals_loose(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw arrival records, cleaned without protected columns where empty and placeholder
    text also counts as missing. Columns found sparse stay in place and hold NULL.

    Stores what was found next to each other: ``column_report`` has every column's missing
    share and whether it was dropped, ``row_report`` the repeated and empty rows removed."""
    folder = output_dir or scratch_folder(spark, "loose")
    raw = read_source(spark, source_dir, "arrivals")
    write_parquet(loose_profile(raw, "arrivals").coalesce(1), folder, "column_report")
    dropped = [r["col_name"] for r in read_parquet(spark, folder, "column_report").where("dropped").collect()]
    write_parquet(removed_rows(raw, dropped, "arrivals", key="cicid").coalesce(1), folder, "row_report")
    cleaned, _ = clean_table(raw, keep=raw.columns, drop=dropped, drop_index=False, key="cicid")
    return cleaned.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name in dropped else F.col(f.name)
                            for f in raw.schema.fields])


# ---- temperature ---------------------------------------------------------------------

TEMPERATURE_SINCE = "2010-01-01"


def clean_readings(raw: DataFrame, place: list[str], since: str = TEMPERATURE_SINCE) -> DataFrame:
    """Parse dates, keep readings since ``since``, title-case countries, drop rows with
    neither measure and deduplicate. ``place`` names the columns that say where in the
    country a reading was taken."""
    df = raw.select(
        parse_date(F.col("dt")).alias("dt"),
        nan_to_null(F.col("AverageTemperature")).alias("AverageTemperature"),
        nan_to_null(F.col("AverageTemperatureUncertainty")).alias("AverageTemperatureUncertainty"),
        "Country", *place)
    df = df.where(F.col("dt") >= F.lit(since).cast("date"))
    df = df.withColumn("Country", title_case(F.col("Country")))
    df = df.na.drop(how="all", subset=["AverageTemperature", "AverageTemperatureUncertainty"])
    df, _ = clean_table(df, keep=df.columns)
    return df


def clean_temperature_df(raw: DataFrame, since: str = TEMPERATURE_SINCE) -> DataFrame:
    """Cleaned city readings, with hemisphere-suffixed coordinates as signed numbers."""
    df = clean_readings(raw, ["City", "Latitude", "Longitude"], since)
    return df.select("dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country",
                     signed_coordinate(F.col("Latitude")).alias("Latitude"),
                     signed_coordinate(F.col("Longitude")).alias("Longitude"))


def clean_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned city temperature readings since 2010."""
    return clean_temperature_df(read_declared(spark, source_dir, "temperature"))


# ---- demographics --------------------------------------------------------------------

_DEMO_COUNTS = ("male_population", "female_population", "total_population",
                "number_of_veterans", "foreign_born", "count")
_DEMO_COLUMNS = ("city", "state", "median_age", "male_population", "female_population",
                 "total_population", "number_of_veterans", "foreign_born",
                 "average_household_size", "state_code", "race", "count")


def clean_demographics_df(raw: DataFrame) -> DataFrame:
    """Type population counts as 64-bit integers (truncating, NaN as NULL), drop repeated
    and empty rows, then upper-case ``state_code``. Race rows of a city stay separate."""
    fields = {f.name: f.dataType for f in raw.schema.fields}
    typed = []
    for c in _DEMO_COLUMNS:
        if c in _DEMO_COUNTS:
            typed.append(to_long(F.col(c), fields[c]).alias(c))
        elif c in ("median_age", "average_household_size"):
            typed.append(nan_to_null(F.col(c).cast("double")).alias(c))
        else:
            typed.append(F.col(c))
    df, _ = clean_table(raw.select(*typed), keep=_DEMO_COLUMNS)
    return df.withColumn("state_code", F.upper("state_code")).select(*_DEMO_COLUMNS)


def clean_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned city demographics, one row per city and race group."""
    return clean_demographics_df(read_declared(spark, source_dir, "demographics"))


# ---- airports ------------------------------------------------------------------------

_AIRPORT_COLUMNS = ("ident", "type", "name", "elevation_ft", "continent", "iso_country",
                    "iso_region", "municipality", "gps_code", "iata_code", "local_code")


def clean_airports_df(raw: DataFrame) -> DataFrame:
    """Title-case names, null the ``'0, 0'`` coordinate and ``'0'`` code sentinels,
    deduplicate, and split coordinates into longitude and latitude. ``NA`` (North
    America) stays a real continent."""
    df = raw.select(
        "ident", "type", title_case(F.col("name")).alias("name"),
        nan_to_null(F.col("elevation_ft").cast("double")).alias("elevation_ft"),
        "continent", "iso_country", "iso_region", "municipality", "gps_code",
        F.nullif(F.col("iata_code"), F.lit("0")).alias("iata_code"), "local_code",
        F.nullif(F.col("coordinates"), F.lit("0, 0")).alias("coordinates"))
    df, _ = clean_table(df, keep=df.columns)
    longitude, latitude = split_coordinates(F.col("coordinates"))
    return df.select(*_AIRPORT_COLUMNS, longitude.alias("longitude"), latitude.alias("latitude"))


def clean_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned airfields with numeric longitude and latitude."""
    return clean_airports_df(read_declared(spark, source_dir, "airports"))


# ---- reports -------------------------------------------------------------------------


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def clean_table_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the generic cleaner would remove from each raw source as read, with no
    protected columns: sparse columns, surplus copies and empty rows. The four
    sparse-column decisions (one profile job each) run concurrently."""
    tables = ("arrivals", "temperature", "demographics", "airports")
    reports = run_concurrently({t: (lambda t=t: clean_report(read_source(spark, source_dir, t), t, key="cicid"))
                                for t in tables})
    return _union([reports[t] for t in tables])


def loose_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Loosely missing share of every column, and whether the cleaner drops it."""
    shares = missing_profile(df, table_name, loose=True, rounded=False)
    return shares.withColumn("dropped", F.coalesce(F.col("perc") > 90, F.lit(False)))


def loose_sparse_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sparse-column decision per raw column under the loose notion of missing (also
    empty text and text containing None/NULL): ``(table_name, col_name, perc, dropped)``."""
    return _union([loose_profile(read_source(spark, source_dir, t), t)
                   for t in ("arrivals", "temperature", "demographics", "airports", "arrival_sample")])
