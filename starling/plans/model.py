"""Star-schema builders: seven dimensions and the arrivals fact.

:class:`WarehouseBuild` composes the jobs of one run and shares intermediates between
them. Its plan, in Spark terms:

* ``clean_arrivals`` — conform + whole-row ``distinct`` (the one big shuffle);
* surrogate-key members — visa, status and migrant members each come from a partial
  aggregation over their own two or three columns of the typed, non-empty arrival rows
  (no full deduplication is needed for member sets), the three jobs running concurrently;
* fact — broadcast hash joins of cleaned arrivals to the three numbered dimensions,
  each broadcast only after its exact row count is checked;
* date members — ``explode`` of arrival and departure days with partial aggregation.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from starling.functions.dates import calendar_parts, epoch_days_to_date
from starling.operators.clean import all_missing
from starling.operators.joins import lookup_join
from starling.operators.keys import Sized, dense_ids
from starling.plans.cleaning import (
    clean_airports_df, clean_arrivals_df, clean_demographics_df, clean_temperature_df,
)
from starling.schemas import CLEAN_ARRIVAL_COLUMNS, SURROGATE_DIMENSIONS, WAREHOUSE_TABLES
from starling.sources.conform import conform_arrivals_df, extract_month
from starling.session import run_concurrently
from starling.sources.labels import VISA_CLASSES, country_lookup_df, parse_label_lines
from starling.sources.sinks import read_parquet
from starling.sources.tables import read_declared

#: Extract year and month, the partition columns of the stored fact.
MONTH_COLUMNS = ["i94yr", "i94mon"]

FACT_COLUMNS = [
    ("cicid", "cicid"), ("arrdate", "date_id_arrdate"), ("depdate", "date_id_depdate"),
    ("i94cit", "country_code_i94cit"), ("i94res", "country_code_i94res"),
    ("i94port", "iata_code_i94port"), ("i94mode", "i94mode"), ("i94addr", "state_code_i94addr"),
    ("visa_id", "visa_id"), ("status_flag_id", "status_flag_id"), ("migrant_id", "migrant_id"),
    ("airline", "airline"), ("admnum", "admnum"), ("fltno", "fltno"),
]

# ---- dimensions as plain DataFrame functions ----------------------------------------


def surrogate_dimension(members: DataFrame, name: str, start: int = 0) -> Sized:
    """Number the distinct members of dimension ``name`` (visa, status or migrant) from
    rows carrying the arrival natural-key columns."""
    id_col, pairs = SURROGATE_DIMENSIONS[name]
    distinct = members.select(*[F.col(a).alias(d) for a, d in pairs]).distinct()
    return dense_ids(distinct, [d for _, d in pairs], id_col, start=start)


def state_demographics(clean_demo: DataFrame) -> DataFrame:
    """Cities rolled up to ``(state_code, state)``: summed populations, mean age and
    household size rounded half up; groups with all six measures NULL are dropped."""
    out = clean_demo.groupBy("state_code", "state").agg(
        F.round(F.avg("median_age"), 2).alias("median_age"),
        F.sum("total_population").alias("total_population"),
        F.sum("male_population").alias("male_population"),
        F.sum("female_population").alias("female_population"),
        F.sum("foreign_born").alias("foreign_born"),
        F.round(F.avg("average_household_size"), 2).alias("average_household_size"))
    return out.na.drop(how="all", subset=[
        "median_age", "total_population", "male_population", "female_population",
        "foreign_born", "average_household_size"])


def state_demographics_city_once(clean_demo: DataFrame) -> DataFrame:
    """As :func:`state_demographics`, but each ``(city, state_code, state)`` counts once:
    race and count are removed, and where a city's rows differ the one with the largest
    total_population, then smallest median_age, is kept (a max over a struct, so the
    choice is a map-side-combinable aggregate, not a window)."""
    values = ["median_age", "male_population", "female_population", "total_population",
              "number_of_veterans", "foreign_born", "average_household_size"]
    pick = F.max(F.struct(F.col("total_population").alias("_tp"),
                          (-F.col("median_age")).alias("_neg_age"),
                          *[F.col(v) for v in values]))
    cities = (clean_demo.groupBy("city", "state_code", "state").agg(pick.alias("_b"))
                        .select("city", "state_code", "state", *[F.col(f"_b.{v}").alias(v) for v in values]))
    return state_demographics(cities)


def airport_dimension(clean_air: DataFrame) -> DataFrame:
    """One airfield per non-NULL IATA code: the one with the smallest ident. A min over
    a struct keyed by ident, so hot codes combine map-side."""
    rest = ["type", "name", "elevation_ft", "continent", "iso_country", "iso_region",
            "municipality", "gps_code", "local_code"]
    best = F.min(F.struct("ident", *rest))
    return (clean_air.where(F.col("iata_code").isNotNull()).groupBy("iata_code")
                     .agg(best.alias("_b"))
                     .select("iata_code", "_b.ident", *[F.col(f"_b.{c}").alias(c) for c in rest]))


def country_temperature_dimension(clean_temp: DataFrame, countries: DataFrame) -> DataFrame:
    """Every country code with its name and mean temperature and uncertainty (rounded
    half up) from readings whose country equals the name exactly; aggregate first, then
    a left join from the code list, so codes without readings keep NULL measures."""
    means = clean_temp.groupBy("Country").agg(
        F.round(F.avg("AverageTemperature"), 2).alias("average_temperature"),
        F.round(F.avg("AverageTemperatureUncertainty"), 2).alias("average_temperature_uncertainty"))
    return lookup_join(countries, means, [("country_name", "Country")],
                       ["average_temperature", "average_temperature_uncertainty"])


def date_dimension(days: DataFrame) -> DataFrame:
    """``days`` has one column ``date_id`` (may repeat, may be NULL): distinct non-NULL
    day numbers with their date and calendar parts."""
    distinct = days.where(F.col("date_id").isNotNull()).distinct()
    date = epoch_days_to_date(F.col("date_id"))
    parts = calendar_parts(date)
    return distinct.select("date_id", date.alias("date"),
                           *[c.alias(n) for n, c in parts.items()])


def arrival_days(arrivals: DataFrame) -> DataFrame:
    """Arrival and departure day numbers of arrival rows, stacked in one column."""
    return arrivals.select(F.explode(F.array("arrdate", "depdate")).alias("date_id"))


def fact_from_clean(clean: DataFrame, dims: dict[str, Sized], null_safe: bool = True,
                    with_month: bool = False) -> DataFrame:
    """Arrivals fact: surrogate ids from the visa, status and migrant dimensions (NULL
    matching NULL unless ``null_safe`` is false, which drops rows with a NULL natural
    key), natural keys renamed. ``with_month`` adds the extract year and month, by which
    the stored fact is partitioned."""
    df = clean
    for name in ("visa", "status", "migrant"):
        id_col, pairs = SURROGATE_DIMENSIONS[name]
        dim = dims[name]
        df = lookup_join(df, dim.df, pairs, [id_col], how="inner", null_safe=null_safe,
                         rows=dim.rows)
    return df.select(*[F.col(src).alias(dst) for src, dst in FACT_COLUMNS],
                     *(MONTH_COLUMNS if with_month else []))


def fact_without_ids(clean: DataFrame) -> DataFrame:
    """The fact's natural-key columns straight from cleaned arrivals (one row per fact
    row), for analyses that need no surrogate id: no dimension join runs."""
    return clean.select(*[F.col(src).alias(dst) for src, dst in FACT_COLUMNS
                          if src not in ("visa_id", "status_flag_id", "migrant_id")])


def read_warehouse_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stored warehouse table ``name`` with its declared columns (the fact's partition
    columns are left out)."""
    return read_parquet(spark, folder, name).select(*WAREHOUSE_TABLES[name][0].names)


# ---- one run -------------------------------------------------------------------------


class WarehouseBuild:
    """The warehouse jobs of one run over a folder of raw sources.

    With ``warehouse_dir`` (a folder written by the full build), the seven dimensions and
    the fact are read from storage instead of being rebuilt, so questions over a loaded
    warehouse skip the cleaning shuffle and the numbering jobs; cleaned arrivals and the
    label catalog still come from the raw sources. ``only_month`` limits the arrivals to one
    extract year and month.
    """

    def __init__(self, spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                 only_month: tuple[int | None, int | None] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.warehouse_dir = warehouse_dir
        self.only_month = only_month

    def raw(self, name: str) -> DataFrame:
        return read_declared(self.spark, self.source_dir, name)

    def stored(self, name: str) -> DataFrame | None:
        """Warehouse table ``name`` as stored, or None without a warehouse folder."""
        if self.warehouse_dir is None:
            return None
        return read_warehouse_table(self.spark, self.warehouse_dir, name)

    # sources
    @cached_property
    def conformed(self) -> DataFrame:
        raw = self.raw("arrivals")
        return extract_month(raw, *self.only_month) if self.only_month else conform_arrivals_df(raw)

    @cached_property
    def nonempty_arrivals(self) -> DataFrame:
        """Typed arrival rows that the cleaner keeps up to repeats (not all-NULL)."""
        kept = self.conformed.select(*CLEAN_ARRIVAL_COLUMNS)
        return kept.where(~all_missing(kept))

    @cached_property
    def clean(self) -> DataFrame:
        return clean_arrivals_df(self.conformed)

    @cached_property
    def catalog(self) -> Sized:
        """The parsed label catalog. Each format-file line yields at most one entry, so
        the line count (read from Parquet metadata) bounds its size without running the
        parse."""
        lines = self.raw("code_label_lines")
        return Sized(parse_label_lines(lines), lines.count() + len(VISA_CLASSES))

    @cached_property
    def countries(self) -> DataFrame:
        return country_lookup_df(self.catalog.df)

    @cached_property
    def clean_temperature(self) -> DataFrame:
        return clean_temperature_df(self.raw("temperature"))

    @cached_property
    def clean_demographics(self) -> DataFrame:
        return clean_demographics_df(self.raw("demographics"))

    @cached_property
    def clean_airports(self) -> DataFrame:
        return clean_airports_df(self.raw("airports"))

    # dimensions
    def surrogate(self, name: str) -> Sized:
        """Dimension ``name`` (visa, status or migrant), numbered once per run (or read
        from the stored warehouse, counted from Parquet metadata)."""
        if name not in self._numbered:
            stored = self.stored(name)
            self._numbered[name] = (Sized(stored, stored.count()) if stored is not None
                                    else surrogate_dimension(self.nonempty_arrivals, name))
        return self._numbered[name]

    @cached_property
    def _numbered(self) -> dict[str, Sized]:
        return {}

    @property
    def _surrogates(self) -> dict[str, Sized]:
        """All three surrogate-key dimensions; missing ones are numbered concurrently, each
        from its own two or three columns."""
        missing = [n for n in SURROGATE_DIMENSIONS if n not in self._numbered]
        if missing and self.warehouse_dir is None:
            self._numbered.update(run_concurrently(
                {n: (lambda n=n: surrogate_dimension(self.nonempty_arrivals, n)) for n in missing}))
        return {n: self.surrogate(n) for n in SURROGATE_DIMENSIONS}

    @property
    def migrant(self) -> DataFrame:
        return self.surrogate("migrant").df

    @property
    def status(self) -> DataFrame:
        return self.surrogate("status").df

    @property
    def visa(self) -> DataFrame:
        return self.surrogate("visa").df

    @cached_property
    def demographics(self) -> DataFrame:
        stored = self.stored("demographics")
        return stored if stored is not None else state_demographics(self.clean_demographics)

    @cached_property
    def airport(self) -> DataFrame:
        stored = self.stored("airport")
        return stored if stored is not None else airport_dimension(self.clean_airports)

    @cached_property
    def country_temperature(self) -> DataFrame:
        stored = self.stored("country_temperature")
        return stored if stored is not None else country_temperature_dimension(self.clean_temperature, self.countries)

    @cached_property
    def date(self) -> DataFrame:
        stored = self.stored("date")
        return stored if stored is not None else date_dimension(arrival_days(self.nonempty_arrivals))

    # fact
    @cached_property
    def fact(self) -> DataFrame:
        stored = self.stored("fact_immigration")
        return stored if stored is not None else fact_from_clean(self.clean, self._surrogates)

    @cached_property
    def fact_with_month(self) -> DataFrame:
        """The fact with the extract year and month, as it is stored."""
        return fact_from_clean(self.clean, self._surrogates, with_month=True)

    @cached_property
    def fact_strict(self) -> DataFrame:
        return fact_from_clean(self.clean, self._surrogates, null_safe=False)

    @cached_property
    def clean_by_record(self) -> DataFrame:
        """Cleaned arrivals, one row per record id.

        The arrival source guarantees that rows with equal ``cicid`` are copies (and
        that ``cicid`` is never NULL), so one row per record id is exactly one row per
        distinct record (and no row is empty). Unlike the whole-row distinct,
        deduplicating by the key lets
        Catalyst prune every column a question does not use before the shuffle, so a
        count by port shuffles record ids and ports only.
        """
        rows = (self.conformed.select(*CLEAN_ARRIVAL_COLUMNS).where(F.col("cicid").isNotNull())
                    .dropDuplicates(["cicid"]))
        return rows.withColumn("i94addr", F.upper("i94addr"))

    @cached_property
    def fact_natural(self) -> DataFrame:
        if self.warehouse_dir is not None:
            return self.fact.drop("visa_id", "status_flag_id", "migrant_id")
        return fact_without_ids(self.clean_by_record)

    def tables(self) -> dict[str, DataFrame]:
        """The eight warehouse tables by stored name."""
        numbered = self._surrogates
        return {
            "migrant": numbered["migrant"].df, "status": numbered["status"].df, "visa": numbered["visa"].df,
            "demographics": self.demographics, "airport": self.airport,
            "country_temperature": self.country_temperature, "date": self.date,
            "fact_immigration": self.fact,
        }


# ---- queries over a raw source folder -------------------------------------------------


def dim_migrant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrant dimension: distinct (birth year, gender) with a stable id."""
    return WarehouseBuild(spark, source_dir).migrant


def dim_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status dimension: distinct arrival/departure/match flags with a stable id."""
    return WarehouseBuild(spark, source_dir).status


def dim_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visa dimension: distinct visa class, admission class and post with a stable id."""
    return WarehouseBuild(spark, source_dir).visa


def dim_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """State demographics rolled up from city rows (each race row counts)."""
    return WarehouseBuild(spark, source_dir).demographics


def dim_demographics_city_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """State demographics that count each city once."""
    return state_demographics_city_once(WarehouseBuild(spark, source_dir).clean_demographics)


def dim_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport dimension: one airfield per IATA code."""
    return WarehouseBuild(spark, source_dir).airport


def dim_country_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country temperature dimension: every country code with mean temperature since 2010."""
    return WarehouseBuild(spark, source_dir).country_temperature


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension: every observed arrival or departure day with calendar parts."""
    return WarehouseBuild(spark, source_dir).date


def fact_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals fact: one row per cleaned record with surrogate and renamed natural keys."""
    return WarehouseBuild(spark, source_dir).fact


def fact_arrivals_strict_joins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact whose surrogate keys are found by plain equality (NULL never matches)."""
    return WarehouseBuild(spark, source_dir).fact_strict


def preview_fact(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` fact rows in record-id order. The ids are found first, so that only their
    records are cleaned and joined."""
    build = WarehouseBuild(spark, source_dir)
    ids = build.nonempty_arrivals.select(F.col("cicid").alias("_id")).distinct().orderBy("_id").limit(n)
    rows = build.conformed.join(F.broadcast(ids), F.col("cicid").eqNullSafe(F.col("_id")), "left_semi")
    return fact_from_clean(clean_arrivals_df(rows), build._surrogates).orderBy("cicid").limit(n)
