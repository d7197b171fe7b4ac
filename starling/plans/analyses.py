"""Questions answered over the warehouse.

Every analysis aggregates the fact (or cleaned arrivals) first — map-side partial
aggregation, so a hot port or country collapses to one row per task before any
shuffle — and only then joins the small dimensions and label lists, which are
broadcast after a size check. Shares use windows over the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from starling.functions.dates import epoch_days_to_date
from starling.operators.joins import broadcast_if_small, lookup_join
from starling.operators.keys import materialize
from starling.operators.profile import histogram
from starling.operators.topk import top_n_per_group, with_share
from starling.plans.catalog import state_names
from starling.plans.model import WarehouseBuild
from starling.schemas import FACT_FOREIGN_KEYS, SURROGATE_DIMENSIONS
from starling.sources.labels import labels_of

#: Mean temperature (degrees Celsius) below which a residence country counts as cooler.
COOLER_BELOW_C = 15.0
CLIMATES = ("cooler", "warmer", "unknown")

# Words for the arrival and departure status flags.
FLAG_WORDS = {
    "G": "admitted",
    "O": "paroled",
    "R": "departed",
    "K": "lost form or deceased",
    "N": "apprehended",
    "T": "overstayed",
    "Z": "adjusted to permanent residence",
}

# Names of the travel modes by code.
MODE_NAMES = {1: "Air", 2: "Sea", 3: "Land", 9: "Not reported"}

# Names of the visa classes by code.
VISA_NAMES = {1: "Business", 2: "Pleasure", 3: "Student"}


def _case(col: Column, mapping: dict) -> Column:
    """A CASE expression mapping literal keys to literal values (NULL otherwise)."""
    out = None
    for key, value in mapping.items():
        out = (F.when(col == F.lit(key), F.lit(value)) if out is None
               else out.when(col == F.lit(key), F.lit(value)))
    return out


def _count(name: str = "arrivals") -> Column:
    return F.count(F.lit(1)).alias(name)


def _pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to 2 decimals; NULL when whole is 0 or NULL."""
    return F.round(F.when(whole > 0, part * 100.0 / whole), 2)


def stay_days() -> Column:
    """Stay in days: defined when both days are present and departure is not earlier."""
    return F.when(F.col("depdate") >= F.col("arrdate"), F.col("depdate") - F.col("arrdate"))


def _axis(spark: SparkSession, name: str, values, kind: str) -> DataFrame:
    """A fixed axis of labels (such as the three climates or the seven weekdays) that
    aggregated results are left-joined onto, so empty groups show zeros."""
    return spark.createDataFrame([(v,) for v in values], f"{name} {kind}")


# ---- climate --------------------------------------------------------------------------


def climate_of(avg_temp: Column, threshold: float) -> Column:
    return (F.when(avg_temp.isNull(), F.lit("unknown"))
             .when(avg_temp < F.lit(threshold), F.lit("cooler"))
             .otherwise(F.lit("warmer")))


def _residence_climate(build: WarehouseBuild, group_cols: list[Column], threshold: float,
                       temperatures: DataFrame | None = None) -> DataFrame:
    """Fact rows counted per residence code (plus ``group_cols``), with the climate of
    the code's country. ``temperatures`` replaces the country dimension's."""
    counts = build.fact_natural.groupBy(F.col("country_code_i94res"), *group_cols).agg(_count())
    with_temp = lookup_join(counts, build.country_temperature if temperatures is None else temperatures,
                            [("country_code_i94res", "country_code")], ["average_temperature"])
    return with_temp.withColumn("climate", climate_of(F.col("average_temperature"), threshold))


def arrivals_by_climate_df(build: WarehouseBuild, threshold: float = COOLER_BELOW_C,
                           temperatures: DataFrame | None = None) -> DataFrame:
    """Share of arrivals from cooler, warmer and unknown-climate residence countries."""
    by_climate = (_residence_climate(build, [], threshold, temperatures)
                  .groupBy("climate").agg(F.sum("arrivals").alias("arrivals")))
    axis = _axis(build.spark, "climate", CLIMATES, "string")
    out = (axis.join(by_climate, "climate", "left")
               .select("climate", F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals")))
    return with_share(out, "arrivals", "pct").select(
        "climate", "arrivals", F.coalesce("pct", F.lit(0.0)).alias("pct"))


def arrivals_by_climate(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """What share of arrivals come from cooler countries (mean since 2010 below 15 C)?"""
    return arrivals_by_climate_df(WarehouseBuild(spark, source_dir, warehouse_dir))


def arrivals_by_climate_and_month(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                                  threshold: float = COOLER_BELOW_C) -> DataFrame:
    """The climate split per arrival month; every month shows all three climates."""
    build = WarehouseBuild(spark, source_dir, warehouse_dir)
    day = epoch_days_to_date(F.col("date_id_arrdate"))
    rows = _residence_climate(build, [F.year(day).alias("year"), F.month(day).alias("month")], threshold)
    counts = rows.groupBy("year", "month", "climate").agg(F.sum("arrivals").alias("arrivals"))
    months = rows.select("year", "month").distinct()
    grid = months.select("year", "month",
                         F.explode(F.array(*[F.lit(c) for c in CLIMATES])).alias("climate"))
    out = (grid.join(counts, ["year", "month", "climate"], "left")
               .select("year", "month", "climate",
                       F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals")))
    return with_share(out, "arrivals", "pct", ["year", "month"]).select(
        "year", "month", "climate", "arrivals", "pct")


# ---- countries ------------------------------------------------------------------------


def arrivals_by_residence_country(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Arrivals per residence country with its name, mean temperature and share."""
    build = WarehouseBuild(spark, source_dir, warehouse_dir)
    counts = build.fact_natural.groupBy(F.col("country_code_i94res").alias("country_code")).agg(_count())
    out = lookup_join(counts, build.country_temperature, [("country_code", "country_code")],
                      ["country_name", "average_temperature"])
    return with_share(out, "arrivals", "pct").select(
        "country_code", "country_name", "average_temperature", "arrivals", "pct")


def traveller_age_profile_by_country(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Per residence country: records, travellers with an age, mean age, and shares of
    minors and over-65s among those with an age."""
    build = WarehouseBuild(spark, source_dir, warehouse_dir)
    agg = build.clean_by_record.groupBy(F.col("i94res").alias("country_code")).agg(
        _count("records"), F.count("i94bir").alias("aged"), F.avg("i94bir").alias("mean_age"),
        F.count_if(F.col("i94bir") < 18).alias("_minors"),
        F.count_if(F.col("i94bir") > 65).alias("_over65"))
    out = lookup_join(agg, build.countries, [("country_code", "country_code")], ["country_name"])
    return out.select("country_code", "country_name", "records", "aged", "mean_age",
                      _pct(F.col("_minors"), F.col("aged")).alias("minors_pct"),
                      _pct(F.col("_over65"), F.col("aged")).alias("over65_pct"))


def open_admissions_by_country(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Possible overstays per residence country: open records (no departure) whose
    admitted-until date (MMddyyyy) falls before 2017-01-01."""
    build = WarehouseBuild(spark, source_dir, warehouse_dir)
    is_open = F.col("depdate").isNull()
    until = F.try_to_date(F.col("dtaddto"), "MMddyyyy")
    agg = build.clean_by_record.groupBy(F.col("i94res").alias("country_code")).agg(
        _count("records"), F.count_if(is_open).alias("open_records"),
        F.count_if(is_open & (until < F.lit("2017-01-01").cast("date"))).alias("expired"))
    out = lookup_join(agg, build.countries, [("country_code", "country_code")], ["country_name"])
    return out.select("country_code", "country_name", "records", "open_records", "expired",
                      _pct(F.col("expired"), F.col("records")).alias("expired_pct"))


# ---- ports ------------------------------------------------------------------------------


def arrivals_by_port(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Arrivals per port with the port's label and the airfield found for its code."""
    build = WarehouseBuild(spark, source_dir, warehouse_dir)
    cat = build.catalog
    counts = build.fact_natural.groupBy(F.col("iata_code_i94port").alias("port_code")).agg(
        _count(), F.count_if(F.col("i94mode") == 1).alias("air_arrivals"))
    out = lookup_join(counts, labels_of(cat.df, "i94prtl"), [("port_code", "code")],
                      {"label": "port_name"}, rows=cat.rows)
    out = lookup_join(out, build.airport, [("port_code", "iata_code")],
                      {"name": "airport_name", "type": "airport_type"})
    return out.select("port_code", "port_name", "airport_name", "airport_type", "arrivals",
                      "air_arrivals")


def port_airport_coverage(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """How far port codes overlap airfield codes, as one row."""
    build = WarehouseBuild(spark, source_dir, warehouse_dir)
    listed = labels_of(build.catalog.df, "i94prtl").select(F.count(F.lit(1))).scalar()
    ports = (build.fact_natural.groupBy(F.col("iata_code_i94port").alias("port")).agg(_count()))
    codes = build.airport.select(F.col("iata_code").alias("port"), F.lit(True).alias("_match"))
    flagged = ports.join(codes, "port", "left")
    matched = F.col("_match") & F.col("port").isNotNull()
    out = flagged.agg(
        F.count("port").alias("used_ports"),
        F.count_if(matched).alias("matched_ports"),
        F.coalesce(F.sum(F.when(matched, F.col("arrivals"))), F.lit(0)).cast("bigint").alias("matched_arrivals"),
        F.coalesce(F.sum("arrivals"), F.lit(0)).alias("_rows"))
    return out.select(F.lit(listed).cast("bigint").alias("listed_ports"), "used_ports",
                      "matched_ports", "matched_arrivals",
                      F.coalesce(_pct(F.col("matched_arrivals"), F.col("_rows")), F.lit(0.0))
                      .alias("matched_pct"))


def top_ports_per_airline(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, n: int = 3) -> DataFrame:
    """Each carrier's ``n`` busiest ports (ties by port code)."""
    fact = WarehouseBuild(spark, source_dir, warehouse_dir).fact_natural
    counts = (fact.where(F.col("airline").isNotNull() & F.col("iata_code_i94port").isNotNull())
                  .groupBy("airline", F.col("iata_code_i94port").alias("port_code")).agg(_count()))
    top = top_n_per_group(counts, ["airline"], [F.desc("arrivals"), F.asc("port_code")], n)
    return top.select("airline", "rank", "port_code", "arrivals")


def top_countries_per_port(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, n: int = 5) -> DataFrame:
    """Each port's ``n`` leading residence countries and their share of the port."""
    build = WarehouseBuild(spark, source_dir, warehouse_dir)
    fact = build.fact_natural
    counts = (fact.where(F.col("iata_code_i94port").isNotNull() & F.col("country_code_i94res").isNotNull())
                  .groupBy(F.col("iata_code_i94port").alias("port_code"),
                           F.col("country_code_i94res").alias("country_code")).agg(_count()))
    shared = with_share(counts, "arrivals", "share", ["port_code"])
    top = top_n_per_group(shared, ["port_code"], [F.desc("arrivals"), F.asc("country_code")], n)
    out = lookup_join(top, build.countries, [("country_code", "country_code")], ["country_name"])
    return out.select("port_code", "rank", "country_code", "country_name", "arrivals", "share")


def port_state_flows(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, n: int = 3) -> DataFrame:
    """Each port's ``n`` leading states of stay and their share of the port."""
    build = WarehouseBuild(spark, source_dir, warehouse_dir)
    fact = build.fact_natural
    counts = (fact.where(F.col("iata_code_i94port").isNotNull() & F.col("state_code_i94addr").isNotNull())
                  .groupBy(F.col("iata_code_i94port").alias("port_code"),
                           F.col("state_code_i94addr").alias("state_code")).agg(_count()))
    shared = with_share(counts, "arrivals", "share", ["port_code"])
    top = top_n_per_group(shared, ["port_code"], [F.desc("arrivals"), F.asc("state_code")], n)
    out = state_names(top, build.catalog.df, build.catalog.rows, "state_code")
    return out.select("port_code", "rank", "state_code", "state_name", "arrivals", "share")


def approx_distinct_travellers_by_port(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                                       log_nominal_entries: int = 14) -> DataFrame:
    """Approximate distinct admission numbers per port, from one theta sketch of
    ``2**log_nominal_entries`` entries each: exact up to that many, within about 1% beyond.

    Distinct counts do not change when exact copies of a record are removed, so the typed
    rows are used as they are, without the cleaner's deduplication shuffle.
    """
    typed = WarehouseBuild(spark, source_dir, warehouse_dir).nonempty_arrivals
    rows = typed.where(F.col("i94port").isNotNull() & F.col("admnum").isNotNull())
    return rows.groupBy(F.col("i94port").alias("port_code")).agg(
        F.expr(f"theta_sketch_estimate(theta_sketch_agg(admnum, {log_nominal_entries}))").alias("travellers"))


# ---- visas, status, travellers ------------------------------------------------------------


def _through_dimension(build: WarehouseBuild, name: str, take: list[str]) -> DataFrame:
    """Fact rows counted per member of surrogate dimension ``name``: cleaned arrivals are
    counted per natural key first (map-side combine), then joined NULL-safely to the
    numbered dimension, which yields each fact row's id and the ``take`` columns. A stored
    fact is counted by its ids instead."""
    id_col, pairs = SURROGATE_DIMENSIONS[name]
    dim = build.surrogate(name)
    if build.warehouse_dir is None:
        counts = build.clean_by_record.groupBy(*[F.col(a) for a, _ in pairs]).agg(_count())
    else:
        counts, pairs = build.fact.groupBy(id_col).agg(_count()), [(id_col, id_col)]
    wanted = {c: f"_dim_{c}" for c in [id_col] + take}
    joined = lookup_join(counts, dim.df, pairs, wanted, how="inner", null_safe=True, rows=dim.rows)
    return joined.select(*[F.col(alias).alias(c) for c, alias in wanted.items()], "arrivals")


def arrivals_by_visa_class(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Arrivals per visa class and admission class through the visa dimension."""
    per_member = _through_dimension(WarehouseBuild(spark, source_dir, warehouse_dir), "visa",
                                    ["i94visa", "visatype", "visapost"])
    agg = per_member.groupBy("i94visa", "visatype").agg(
        F.sum("arrivals").cast("bigint").alias("arrivals"),
        F.countDistinct("visapost").alias("posts"))
    shared = with_share(agg, "arrivals", "pct_of_class", ["i94visa"])
    return shared.select("i94visa", "visatype", _case(F.col("i94visa"), VISA_NAMES).alias("visa_name"),
                         "arrivals", "posts", "pct_of_class")


def arrivals_by_status(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Arrivals per status combination with the flags spelled out."""
    joined = _through_dimension(WarehouseBuild(spark, source_dir, warehouse_dir), "status",
                                ["arrival_flag", "departure_flag", "match_flag"])
    return joined.select("status_flag_id", "arrival_flag", "departure_flag", "match_flag",
                         _case(F.col("arrival_flag"), FLAG_WORDS).alias("arrival_word"),
                         _case(F.col("departure_flag"), FLAG_WORDS).alias("departure_word"),
                         "arrivals")


def arrivals_by_gender_and_age_band(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Arrivals per gender and ten-year birth cohort through the migrant dimension."""
    joined = _through_dimension(WarehouseBuild(spark, source_dir, warehouse_dir), "migrant", ["birth_year", "gender"])
    cohort = (F.floor(F.col("birth_year") / 10) * 10).cast("int")
    return (joined.groupBy("gender", cohort.alias("cohort"))
                  .agg(F.sum("arrivals").cast("bigint").alias("arrivals")))


def stay_length_by_visa_class(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Length of stay per visa class: records, stays, mean and longest stay, share still
    without a departure, and records departing before arriving."""
    clean = WarehouseBuild(spark, source_dir, warehouse_dir).clean_by_record
    stay = stay_days()
    agg = clean.groupBy("i94visa").agg(
        _count("records"), F.count(stay).alias("stays"), F.avg(stay).alias("mean_stay"),
        F.max(stay).alias("max_stay"), F.count_if(F.col("depdate").isNull()).alias("_open"),
        F.count_if(F.col("depdate") < F.col("arrdate")).alias("bad_dates"))
    return agg.select("i94visa", "records", "stays", "mean_stay", "max_stay",
                      _pct(F.col("_open"), F.col("records")).alias("open_pct"), "bad_dates")


def approx_stay_quantiles_by_visa(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile stay per visa class (Greenwald-Khanna
    sketches, rank error 1/accuracy), with the exact number of stays."""
    clean = WarehouseBuild(spark, source_dir, warehouse_dir).clean_by_record
    stays = clean.select("i94visa", stay_days().alias("stay")).where(F.col("stay").isNotNull())
    q = F.percentile_approx("stay", [0.5, 0.9], accuracy)
    agg = stays.groupBy("i94visa").agg(_count("stays"), q.alias("_q"))
    return agg.select("i94visa", "stays", F.col("_q")[0].cast("int").alias("p50"),
                      F.col("_q")[1].cast("int").alias("p90"))


def admission_number_reuse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Admission numbers found on two or more distinct records, with their first and last
    arrival day and the number of ports."""
    records = WarehouseBuild(spark, source_dir, warehouse_dir).clean_by_record
    day = epoch_days_to_date(F.col("arrdate"))
    agg = (records.where(F.col("admnum").isNotNull()).groupBy("admnum").agg(
        _count("records"), F.min(day).alias("first_arrival"),
        F.max(day).alias("last_arrival"), F.countDistinct("i94port").alias("ports")))
    return agg.where(F.col("records") >= 2)


# ---- dates --------------------------------------------------------------------------------


def monthly_arrivals_by_mode(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Arrivals per calendar month of arrival and travel mode, through the date dimension."""
    build = WarehouseBuild(spark, source_dir, warehouse_dir)
    per_day = build.fact_natural.groupBy("date_id_arrdate", "i94mode").agg(_count())
    joined = lookup_join(per_day, build.date, [("date_id_arrdate", "date_id")], ["year", "month"],
                         how="inner")
    agg = joined.groupBy("year", "month", "i94mode").agg(F.sum("arrivals").cast("bigint").alias("arrivals"))
    return agg.select("year", "month", "i94mode", _case(F.col("i94mode"), MODE_NAMES).alias("mode_name"),
                      "arrivals")


def arrivals_by_weekday(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Arrivals and departures per weekday (Sunday 1), using the date dimension in both
    roles; all seven weekdays are returned."""
    build = WarehouseBuild(spark, source_dir, warehouse_dir)
    fact = build.fact_natural
    days = build.date.select("date_id", "weekday")

    def per_weekday(day_col: str, name: str) -> DataFrame:
        per_day = fact.where(F.col(day_col).isNotNull()).groupBy(day_col).agg(_count(name))
        joined = lookup_join(per_day, days, [(day_col, "date_id")], ["weekday"], how="inner")
        return joined.groupBy("weekday").agg(F.sum(name).alias(name))

    axis = _axis(build.spark, "weekday", range(1, 8), "int")
    out = (axis.join(per_weekday("date_id_arrdate", "arrivals"), "weekday", "left")
               .join(per_weekday("date_id_depdate", "departures"), "weekday", "left"))
    return out.select("weekday", F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"),
                      F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"))


def late_records_by_extract_month(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                                  filing_grace_days: int = 30) -> DataFrame:
    """Per extract month: records, records arriving in an earlier month than their
    extract, filings more than ``filing_grace_days`` after arrival, unreadable filings."""
    clean = WarehouseBuild(spark, source_dir, warehouse_dir).clean_by_record
    arrived = epoch_days_to_date(F.col("arrdate"))
    filed = F.try_to_date(F.col("dtadfile"), "yyyyMMdd")
    late_arrival = (F.year(arrived) * 12 + F.month(arrived)) < (F.col("i94yr") * 12 + F.col("i94mon"))
    return clean.groupBy("i94yr", "i94mon").agg(
        _count("records"), F.count_if(late_arrival).alias("late_arrivals"),
        F.count_if(F.datediff(filed, arrived) > filing_grace_days).alias("late_filings"),
        F.count_if(filed.isNull()).alias("bad_filed"))


# ---- states -------------------------------------------------------------------------------


def arrivals_by_state_per_capita(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Arrivals per state of stay against its population: per 100,000 residents and the
    foreign-born share."""
    build = WarehouseBuild(spark, source_dir, warehouse_dir)
    counts = (build.fact_natural.where(F.col("state_code_i94addr").isNotNull())
                   .groupBy(F.col("state_code_i94addr").alias("state_code")).agg(_count()))
    pops = build.demographics.groupBy("state_code").agg(
        F.sum("total_population").alias("total_population"), F.sum("foreign_born").alias("_fb"))
    out = lookup_join(counts, pops, [("state_code", "state_code")], ["total_population", "_fb"])
    pop = F.col("total_population")
    return out.select("state_code", "arrivals", "total_population",
                      F.when(pop > 0, F.col("arrivals") * 100000.0 / pop).alias("per_100k"),
                      F.when(pop > 0, F.col("_fb") * 100.0 / pop).alias("foreign_born_pct"))


# ---- temperature and airfields --------------------------------------------------------------


def temperature_trend_by_country(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Yearly mean temperature per country since 2010 from cleaned city readings."""
    temp = WarehouseBuild(spark, source_dir, warehouse_dir).clean_temperature
    return temp.groupBy(F.col("Country").alias("country"), F.year("dt").alias("year")).agg(
        F.round(F.avg("AverageTemperature"), 2).alias("mean_temperature"),
        _count("readings"), F.countDistinct("City").alias("cities"))


def temperature_histogram(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, bins: int = 10) -> DataFrame:
    """Cleaned monthly temperatures in ``bins`` equal-width bins, empty bins included."""
    temp = WarehouseBuild(spark, source_dir, warehouse_dir).clean_temperature
    return histogram(temp, "AverageTemperature", bins)


def airports_by_country_and_type(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Airfield inventory per country and type."""
    air = WarehouseBuild(spark, source_dir, warehouse_dir).clean_airports
    return air.groupBy("iso_country", "type").agg(
        _count("airfields"), F.count("iata_code").alias("with_iata"),
        F.min("elevation_ft").alias("min_elevation_ft"), F.max("elevation_ft").alias("max_elevation_ft"),
        F.count_if(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).alias("located"))


#: Attributes of the demographics dimension that count people.
PEOPLE = ("total_population", "male_population", "female_population", "foreign_born")


# ---- generic slicing --------------------------------------------------------------------------


def slice_arrivals(build: WarehouseBuild, attributes: list[tuple[str, str]]) -> DataFrame:
    """Arrival counts and shares by dimension attributes in given roles.

    ``attributes`` lists ``(fact foreign key, dimension column)`` pairs, such as
    ``("country_code_i94res", "country_name")`` (the residence role of the country
    dimension). The fact is first aggregated by the foreign keys involved, then each
    dimension is joined (size-checked broadcast), then counts are rolled up by the
    attributes. Output columns are named ``<foreign key>__<attribute>``, then
    ``arrivals`` and ``pct`` (share of all fact rows).
    """
    tables = build.tables()
    fks = list(dict.fromkeys(fk for fk, _ in attributes))
    fact = build.fact if any(fk in ("visa_id", "status_flag_id", "migrant_id") for fk in fks) \
        else build.fact_natural
    df = fact.groupBy(*fks).agg(_count())
    names = []
    for fk in fks:
        table, key = FACT_FOREIGN_KEYS[fk]
        wanted = {attr: f"{fk}__{attr}" for f, attr in attributes if f == fk}
        dim = tables[table]
        if table in ("demographics",):
            # two states may share a code: their people add up, other attributes are the first one's
            dim = dim.groupBy(key).agg(*[(F.sum(a) if a in PEOPLE else F.min_by(a, "state")).alias(a) for a in wanted])
        rows = build.surrogate(table).rows if table in ("visa", "status", "migrant") else None
        df = lookup_join(df, dim, [(fk, key)], wanted, rows=rows)
        names.extend(wanted.values())
    out = df.groupBy(*names).agg(F.sum("arrivals").cast("bigint").alias("arrivals"))
    return with_share(out, "arrivals", "pct")


def arrivals_by_dimension(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                          attributes: list[tuple[str, str]] | None = None) -> DataFrame:
    """Generic slicing of arrivals by dimension attributes in any role; by default by the
    residence country's name and the visa class."""
    attributes = attributes or [("country_code_i94res", "country_name"), ("visa_id", "i94visa")]
    return slice_arrivals(WarehouseBuild(spark, source_dir, warehouse_dir), attributes)


# ---- further questions --------------------------------------------------------------------------


def stay_length_by_port(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Length of stay per port of entry: records, stays, mean and longest stay, and the
    share of records still without a departure, with the port's label."""
    build = WarehouseBuild(spark, source_dir, warehouse_dir)
    stay = stay_days()
    agg = (build.clean_by_record.where(F.col("i94port").isNotNull())
                .groupBy(F.col("i94port").alias("port_code")).agg(
                    _count("records"), F.count(stay).alias("stays"), F.avg(stay).alias("mean_stay"),
                    F.max(stay).alias("max_stay"), F.count_if(F.col("depdate").isNull()).alias("_open")))
    out = lookup_join(agg, labels_of(build.catalog.df, "i94prtl"), [("port_code", "code")],
                      {"label": "port_name"}, rows=build.catalog.rows)
    return out.select("port_code", "port_name", "records", "stays", "mean_stay", "max_stay",
                      _pct(F.col("_open"), F.col("records")).alias("open_pct"))


def arrivals_by_airport_type(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Arrivals at ports that match an airfield, per airfield type and continent: ports
    matched, arrivals, and share of all matched arrivals."""
    build = WarehouseBuild(spark, source_dir, warehouse_dir)
    per_port = (build.fact_natural.where(F.col("iata_code_i94port").isNotNull())
                     .groupBy(F.col("iata_code_i94port").alias("port_code")).agg(_count()))
    matched = lookup_join(per_port, build.airport, [("port_code", "iata_code")],
                          {"type": "airport_type", "continent": "continent"}, how="inner")
    agg = matched.groupBy("airport_type", "continent").agg(
        F.count(F.lit(1)).alias("ports"), F.sum("arrivals").cast("bigint").alias("arrivals"))
    return with_share(agg, "arrivals", "pct")


# ---- visitors present -------------------------------------------------------------------


def visitors_present_by_state(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Visitors in each state of stay on each day, with the day's arrivals and departures,
    for planning services and capacity. Days run without gaps from the first to the last
    arrival day, and a visitor counts from the day of arrival through that of departure.

    A record adds one to its state on its first day and takes one away after its last, so
    it is never repeated for every day of its stay. Running sums over these daily changes,
    a row per state and day, give the visitors present."""
    fact = WarehouseBuild(spark, source_dir, warehouse_dir).fact_natural
    arrival, departure = F.col("date_id_arrdate"), F.col("date_id_depdate")
    stays = fact.where(arrival.isNotNull() & (departure.isNull() | (departure >= arrival)))

    def change(day: Column, arrivals: int, departures: int) -> Column:
        return F.struct(day.alias("day"), F.lit(arrivals).alias("arrivals"), F.lit(departures).alias("departures"))

    changes = stays.select(F.col("state_code_i94addr").alias("state_code"),
                           F.inline(F.array(change(arrival, 1, 0), change(departure, 0, 1))))
    totals = [F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")]
    daily = materialize(changes.where("day IS NOT NULL").groupBy("state_code", "day").agg(*totals)).df
    first, last = daily.where("arrivals > 0").agg(F.min("day"), F.max("day")).first()

    every_day = F.sequence(F.lit(first).cast("int"), F.lit(last).cast("int"))
    grid = daily.select("state_code").distinct().select("state_code", F.inline(F.transform(every_day, lambda day: change(day, 0, 0))))
    filled = daily.where(F.col("day") <= last).unionByName(grid).groupBy("state_code", "day").agg(*totals)
    so_far = Window.partitionBy("state_code").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    present = F.sum(F.col("arrivals") - F.col("departures")).over(so_far) + F.col("departures")
    return filled.select("state_code", epoch_days_to_date(F.col("day")).alias("date"), "arrivals", "departures",
                         present.alias("present"))
