"""Code-label catalog jobs: parse, store, country lookup, decoding and unlisted codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from starling.operators.joins import broadcast_if_small, lookup_join
from starling.plans.model import WarehouseBuild
from starling.session import scratch_folder
from starling.sources.labels import labels_of, parse_label_lines
from starling.sources.sinks import read_parquet, write_parquet
from starling.sources.tables import read_source

#: State code whose label stands for every state code missing from the list.
OTHER_STATE_CODE = "99"


def parse_label_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(format, code, label)`` for every value block of the format file, plus the visa
    classes."""
    return parse_label_lines(read_source(spark, source_dir, "code_label_lines"))


def ingest_label_catalog(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the format file into a stored catalog table (replacing an earlier copy) and
    return the catalog as read back."""
    folder = output_dir or scratch_folder(spark, "catalog")
    write_parquet(parse_label_catalog(spark, source_dir).coalesce(1), folder, "label_catalog")
    return read_parquet(spark, folder, "label_catalog")


def country_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer country code -> title-cased country name."""
    return WarehouseBuild(spark, source_dir).countries


def state_names(arrivals: DataFrame, catalog: DataFrame, rows: int, code_col: str,
                name_col: str = "state_name") -> DataFrame:
    """Add the state label of ``code_col``; a non-NULL code missing from the list takes
    the label of the catch-all code instead."""
    states = labels_of(catalog, "i94addrl")
    df = lookup_join(arrivals, states, [(code_col, "code")], {"label": "_own"}, rows=rows)
    df = df.withColumn("_fallback", F.when(F.col(code_col).isNotNull() & F.col("_own").isNull(),
                                           F.lit(OTHER_STATE_CODE)))
    fallback = lookup_join(df, states, [("_fallback", "code")], {"label": "_other"}, rows=rows)
    return fallback.withColumn(name_col, F.coalesce("_own", "_other")).drop("_own", "_other", "_fallback")


def decode_labels_df(build: WarehouseBuild) -> DataFrame:
    """Readable labels for each cleaned arrival: port, mode, state of stay (catch-all for
    unlisted codes), visa class and residence country. Codes match exactly; every lookup
    is a size-checked broadcast of a small catalog slice."""
    cat, rows = build.catalog.df, build.catalog.rows
    df = build.clean_by_record.select("cicid", "i94port", F.col("i94mode").cast("string").alias("_mode"),
                            "i94addr", F.col("i94visa").cast("string").alias("_visa"), "i94res")
    df = lookup_join(df, labels_of(cat, "i94prtl"), [("i94port", "code")], {"label": "port_name"}, rows=rows)
    df = lookup_join(df, labels_of(cat, "i94model"), [("_mode", "code")], {"label": "mode_name"}, rows=rows)
    df = state_names(df, cat, rows, "i94addr")
    df = lookup_join(df, labels_of(cat, "i94visa"), [("_visa", "code")], {"label": "visa_name"}, rows=rows)
    df = lookup_join(df, build.countries, [("i94res", "country_code")],
                     {"country_name": "residence_country"}, rows=rows)
    return df.select("cicid", "port_name", "mode_name", "state_name", "visa_name", "residence_country")


def decode_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned arrivals with readable labels, keyed by record id."""
    return decode_labels_df(WarehouseBuild(spark, source_dir))


def unlisted_codes_report_df(build: WarehouseBuild) -> DataFrame:
    """Codes used by cleaned arrivals but absent from their label list, with the number
    of rows using each. Numbers compare as decimal text without leading zeros.

    Arrival codes are aggregated first (map-side combine), so only one row per distinct
    code meets the small catalog slice in an anti join."""
    cat, rows = build.catalog.df, build.catalog.rows
    ports, states = labels_of(cat, "i94prtl").select("code"), labels_of(cat, "i94addrl").select("code")
    countries = build.countries.select(F.col("country_code").cast("string").alias("code"))
    kinds = {"port": ("i94port", ports), "state": ("i94addr", states), "residence": ("i94res", countries),
             "citizenship": ("i94cit", countries)}
    codes = F.array(*[F.struct(F.lit(kind).alias("code_kind"), F.col(column).cast("string").alias("code"))
                      for kind, (column, _) in kinds.items()])
    used = (build.clean_by_record.select(F.inline(codes)).where(F.col("code").isNotNull())
                 .groupBy("code_kind", "code").agg(F.count(F.lit(1)).alias("records")))
    listed = reduce(DataFrame.unionByName, [known.select(F.lit(kind).alias("code_kind"), "code")
                                            for kind, (_, known) in kinds.items()]).distinct()
    return used.join(broadcast_if_small(listed, 2 * rows), ["code_kind", "code"], "left_anti")


def unlisted_codes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Port, state, residence and citizenship codes missing from the label lists."""
    return unlisted_codes_report_df(WarehouseBuild(spark, source_dir))
