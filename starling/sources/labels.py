"""Code-label catalog from a statistical-package format file.

The format file holds ``value NAME`` blocks, one ``code = 'label'`` entry per line,
each block ending at the first ``;``; ``/* ... */`` comments may appear anywhere,
also across lines and inside blocks. The parser is a Spark job over ordered lines:

1. the comment state at the start of each line comes from the last comment marker on
   earlier lines (a running ``last`` over a window ordered by line number),
2. comments are cut out per line,
3. block membership comes from a running count of ``;`` lines compared with the count
   at the block's ``value`` line,
4. entry lines are split at their single ``=``; the later line wins for a repeated code.

Windows are partitioned by source file, so many files parse in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

# Visa classes, which the format file only names in a comment.
VISA_CLASSES = (("1", "Business"), ("2", "Pleasure"), ("3", "Student"))

_BLOCK_START = r"(?i)^\s*value\s+(\$?[A-Za-z0-9_]+)"
_COMMENT = r"(?s)/\*.*?(\*/|$)"
_TRIM = " \r\n"


def parse_label_lines(lines: DataFrame, line_no: str = "line_no", line: str = "line",
                      source: str | None = None, with_visa: bool = True) -> DataFrame:
    """Parse ordered format-file lines into ``(format, code, label)``.

    ``lines`` has one row per line with its number; ``source`` optionally names a column
    that tells files apart. Codes stay text (``060`` stays ``060``); labels keep case.
    """
    src = F.col(source) if source else F.lit("")
    df = lines.select(src.alias("_src"), F.col(line_no).alias("_no"), F.col(line).alias("_raw"))
    ordered = Window.partitionBy("_src").orderBy("_no")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    markers = F.regexp_extract_all(F.col("_raw"), F.lit(r"(/\*|\*/)"), 1)
    df = df.withColumn("_last_marker", F.get(markers, F.size(markers) - 1))
    opened = F.coalesce(F.last("_last_marker", ignorenulls=True).over(before) == F.lit("/*"),
                        F.lit(False))
    text = F.when(opened, F.concat(F.lit("/*"), F.col("_raw"))).otherwise(F.col("_raw"))
    df = df.withColumn("_text", F.regexp_replace(text, _COMMENT, ""))

    df = (df.withColumn("_semi", F.col("_text").contains(";").cast("int"))
            .withColumn("_name", F.nullif(F.regexp_extract("_text", _BLOCK_START, 1), F.lit(""))))
    df = df.withColumn("_semis_before", F.coalesce(F.sum("_semi").over(before), F.lit(0)))
    df = (df.withColumn("_block", F.last("_name", ignorenulls=True).over(upto))
            .withColumn("_block_semis",
                        F.last(F.when(F.col("_name").isNotNull(), F.col("_semis_before")),
                               ignorenulls=True).over(upto)))
    in_block = F.col("_block").isNotNull() & (F.col("_semis_before") == F.col("_block_semis"))

    body = F.when(F.col("_name").isNotNull(),
                  F.regexp_replace("_text", _BLOCK_START, "")).otherwise(F.col("_text"))
    body = F.translate(F.substring_index(body, ";", 1), "\t'", "")
    sides = F.split(body, "=")
    entries = (df.where(in_block)
                 .select("_src", "_no", F.regexp_replace("_block", r"^\$", "").alias("format"),
                         sides.alias("_sides"))
                 .where(F.size("_sides") == 2)
                 .select("_src", "_no", "format",
                         F.trim(F.get("_sides", 0), F.lit(_TRIM)).alias("code"),
                         F.trim(F.get("_sides", 1), F.lit(_TRIM)).alias("label")))
    latest = Window.partitionBy("format", "code").orderBy(F.desc("_src"), F.desc("_no"))
    catalog = (entries.withColumn("_rank", F.row_number().over(latest))
                      .where("_rank = 1").select("format", "code", "label"))
    if with_visa:
        spark = lines.sparkSession
        visa = spark.createDataFrame([("i94visa", c, l) for c, l in VISA_CLASSES],
                                     "format string, code string, label string")
        catalog = catalog.unionByName(visa)
    return catalog


def read_label_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read format files as ordered lines ``(source, line_no, line)``: one task per file,
    lines numbered from 1 (CR and CRLF endings both work)."""
    files = spark.read.text(paths, wholetext=True).withColumn("source", F.input_file_name())
    return files.select(
        "source",
        F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"),
    ).select("source", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def country_lookup_df(catalog: DataFrame) -> DataFrame:
    """Country codes as integers with title-cased names; non-integer codes are dropped.
    One row per code (if two texts read as the same number, the smaller text wins)."""
    from starling.functions.text import title_case

    rows = (catalog.where(F.col("format") == "i94cntyl")
                   .select(F.col("code").try_cast("int").alias("country_code"),
                           title_case(F.col("label")).alias("country_name"), "code")
                   .where(F.col("country_code").isNotNull()))
    best = F.min(F.struct("code", "country_name"))
    return (rows.groupBy("country_code").agg(best.alias("_b"))
                .select("country_code", F.col("_b.country_name").alias("country_name")))


def labels_of(catalog: DataFrame, fmt: str, code_name: str = "code",
              label_name: str = "label") -> DataFrame:
    """The ``(code, label)`` pairs of one format."""
    return (catalog.where(F.col("format") == fmt)
                   .select(F.col("code").alias(code_name), F.col("label").alias(label_name)))
