"""Licence scan by canonical digests.

Texts are brought into a canonical form: lower case, without lines of copyright, with
equivalent spellings made one, and with single spaces for punctuation and white space. The
digest of the whole form is then looked up among those of known licence texts. Every line of
a document is looked up as a text of its own too, which finds notices within documents.

NULL and empty texts have the digest of the empty text and match no licence. Rows are never
merged or dropped, so repeated ids stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starling.llm.licence_texts import LICENCE_DIGESTS, LICENCE_TEXTS
from starling.llm.tables import read_table

#: A line of copyright names holders and years, which differ from copy to copy.
COPYRIGHT_LINE = r"^\W*(copyright\b.*(\d{4}|\(c\)|©)|\(c\)|©|all rights reserved).*"
#: Spellings that count as the one before them.
SPELLINGS = {
    "license": "licence", "licensed": "licenced", "sublicense": "sublicence", "noninfringement": "non infringement",
    "merchantability": "merchantibility", "and": "&", "https": "http", "organization": "organisation",
    "favor": "favour", "acknowledgment": "acknowledgement", "while": "whilst", "percent": "per cent",
}


def canonical_line(line: Column) -> Column:
    """One line in canonical form, empty if it is a line of copyright."""
    line = F.regexp_replace(F.lower(line), COPYRIGHT_LINE, "")
    line = F.regexp_replace(F.replace(line, F.lit("&"), F.lit(" & ")), r"[^\p{L}\p{N}&]+", " ")
    line = F.concat(F.lit(" "), F.trim(line), F.lit(" "))
    for one, other in SPELLINGS.items():
        line = F.replace(line, F.lit(f" {other} "), F.lit(f" {one} "))
    return F.trim(line)


def canonical_lines(text: Column) -> Column:
    """A text's lines in canonical form, without empty ones."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), canonical_line)
    return F.filter(lines, lambda line: line != "")


def digest(lines: Column) -> Column:
    """Digest of a text given by its canonical lines, however these are broken."""
    return F.sha2(F.array_join(lines, " "), 256)


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] = LICENCE_TEXTS,
                   digests: list[tuple[str, str]] = LICENCE_DIGESTS) -> DataFrame:
    """``digest`` and ``licence`` of known licence texts, given as such or by their digests."""
    table = spark.createDataFrame(texts, "licence string, text string").select(
        digest(canonical_lines(F.col("text"))).alias("digest"), "licence")
    known = table.unionByName(spark.createDataFrame(digests, "licence string, digest string"))
    return known.groupBy("digest").agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: ``doc_id``, the ``digest`` of its whole text, the ``licence``
    whose text that is, and the ``notices``, licences found as single lines, in order of name.

    ``known(digest, licence)`` is a list of licences, small enough to send to every task."""
    lines = canonical_lines(F.col(f"`{text_col}`"))
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), lines.alias("lines"))
    single = rows.where("doc_id IS NOT NULL").select("doc_id", F.explode("lines").alias("line")).select(
        "doc_id", digest(F.array("line")).alias("digest"))
    notices = single.join(F.broadcast(known), "digest").groupBy(F.col("doc_id").alias("_id")).agg(
        F.array_sort(F.collect_set("licence")).alias("notices"))
    whole = rows.select("doc_id", digest(F.col("lines")).alias("digest")).join(F.broadcast(known), "digest", "left")
    return whole.join(notices, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "digest", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents."""
    return find_licences(read_table(spark, folder, "documents"), known_licences(spark))
