"""Quality rules for documents, judged one by one and by the site they come from.

Words are runs of characters other than ASCII white space. A document that breaks a base rule
(too short, or too much of it said twice) goes. The other rules are too noisy to drop a single
document, but a site that breaks one of them again and again is a bad source. So the share of a
site's documents that break a rule is shrunk towards the share over all sites, through a beta
prior whose strength is estimated from how much sites differ, and a site goes if any of its
shrunk shares passes a limit. A site with few documents thus stays near the overall share.

NULL and empty texts have no words and break the base rules. Documents with a NULL site form a
site of their own. Rows with equal ids each count, and an empty table gives an empty result. Very
long texts are counted whole; each takes some 30 times its size in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from starling.llm.tables import hand_back_memory, read_table, store, text_slices
from starling.operators.joins import lookup_join

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Bytes that begin a character in UTF-8.
CHARACTER = np.arange(256) & 0xC0 != 0x80
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: A document that breaks one of these goes.
BASE_RULES = {
    "short": "n_words < 50",
    "repeats": "100 * n_repeat_words > 50 * n_words",
}
#: Sites that often break one of these, or a base rule, go.
SITE_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "word length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "repeated lines": "20 * n_dup_lines > n_words",
}
#: Strength of a prior, in documents: least and most. The least lets no site go for a few of them.
WEAKEST, STRONGEST = 10.0, 1e4


def _pieces(data: np.ndarray, left_out: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number equal pieces alike. A piece holds the bytes from its start to the next, without
    those ``left_out``."""
    before = np.concatenate([[0], np.cumsum(~left_out)])
    offsets = before[np.append(starts, len(data))].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[~left_out])]
    return _number(pa.Array.from_buffers(pa.binary(), len(starts), buffers))


def _number(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def count_texts(texts: pa.Array) -> list[np.ndarray]:
    """``COUNTS`` of each text."""
    texts = pa.compute.fill_null(texts, "")
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
    edges, rows = edges - edges[0], len(texts)

    def per_text(found: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(found)])[edges])

    space = SPACE[data]
    starts = ~space
    starts[1:] &= space[:-1]
    first = edges[:-1][edges[:-1] < edges[1:]]
    starts[first] = ~space[first]
    n_words = per_text(starts)
    owner = np.repeat(np.arange(rows), n_words)
    words = _pieces(data, space, np.flatnonzero(starts))

    repeated = np.zeros(len(words), bool)
    at = np.flatnonzero(owner[:-2] == owner[2:])
    if len(at):
        window = words[at]
        for other, base in ((words[at + 1], len(words)), (words[at + 2], len(words)), (owner[at], rows)):
            window = _number(pa.array(window * base + other))
        at = at[np.bincount(window)[window] > 1]
        for n in range(3):
            repeated[at + n] = True

    breaks = data == ord("\n")
    # a text's empty last line comes before the next text's first
    begin = np.concatenate([np.flatnonzero(breaks) + 1, edges[:-1]])
    order = np.argsort(begin, kind="stable")
    begin, of = begin[order], np.concatenate([np.repeat(np.arange(rows), per_text(breaks)), np.arange(rows)])[order]
    lettered = np.diff(np.concatenate([[0], np.cumsum(starts)])[np.append(begin, len(data))]) > 0
    lines = (_pieces(data, breaks, begin) * rows + of)[lettered]
    distinct = np.bincount(np.unique(lines) % rows, minlength=rows)
    return [n_words, per_text(~space & CHARACTER[data]), per_text(SYMBOL[data]),
            np.bincount(of[lettered], minlength=rows) - distinct, np.bincount(owner[repeated], minlength=rows)]


def count_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """``doc_id``, ``site`` and the ``COUNTS`` of every row."""
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{site_col}`").alias("site"),
                       F.col(f"`{text_col}`").alias("text"))

    @hand_back_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in text_slices(batch["text"]):
                part = batch.slice(start, length)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["site"], *map(pa.array, count_texts(part["text"]))],
                                                 names=["doc_id", "site", *COUNTS])

    return rows.mapInArrow(count, T.StructType([rows.schema["doc_id"], rows.schema["site"],
                                                *[T.StructField(name, T.LongType()) for name in COUNTS]]))


def shrunk_rates(failures: DataFrame) -> DataFrame:
    """``rate`` for every row of ``failures(rule, site, n, failed)``: the share that failed, shrunk
    towards the rule's share over all sites. The more the sites' shares scatter beyond chance,
    the weaker is the prior that pulls them together."""
    n, failed = F.col("n").cast("double"), F.col("failed").cast("double")
    sums = failures.groupBy("rule").agg(
        F.sum(n).alias("all"), (F.sum(failed) / F.sum(n)).alias("share"), F.sum(n * n).alias("squares"),
        (F.count("*") - 1).alias("free"), F.sum(failed * failed / n).alias("scatter"))
    chance = F.col("share") * (1 - F.col("share"))
    beyond = F.col("scatter") - F.col("all") * F.col("share") ** 2 - F.col("free") * chance
    alike = chance * (F.col("all") - F.col("squares") / F.col("all") - F.col("free"))
    strength = F.when(beyond > 0, F.greatest(F.lit(WEAKEST), F.least(F.lit(STRONGEST), F.try_divide(alike, beyond) - 1)))
    priors = sums.select("rule", "share", F.coalesce(strength, F.lit(STRONGEST)).alias("strength"))
    return failures.join(F.broadcast(priors), "rule").withColumn(  # one row per rule
        "rate", (failed + F.col("share") * F.col("strength")) / (n + F.col("strength")))


def judge_documents(counts: DataFrame, base_rules: dict[str, str] = BASE_RULES,
                    site_rules: dict[str, str] = SITE_RULES, limit: float = 0.5) -> DataFrame:
    """``counts`` with ``base_failed``, ``kept`` and ``site_rate``, the largest of the site's
    shrunk shares of documents that break a rule. ``counts`` must be stored, as it is read twice."""
    rules = base_rules | site_rules
    broken = F.array(*[F.count_if(F.expr(rule)) for rule in rules.values()])
    sites = counts.groupBy("site").agg(F.count("*").alias("n"), broken.alias("broken"))
    failures = store(sites.select("site", "n", F.posexplode("broken").alias("rule", "failed")), "sites")
    rates = shrunk_rates(failures).groupBy("site").agg(F.max("rate").alias("site_rate"))
    judged = lookup_join(counts, rates, [("site", "site")], ["site_rate"], null_safe=True, rows=failures.count())
    base_failed = F.expr(" OR ".join(f"({rule})" for rule in base_rules.values()))
    return judged.withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("site_rate") <= limit))


def rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document, with its source as its site."""
    counts = store(count_documents(read_table(spark, folder, "documents")), "counts")
    return judge_documents(counts).select("doc_id", *COUNTS, "base_failed", "kept", "site_rate")
