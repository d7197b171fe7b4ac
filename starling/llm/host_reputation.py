"""URL filter by host reputation.

Labelled outcomes of pages give each host a share of bad pages. Few pages say little, so a
host's share is shrunk towards that of its registered domain, the domain's towards that of
its suffix, and the suffix's towards the overall share, each through a beta prior whose
strength is estimated from how much the groups differ. A host is blocked if the lower bound
of its posterior exceeds a limit. Site rules come first: the longest that fits decides.

A url that is NULL or lacks ``://`` has an empty host and path, and counts under that host.
Hosts without outcomes take the share of their domain. Rows with equal ids each count.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starling.llm.tables import read_table, store

#: Public suffixes of two labels; all others have one.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "gov.uk", "org.uk")
#: Strength of a prior, in pages: least and most.
WEAKEST, STRONGEST = 1.0, 1e4


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a url."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, n), F.lit("")) for n in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of ``rules`` that fits, and its verdict; NULL if none does. A rule is a
    host, which includes its subdomains, and the start of a path."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        site, slash, start = text.partition("/")
        fits = ((host == site) | F.endswith(host, F.lit(f".{site}"))) & F.startswith(path, F.lit(slash + start))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _prior_strength(groups: DataFrame) -> tuple[float, float]:
    """Overall share of bad pages in ``groups(n, bad)``, and the strength of a beta prior that
    explains how the groups' shares scatter around it."""
    known = groups.where("n > 0")
    sums = known.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("groups"),
                     F.sum(F.col("n") * F.col("n")).alias("squares"),
                     F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("scatter")).first()
    if not sums["n"]:
        return 0.5, WEAKEST
    share = sums["bad"] / sums["n"]
    chance, free = share * (1 - share), sums["groups"] - 1
    beyond = sums["scatter"] - sums["n"] * share**2 - free * chance
    alike = chance * (sums["n"] - sums["squares"] / sums["n"] - free)
    strength = alike / beyond - 1 if beyond > 0 else STRONGEST
    return share, min(max(strength, WEAKEST), STRONGEST)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Reputation of every host of ``outcomes(host, bad)``, where ``bad`` is 1, 0 or NULL:
    ``host``, ``pages`` (with an outcome), ``bad_share`` (posterior mean) and ``deviation``."""
    labels = F.split(F.regexp_replace("host", r":\d*$", ""), r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - n + 1), n), ".")
    is_long = last(2).isin(*LONG_SUFFIXES)
    hosts = store(outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
                  .select("host", "n", "bad", F.when(is_long, last(3)).otherwise(last(2)).alias("domain"),
                          F.when(is_long, last(2)).otherwise(last(1)).alias("suffix")), "hosts")
    add = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = store(hosts.groupBy("domain", "suffix").agg(*add), "hosts")
    suffixes = domains.groupBy("suffix").agg(*add)

    share, strength = _prior_strength(suffixes)
    suffixes = suffixes.select("suffix", ((F.col("bad") + share * strength) / (F.col("n") + strength)).alias("prior"))
    _, strength = _prior_strength(domains)
    domains = store(domains.join(suffixes, "suffix").select(
        "domain", ((F.col("bad") + F.col("prior") * strength) / (F.col("n") + strength)).alias("prior")), "hosts")
    _, strength = _prior_strength(hosts)
    mean = (F.col("bad") + F.col("prior") * strength) / (F.col("n") + strength)
    return hosts.join(domains, "domain").select(
        "host", F.col("n").alias("pages"), mean.alias("bad_share"),
        F.sqrt(mean * (1 - mean) / (F.col("n") + strength + 1)).alias("deviation"))


def judge_urls(pages: DataFrame, rules: dict[str, str], limit: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """Verdict on every row of ``pages(page_id, url, bad)``: ``page_id``, ``host``, ``path``,
    ``rule``, ``verdict`` (allow or block), and the host's ``pages`` and ``bad_share``."""
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"), "bad")
    known = store(host_reputation(split), "hosts").withColumnRenamed("host", "_host")
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    blocked = F.col("bad_share") - deviations * F.col("deviation") > limit
    return split.join(known, F.col("host") == F.col("_host"), "left").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(blocked, "block").otherwise("allow")).alias("verdict"), "pages", "bad_share")


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all pages. A page's outcome is the label of the document that the number in
    its path names: bad if it is of low quality or toxic."""
    pages, labels = (read_table(spark, folder, name) for name in ("pages", "labels"))
    _, path = split_url(F.col("url"))
    document = F.expr("try_cast(_number AS bigint)")
    bad = F.greatest(1 - F.col("quality"), F.col("toxic")).alias("bad")
    outcomes = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_document")).agg(F.max(bad).alias("bad"))
    numbered = pages.select("page_id", "url", F.regexp_extract(path, r"/(\d+)", 1).alias("_number"))
    labelled = numbered.withColumn("_number", document).join(outcomes, F.col("_number") == F.col("_document"), "left")
    return judge_urls(labelled, {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
                                 "org/fr/": "allow"})
