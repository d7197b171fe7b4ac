"""A manifest that proves which rows a table of documents held: a hash tree over all of them.

Every row is a leaf. The leaves of a source, in the order of their ids, form a tree in which
three neighbours at a time are hashed into one. The roots of the sources, in the order of their
names, form one more tree in the same way, whose root stands for the whole table.

The levels built are kept as node rows, each with its parent and with the siblings on either
side. To check a leaf, a recursive query climbs from it along these links, takes the siblings
it passes, and folds its own hash with them. An unchanged leaf arrives at the root, any other
does not. Upper levels are few rows, each met by very many leaves, so they are climbed with a
broadcast join; lower levels are joined by their keys.

Hashes are SHA-256, over the lowercase hex text of the hashes below. NULL fields have a mark of
their own, so that they differ from empty ones. NULL ids and sources come first. Rows with equal
ids are leaves of their own, ordered by their hash. An empty table has no leaves and no root.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starling.llm.tables import read_table, store
from starling.operators.joins import lookup_join
from starling.operators.keys import Sized, dense_ids, materialize

#: Neighbours hashed into one node.
RUN = 3
#: A node's key is its level times this, plus the place of its first leaf.
LEVEL = 1 << 48
#: Level of the roots of sources: higher than any tree within a source can grow.
TOP = 64
#: Most node rows that are broadcast.
UPPER_NODES = 50_000

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT leaf, node, step, siblings, hash FROM {start}
  UNION ALL
  SELECT climb.leaf, nodes.parent, climb.step + 1, concat(nodes.before, nodes.after),
         unhex(sha2(lower(hex(concat(nodes.before, climb.hash, nodes.after))), 256))
  FROM climb JOIN {nodes} AS nodes ON climb.node = nodes.node)
SELECT * FROM climb LIMIT ALL
"""


def digest(text: Column) -> Column:
    """SHA-256 as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def as_text(hashes: Column) -> Column:
    """Lowercase hex text of one or more hashes."""
    return F.lower(F.hex(hashes))


def leaf_hash(*fields: Column) -> Column:
    """Hash of a row: each field as its length in bytes, a colon and its value, or ``-`` for NULL."""
    texts = [field.cast("string") for field in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]))


def build_level(nodes: DataFrame, level: int) -> DataFrame:
    """Hash the runs of one level. ``nodes(tree, size, place, node, hash)`` are numbered from 0
    in their tree, which is named by its first leaf and has ``size`` nodes at this level.

    Returns every node with its ``parent`` and the hashes ``before`` and ``after`` it in its run.
    The first node of each run also has the parent's own ``hash``, for the level above."""
    def joined(start: Column, end: Column) -> Column:
        hashes = [F.when((start <= n) & (F.lit(n) < end), F.get("run", F.lit(n))["hash"]) for n in range(RUN)]
        return F.concat(*[F.coalesce(one, F.lit(b"")) for one in hashes])

    runs = nodes.groupBy("tree", "size", F.floor(F.col("place") / RUN).alias("place")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), "node", "hash"))).alias("run"))
    size, at = F.ceil(F.col("size") / RUN), F.col("at")
    # the root of a source is a leaf of the topmost tree
    above = F.when((size == 1) & F.lit(level < TOP), TOP).otherwise(level + 1).cast("long")
    runs = runs.select("tree", size.alias("size"), "place", "run", (above * LEVEL + F.col("tree") + F.col("place")).alias("parent"),
                       digest(as_text(joined(F.lit(0), F.size("run")))).alias("hash"))
    return runs.select("*", F.posexplode("run").alias("at", "one")).select(
        F.col("one.node").alias("node"), "parent", joined(F.lit(0), at).alias("before"),
        joined(at + 1, F.size("run")).alias("after"), "tree", "size", "place", F.when(at == 0, F.col("hash")).alias("hash"))


def build_trees(nodes: DataFrame, level: int) -> tuple[list[tuple[DataFrame, int, int]], DataFrame]:
    """Build every tree of ``nodes`` up to its root. Returns each level as its node rows, their
    number and its lowest key, and the roots as ``tree``, ``node``, ``hash``."""
    levels, roots, root = [], nodes.where("size = 1").select("tree", "node", "hash"), F.col("size") == 1
    nodes = nodes.where(~root)
    while count := nodes.count():
        built = store(build_level(nodes, level), "nodes")
        levels.append((built, count, level * LEVEL))
        above = built.where("hash IS NOT NULL").select("tree", "size", "place", F.col("parent").alias("node"), "hash")
        roots = roots.unionAll(above.where(root).select("tree", "node", "hash"))
        nodes, level = above.where(~root), level + 1
    return levels, store(roots, "roots")


@dataclass
class Manifest:
    """The hash trees over a table."""

    #: ``leaf`` (its place in the order of the table), ``node``, ``tree`` and the table's columns.
    leaves: DataFrame
    #: ``tree`` and ``subroot`` of each source, and the number of sources.
    sources: Sized
    #: Node rows of each level, their number and their lowest key, upwards.
    levels: list[tuple[DataFrame, int, int]]
    #: Key and hash of the root; none for an empty table.
    root: tuple[int, bytes] | None


def build_manifest(rows: DataFrame) -> Manifest:
    """Build the trees over ``rows(source, doc_id, hash, ...)``, a stored table with a row for
    each leaf."""
    # equal rows are told apart, so that many of them need not be sorted in one task
    placed = dense_ids(rows.withColumn("_row", F.monotonically_increasing_id()), ["source", "doc_id", "hash", "_row"], "leaf", -1)
    sources = materialize(placed.df.groupBy("source").agg(F.min("leaf").alias("tree"), F.count("*").alias("size")))
    leaves = lookup_join(placed.df.drop("_row"), sources.df, [("source", "source")], ["tree", "size"], null_safe=True,
                         rows=sources.rows)
    leaves = leaves.withColumn("node", F.when(F.col("size") == 1, TOP).otherwise(0).cast("long") * LEVEL + F.col("leaf"))
    place = (F.col("leaf") - F.col("tree")).alias("place")
    levels, subroots = build_trees(leaves.select("tree", "size", place, "node", "hash"), 0)

    tops = dense_ids(subroots, ["tree"], "place", -1)
    top_levels, root = build_trees(
        tops.df.select(F.lit(0).cast("long").alias("tree"), F.lit(tops.rows).cast("long").alias("size"), "place", "node", "hash"), TOP)
    root = root.first()
    return Manifest(leaves.drop("size"), Sized(subroots.select("tree", F.col("hash").alias("subroot")), sources.rows),
                    levels + top_levels, root and (root["node"], bytes(root["hash"])))


def climb_trees(leaves: DataFrame, levels: list[tuple[DataFrame, int, int]]) -> DataFrame:
    """Climb from every row of ``leaves(leaf, node, hash)`` to the root. Returns a row for each
    node on the way: ``leaf``, ``node``, ``step``, the ``siblings`` passed and the ``hash`` folded
    so far."""
    def climb(start: DataFrame, part: list[tuple[DataFrame, int, int]], upper: bool) -> DataFrame:
        nodes = reduce(DataFrame.unionAll, [rows.select("node", "parent", "before", "after") for rows, _, _ in part])
        return start.sparkSession.sql(CLIMB, start=start, nodes=F.broadcast(nodes) if upper else nodes)

    cut = len(levels)
    while cut and sum(count for _, count, _ in levels[cut - 1:]) <= UPPER_NODES:
        cut -= 1
    rows = leaves.select("leaf", "node", F.lit(0).alias("step"), F.lit(None).cast("binary").alias("siblings"), "hash")
    if cut:
        lower, edge = store(climb(rows, levels[:cut], upper=False), "climb"), levels[cut][2]
        return lower.where(F.col("node") < edge).unionAll(climb(lower.where(F.col("node") >= edge), levels[cut:], upper=True))
    return climb(rows, levels, upper=True) if levels else rows


def check_leaves(manifest: Manifest, hash_col: str) -> DataFrame:
    """For every leaf the hash of its ``proof``, that is of all siblings up to the root, and the
    ``folded`` root at which the hash in ``hash_col`` arrives with them."""
    start = manifest.leaves.select("leaf", "node", F.col(hash_col).alias("hash"))
    top = manifest.root[0] if manifest.root else None
    steps = climb_trees(start, manifest.levels).select(
        "leaf", F.struct("step", "siblings").alias("passed"), F.when(F.col("node") == top, F.col("hash")).alias("folded"))
    proof = F.array_join(F.transform(F.array_sort(F.collect_list("passed")), lambda one: as_text(one["siblings"])), "")
    return steps.groupBy("leaf").agg(digest(proof).alias("proof"), F.max("folded").alias("folded"))


def manifest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the manifest of all documents, then check it against a copy in which about half of
    the texts have lost their line breaks."""
    docs = read_table(spark, folder, "documents")
    whole = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    joined = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    manifest = build_manifest(store(docs.select(
        "source", "doc_id", leaf_hash(*whole).alias("hash"), leaf_hash(*whole[:-1], joined).alias("found")), "leaves"))
    checked = store(check_leaves(manifest, "found"), "proofs")
    leaves = lookup_join(manifest.leaves, manifest.sources.df, [("tree", "tree")], ["subroot"], rows=manifest.sources.rows)
    root = F.lit(manifest.root[1] if manifest.root else None).cast("binary")
    return leaves.join(checked, "leaf").select(
        "doc_id", as_text(F.col("hash")).alias("leaf"), as_text(F.col("subroot")).alias("subroot"), as_text(root).alias("root"),
        as_text(F.col("proof")).alias("proof_sha256"), as_text(F.col("folded")).alias("folded_root"),
        (F.col("folded") == root).alias("verified"))
