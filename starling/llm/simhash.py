"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

A fingerprint bit is set if more than half of the text's word shingles have it set in their
hash. To find all pairs of fingerprints within ``max_bits`` differing bits, the 64 bits are
cut into ``max_bits + 1`` blocks: two such fingerprints agree in at least one block. The
fingerprints that share a block's value form a subtree of a binary trie over the remaining
bits, and that subtree is joined with itself: two nodes are traversed together, counting the
bits in which their paths differ, and dropped once these exceed ``max_bits``.

Copies share a fingerprint and enter the join once. A subtree reports the links that keep
its parts connected, not every pair. NULL, empty and white texts have fingerprint zero and
are linked like any other; repeated ids are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from starling.llm.components import connected_components, link_nodes
from starling.llm.tables import hand_back_memory, read_table, store

#: Upper-case ASCII letters to lower case; other bytes stay.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Pairs of trie nodes traversed at once; more are put aside.
FRONTIER = 1 << 20


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text's shingles of ``words`` words, as an unsigned number."""
    from xxhash import xxh64_intdigest

    found = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(words, len(found)) - 1:].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts.tolist(), last)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number, per row."""
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))

    @hand_back_memory
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py(), words) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "bits": bits.view(np.int64)})

    return rows.mapInArrow(mark, T.StructType([rows.schema["doc_id"], T.StructField("bits", T.LongType())]))


def trie_self_join(values: np.ndarray, groups: np.ndarray, max_bits: int) -> np.ndarray:
    """Join each group of ``values`` with itself. Values are unsigned, ascending and distinct
    within their group, and groups ascend. Returns for each value the first position
    connected to it by links of at most ``max_bits`` differing bits."""
    edges = np.append(np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1)), len(values))
    root = np.arange(len(values))
    nodes = edges[:-1], edges[1:]
    # pairs of nodes as positions (start, end, start, end), with the bits that differ so far
    todo = [(63, np.stack([*nodes, *nodes]), np.zeros(len(edges) - 1, np.int8))]
    while todo:
        bit, pairs, differ = todo.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            todo += [(bit, pairs[:, half:], differ[half:]), (bit, pairs[:, :half], differ[:half])]
            continue
        a0, a1, b0, b1 = pairs
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        left, right = a0[single], b0[single]
        near = np.bitwise_count(values[left] ^ values[right]) <= max_bits
        if near.any():
            root = link_nodes(root, left[near], right[near])
        pairs, differ = pairs[:, ~single], differ[~single]
        if bit < 0 or not pairs.shape[1]:
            continue
        zeros = np.concatenate([[0], np.cumsum(1 - ((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64))])
        a0, a1, b0, b1 = pairs
        a, b = a0 + zeros[a1] - zeros[a0], b0 + zeros[b1] - zeros[b0]
        same = a0 == b0
        crossed = differ + 1
        children = np.concatenate([
            np.stack([a0, a, b0, b]), np.stack([a, a1, b, b1]), np.stack([a0, a, b, b1]),
            np.stack([a, a1, b0, b])[:, ~same]], axis=1)
        differ = np.concatenate([differ, differ, crossed, crossed[~same]])
        keep = (children[0] < children[1]) & (children[2] < children[3]) & (differ <= max_bits)
        keep &= (children[0] != children[2]) | (children[1] - children[0] > 1)
        todo.append((bit - 1, children[:, keep], differ[keep]))
    return root


def similar_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between the ids ``first`` of distinct fingerprints ``bits`` that
    connect all fingerprints within ``max_bits`` of each other."""
    edges = [64 * n // (max_bits + 1) for n in range(max_bits + 2)]
    blocks = [F.struct(F.lit(n).alias("block"), F.shiftrightunsigned(F.shiftleft("bits", 64 - end), 64 - end + start)
                       .alias("value")) for n, (start, end) in enumerate(zip(edges[:-1], edges[1:], strict=True))]
    subtrees = distinct.where("first IS NOT NULL").select("first", "bits", F.inline(F.array(*blocks)))

    @hand_back_memory
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[column.to_numpy() for column in batch.columns] for batch in batches]
        if not rows:
            return
        first, bits, block, value = (np.concatenate(x) for x in zip(*rows, strict=True))
        order = np.lexsort((bits := bits.view(np.uint64), value, block))
        first, bits, block, value = first[order], bits[order], block[order], value[order]
        groups = np.cumsum((np.diff(block, prepend=-1) != 0) | (np.diff(value, prepend=-1) != 0))
        root = trie_self_join(bits, groups, max_bits)
        linked = root != np.arange(len(root))
        yield pa.RecordBatch.from_pydict({"a": first[linked], "b": first[root[linked]]})

    kind = distinct.schema["first"].dataType
    return subtrees.repartition("block", "value").mapInArrow(
        join, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def near_duplicates(docs: DataFrame, words: int, max_bits: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    id reachable over links of at most ``max_bits`` differing bits, for every row of ``docs``.

    Ids are integers. A NULL id takes the component of the rows with its fingerprint."""
    marked = store(fingerprints(docs, words, id_col, text_col), "fingerprints")
    distinct = store(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprints")
    components = connected_components(similar_fingerprints(distinct, max_bits))
    known = store(distinct.join(components, F.col("first") == F.col("node"), "left").select(
        "bits", F.coalesce("component", "first").alias("component_id")), "fingerprints")
    return marked.join(known, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by four-word shingles and four bits."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4, max_bits=4)
