"""Byte-level BPE encoding and decoding of whole texts.

Spark splits each text into pieces and folds the ranked merges over the bytes of each
distinct piece. Pieces that are frequent in a sample of the texts are encoded once, and every
task knows their ids. A task meets the others again and again as well, so it lists each one
once, in a row ahead of the documents that use it; documents carry positions in that list. The
rows stay in their partition and order throughout, so no text is shuffled.

Decoded bytes are held as strings of ISO-8859-1 characters until they are joined. A merge
step joins all places of the lowest-ranked pair at once, left to right, so a
long run of one character takes few steps.

NULL texts count as empty and have no ids. Rows are never merged or dropped, so repeated ids
stay repeated.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from starling.llm.tables import gather_lists, hand_back_memory, read_table, return_memory, store, tokenizer_file

#: White space of the split pattern, as Unicode has it.
SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + SPACE + r"\p{L}\p{N}]+"
                 r"|[" + SPACE + r"]+(?![^" + SPACE + r"])|[" + SPACE + r"]+")

#: Slots of the rank map, a prime; most are empty, so most pairs without a merge end there.
SLOTS = 262_139
#: Pieces in one row of the list of distinct pieces.
LISTED = 4096
#: Documents handled at once.
PORTION = 500
#: Distinct pieces that a task remembers before it starts a new list.
REMEMBERED = 500_000
#: Frequent pieces that all tasks know, and the share of documents in which they are counted.
FREQUENT, SAMPLED = 200_000, 1 / 32


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of each byte string in a file of lines ``base64 rank``."""
    with Path(path).open("rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def merge_ranks(ranks: dict[bytes, int]) -> dict[tuple[int, int], int]:
    """For each pair of tokens that merge, the token they make. A longer token is made of the
    two parts that merges of lower rank leave of it."""
    merges = {}
    for token, rank in ranks.items():
        parts = [token[at:at + 1] for at in range(len(token))]
        while len(parts) > 2:
            found = [ranks.get(a + b, rank) for a, b in zip(parts[:-1], parts[1:], strict=True)]
            if (lowest := min(found)) >= rank:
                break
            at = found.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            merges[ranks[parts[0]], ranks[parts[1]]] = rank
    return merges


class RankMap:
    """A vocabulary of ranked byte strings as literals for Spark expressions. It ranks every
    single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        slots: list[dict[int, int] | None] = [None] * SLOTS
        for (left, right), rank in merge_ranks(ranks).items():
            key = (left << 32) + right
            slots[key % SLOTS] = (slots[key % SLOTS] or {}) | {key: rank}
        pieces = [""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            pieces[rank] = token.decode("latin-1")
        self._slots = F.from_json(F.lit(json.dumps(slots)), "array<map<string,bigint>>").cast("array<map<bigint,bigint>>")
        self._pieces = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
        packed = [token.to_bytes(4, "little").decode("latin-1") for token in range(len(pieces))]
        self._packed = F.from_json(F.lit(json.dumps(packed)), "array<string>")
        self._bytes = F.from_json(F.lit(json.dumps([ranks[bytes([byte])] for byte in range(256)])), "array<bigint>")

    def _merged(self, left: Column, right: Column) -> Column:
        """Token that two neighbours make, NULL if none. It is also the rank of their merge."""
        key = F.shiftleft(left, 32) + right
        return F.get(self._slots, (key % SLOTS).cast("int"))[key]

    def encode(self, piece: Column) -> Column:
        """Token ids of one piece: fold merges over its bytes until no neighbours merge."""
        letters = F.split(F.decode(F.encode(piece, "UTF-8"), "ISO-8859-1"), "")
        single = F.transform(letters, lambda letter: F.get(self._bytes, F.ascii(letter)))
        return F.aggregate(
            letters, F.struct(single.alias("ids"), F.lit(False).alias("done")),
            lambda state, _: F.when(state["done"], state).otherwise(self._merge(state["ids"])),
            lambda state: state["ids"].cast("array<int>"))

    def _merge(self, ids: Column) -> Column:
        """Make the merge of lowest rank wherever its pair of neighbours occurs."""
        def merge(made: Column, lowest: Column) -> Column:
            # of a run of equal tokens every other pair merges, from the left
            flags = F.array_join(F.transform(made, lambda x: F.when(x == lowest, "1").otherwise("0")), "")
            every_other = F.transform(F.split(F.replace(flags, F.lit("11"), F.lit("10")), ""),
                                      lambda flag: F.when(flag == "1", lowest))
            at = F.array_position(made, lowest).cast("int")
            equal = F.element_at(ids, at) == F.element_at(ids, at + 1)
            merged = _let(F.when(equal, every_other).otherwise(made), lambda taken: F.filter(F.transform(
                ids, lambda x, place: F.when(F.get(taken, place) == lowest, lowest)
                .when(F.get(taken, place - 1) == lowest, None).otherwise(x)), F.isnotnull))
            return F.struct(F.when(lowest.isNull(), ids).otherwise(merged).alias("ids"), lowest.isNull().alias("done"))

        pairs = F.zip_with(ids, F.slice(ids, 2, F.size(ids)), self._merged)
        return _let(pairs, lambda made: _let(F.array_min(made), lambda lowest: merge(made, lowest)))

    def decode(self, token_ids: Column) -> Column:
        """The bytes that ``token_ids`` stand for."""
        return _join_bytes(token_ids, self._pieces)

    def pack(self, token_ids: Column) -> Column:
        """``token_ids`` as little-endian 32-bit integers."""
        return _join_bytes(token_ids, self._packed)


def _join_bytes(token_ids: Column, pieces: Column) -> Column:
    """The binary pieces of ``token_ids``, one after another."""
    return F.encode(F.array_join(F.transform(token_ids, lambda token: F.get(pieces, token)), ""), "ISO-8859-1")


def _frequent_pieces(split: DataFrame, vocabulary: RankMap) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Pieces that are frequent in a sample of ``split(pieces)``, the number of ids of each, and
    all these ids. Other pieces are encoded where they occur, so the sample decides only how
    much work is saved."""
    spark = split.sparkSession
    counted = split.sample(SAMPLED, seed=1).select(F.explode("pieces").alias("piece")).groupBy("piece").count()
    top = counted.orderBy(F.desc("count"), "piece").limit(FREQUENT).select("piece")
    # stored first: a plan that shuffles is described again after each stage, vocabulary included
    stored = store(top.repartition(4 * spark.sparkContext.defaultParallelism), "pieces")
    found = stored.select("piece", vocabulary.encode(F.col("piece")).alias("ids")).toArrow().combine_chunks()
    ids = pa.concat_arrays(found["ids"].chunks or [pa.array([], pa.list_(pa.int32()))])
    return found["piece"].to_pylist(), pc.list_value_length(ids).to_numpy().astype(np.int64), ids.flatten().to_numpy()


def _list_pieces(known: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows with new distinct pieces, then the documents with positions in the list of ``known``
    and these pieces."""
    @hand_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = {piece: place for place, piece in enumerate(known)}
        for batch in (batch.slice(at, PORTION) for batch in batches for at in range(0, len(batch), PORTION)):
            if len(code) > len(known) + REMEMBERED:
                code = {piece: place for place, piece in enumerate(known)}
            edges = batch["pieces"].offsets.to_numpy()
            pieces = batch["pieces"].values.slice(edges[0], edges[-1] - edges[0]).dictionary_encode()
            distinct = pieces.dictionary.to_pylist()
            new, first = [x for x in distinct if x not in code], len(code)
            code.update(zip(new, range(first, first + len(new)), strict=True))
            at = np.arange(0, len(new), LISTED, dtype=np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.nulls(len(at), batch["doc_id"].type), "first": at + np.int32(first),
                "pieces": pa.ListArray.from_arrays(np.append(at, np.int32(len(new))), pa.array(new, pa.string())),
                "used": pa.nulls(len(at), pa.list_(pa.int32()))})
            codes = np.fromiter(map(code.__getitem__, distinct), np.int32, len(distinct))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "first": pa.nulls(len(batch), pa.int32()),
                "pieces": pa.nulls(len(batch), pa.list_(pa.string())),
                "used": pa.ListArray.from_arrays(edges - edges[0], codes[pieces.indices.to_numpy()])})

    return run


def _ids_of_documents(known_lengths: np.ndarray, known_ids: np.ndarray) -> Callable[
        [Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put the ids of known and listed pieces in their places in the documents."""
    @hand_back_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ids = known_lengths, known_ids
        for batch in batches:
            listing = batch["first"].is_valid().to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(listing)) + 1), len(batch)]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                part = batch.slice(start, end - start)
                if end > start and listing[start]:
                    for row in range(len(part)):
                        encoded = part["coded"][row].values
                        if part["first"][row].as_py() == len(known_lengths):  # a new list
                            lengths, ids = known_lengths, known_ids
                        lengths = np.append(lengths, pc.list_value_length(encoded).to_numpy())
                        ids = np.append(ids, encoded.flatten().to_numpy())
                elif end > start:
                    used = part["used"].offsets.to_numpy()
                    found, ends = gather_lists(part["used"].flatten().to_numpy(), np.cumsum(lengths) - lengths, lengths, ids)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": part["doc_id"],
                        "token_ids": pa.ListArray.from_arrays(ends[used - used[0]].astype(np.int32), found)})

    return run


def encode_texts(docs: DataFrame, vocabulary: RankMap, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row of ``docs``."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    split = docs.select(F.col(f"`{id_col}`").alias("doc_id"),
                        F.regexp_extract_all(text, F.lit(SPLIT_PATTERN), F.lit(0)).alias("pieces"))
    return_memory()  # what building the rank map has left
    known, *known_ids = _frequent_pieces(split, vocabulary)
    key = split.schema["doc_id"]
    listed = split.mapInArrow(_list_pieces(known), T.StructType([
        key, T.StructField("first", T.IntegerType()), T.StructField("pieces", T.ArrayType(T.StringType())),
        T.StructField("used", T.ArrayType(T.IntegerType()))]))
    coded = listed.select("doc_id", "first", "used", F.transform("pieces", vocabulary.encode).alias("coded"))
    return coded.mapInArrow(_ids_of_documents(*known_ids), T.StructType([
        key, T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def digest_encoding(encoded: DataFrame, vocabulary: RankMap) -> DataFrame:
    """Per document the number of ids, a digest of them, and one of the text they decode to."""
    ids = F.col("token_ids")
    return encoded.select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                          F.sha2(vocabulary.pack(ids), 256).alias("ids_sha256"),
                          F.sha2(vocabulary.decode(ids), 256).alias("decoded_sha256"))


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode the ids again, and return a digest of both."""
    vocabulary = RankMap(read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    return digest_encoding(encode_texts(read_table(spark, folder, "documents"), vocabulary), vocabulary)
