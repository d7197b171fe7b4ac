"""Token-id files: documents as Parquet lists of token ids.

Each row holds a document's id, its number of ids, the number of ids before it in its
shard, and the ids themselves. Rows ascend by document id within and across files. Ids are
dictionary encoded, positions delta encoded; small row groups and pages with indexes let a
reader fetch single documents, or only the lengths, without reading the rest.

A text is cut at single spaces and line breaks before the tokenizer sees it. The byte-level
split pattern always starts a new piece there if visible characters stand on both sides, so
encoding each distinct word once and putting its ids in place equals encoding the whole
text. Longer runs of white space, and other white space, are encoded with the words beside them.

NULL and empty texts hold the end id alone. Rows with equal ids are kept, next to each
other. A NULL id sorts first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from starling.llm.tables import gather_lists, read_table, text_slices, tokenizer_file
from starling.session import scratch_folder

#: Parquet layout: bytes of a row group and of a page, rows of a page at most; version 2
#: pages allow delta encoding, which columns without a dictionary then use.
LAYOUT = {
    "compression": "snappy",
    "parquet.block.size": 32 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.page.row.count.limit": 1000,
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#before": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}

#: Distinct words whose ids a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: New words that the tokenizer gets at once, as one text.
JOINED_WORDS = 10_000


class WordEncoder:
    """Encodes texts with a tokenizer, remembering the ids of words it has seen.

    A word is remembered with what stands before it: nothing for a space, else a line break.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._break = self._encode("\n")
        # the ids of tokens that begin with a space or line break, which the vocabulary writes as letters
        vocabulary = self._tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens[[at for token, at in vocabulary.items() if token[:1] in (chr(256 + 32), chr(256 + 10))]] = True
        # code 0 is for words that hold or lack something, so that they are encoded with their neighbours
        self._code: dict[str, int] = {}
        self._starts = self._lengths = self._uses = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.int32)

    def _forget(self) -> None:
        """Keep only words met repeatedly, half of the number allowed at most."""
        often = np.flatnonzero(self._uses > 1)[:REMEMBERED // 2]
        place = np.zeros(len(self._uses), np.int64)
        place[often] = np.arange(1, len(often) + 1)
        self._code = {word: int(place[code]) for word, code in self._code.items() if place[code]}
        self._ids, offsets = gather_lists(often, self._starts, self._lengths, self._ids)
        self._starts, self._lengths = np.append(0, offsets[:-1]), np.append(0, np.diff(offsets))
        self._uses = np.zeros(len(self._starts), np.int64)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def _encode_stretches(self, stretches: list[tuple[bool, str]]) -> list[np.ndarray]:
        """Ids of each stretch, after those of a line break if it opens its text."""
        encoded = self._tokenizer.encode_batch_fast([text for _, text in stretches], add_special_tokens=False)
        return [np.array(self._break.tolist() + one.ids if opens else one.ids, np.int32)
                for (opens, _), one in zip(stretches, encoded, strict=True)]

    def _codes(self, words: list[str]) -> np.ndarray:
        if len(self._code) > REMEMBERED:
            self._forget()
        new = [x for x in words if x not in self._code]
        # any other word has to be seen beside its neighbours
        plain = [word for word in new if word.split() == [word.removeprefix("\n")]]
        self._code.update(dict.fromkeys(new, 0))
        self._code.update(zip(plain, range(len(self._starts), len(self._starts) + len(plain)), strict=True))
        ids = np.concatenate([self._ids[:0], *(
            self._encode("".join(word if word[0] == "\n" else " " + word for word in plain[at:at + JOINED_WORDS]))
            for at in range(0, len(plain), JOINED_WORDS))])
        starts = np.flatnonzero(self._opens[ids])
        self._starts = np.append(self._starts, len(self._ids) + starts)
        self._lengths = np.append(self._lengths, np.diff(starts, append=len(ids)))
        self._uses, self._ids = np.append(self._uses, 0 * starts), np.append(self._ids, ids)
        codes = np.fromiter(map(self._code.__getitem__, words), np.int64, len(words))
        self._uses[codes] += 1
        self._uses[0] = 0
        return codes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts``, one after another, and the number of ids of each."""
        texts = pc.fill_null(texts, "")
        # a line break before the text spares its first word a case of its own
        split = pc.split_pattern(pc.replace_substring(pc.binary_join_element_wise("", texts, "\n"), "\n", " \n"), " ")
        edges = split.offsets.to_numpy().astype(np.int64)
        words = split.values.slice(edges[0], edges[-1] - edges[0]).dictionary_encode()
        edges = edges - edges[0]
        first = edges[:-1]
        distinct, place = words.dictionary.to_pylist(), words.indices.to_numpy()
        code = self._codes(distinct)[place]

        odd = code == 0
        odd[first] = False  # what stands before the line break
        # an odd word and both its neighbours are encoded as one stretch of text
        joined = odd | np.append(False, odd[:-1])
        joined[first] = joined[first + 1] = False
        heads = np.flatnonzero(~joined & (odd | np.append(joined[1:], False)))
        tails = np.append(np.flatnonzero(~joined), len(joined))
        tails = tails[np.searchsorted(tails, heads, side="right")]
        opens = np.isin(heads, first + 1)
        stretches: dict[tuple[bool, str], int] = {}
        use = np.zeros(len(heads), np.int64)
        for n, (head, tail, start) in enumerate(zip(heads.tolist(), tails.tolist(), opens.tolist(), strict=True)):
            text = "".join(word if word[:1] == "\n" else " " + word for word in map(distinct.__getitem__, place[head:tail]))
            use[n] = stretches.setdefault((start, text[start:]), len(stretches))
        code[joined] = 0
        code[heads] = len(self._starts) + use
        more = [self._ids[:0], *self._encode_stretches(list(stretches))]
        sizes = np.array([len(ids) for ids in more])
        starts = np.append(self._starts, (len(self._ids) + np.cumsum(sizes) - sizes)[1:])
        found, offsets = gather_lists(code, starts, np.append(self._lengths, sizes[1:]), np.concatenate([self._ids, *more]))
        ends = offsets[edges]
        return np.delete(found, ends[:-1]), np.diff(ends) - 1


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text of ``docs`` and write the token files to the new folder ``path``."""
    spark = docs.sparkSession
    # a worker keeps the value between its tasks, and with it the encoder that the first one adds
    shared = spark.sparkContext.broadcast({"tokenizer": Path(tokenizer_path).read_text("utf-8")})
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    schema = T.StructType([
        rows.schema["doc_id"], T.StructField("shard", T.IntegerType()),
        T.StructField("before", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("token_ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in shared.value:
            shared.value["encoder"] = WordEncoder(shared.value["tokenizer"])
        encoder, before = shared.value["encoder"], 0
        for batch in batches:
            for start, length in text_slices(batch["text"]):
                part = batch.slice(start, length)
                ids, sizes = encoder.encode(part["text"])
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                sizes = sizes + 1
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], part["shard"], pa.array(before + ends - sizes), pa.array(sizes),
                    pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids),
                ], names=schema.names)
                before += int(ends[-1])

    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .withColumn("shard", F.spark_partition_id())
     .mapInArrow(encode, schema).write.options(**LAYOUT).parquet(path))


def token_file_positions(spark: SparkSession, path: str) -> DataFrame:
    """``shard`` and ``shard_start``, the number of ids in all shards before it. Reads only
    the lengths; one row per file."""
    totals = spark.read.parquet(path).groupBy("shard").agg(F.sum("n_tokens").alias("_n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("shard", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("shard_start"))


def check_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: per document ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` over its ids as little-endian 32-bit integers."""
    files = spark.read.parquet(path).select("doc_id", "shard", "before", "token_ids")
    schema = T.StructType([files.schema["doc_id"], files.schema["shard"], files.schema["before"],
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["token_ids"]
            ids = lists.values.to_numpy().astype("<u4", copy=False).view(np.uint8)
            edges = lists.offsets.to_numpy().astype(np.int64)
            sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["shard"], batch["before"], pa.array(np.diff(edges)),
                 pa.array(sums, pa.int64())], names=schema.names)

    # one row per file: as small as the list of files that the reader holds anyway
    offsets = F.broadcast(token_file_positions(spark, path))
    return files.mapInArrow(digest, schema).join(offsets, "shard").select(
        "doc_id", (F.col("shard_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and return what the files hold of each."""
    path = scratch_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path,
                      tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return check_token_files(spark, path)
