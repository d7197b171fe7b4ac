"""Line dedup by content-defined chunks: passages that repeat across documents go.

Lines are looked at first: a chunk ends after every line whose hash is divisible by
:data:`LINES`, and at both ends of every long line. What lies between two such ends is cut
further after each word whose hash is the smallest in a window that moves over the words. So the
same passage is cut alike wherever it stands and whatever comes before it, also in the middle of
a paragraph or without any full stop. Chunks have nine words or so, and a passage of over 50
words holds several.

Of all chunks with the same text, the first stays: the one in the document with the smallest
id, and there the earliest. Others go where they stand in a run of such chunks that has 20
words or more, as shorter phrases repeat by chance. Words at the ends of a passage stay where
their chunk holds other words too. Hashes only show which chunks may repeat others; the texts of
those chunks are then compared in full, so no clash of hashes removes text that stands nowhere
else.

NULL and empty texts stay. A text whose chunks all repeat others becomes empty. Rows with
equal ids are taken for the same document. Rows with a NULL id stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from starling.llm.tables import read_table, store

#: A line with its line break.
LINE = r"[^\n]*+\n|[^\n]++"
#: Characters of the shortest long line, and how many lines there are for each that ends a chunk by its hash.
LONG_LINE, LINES = 100, 4
#: A word with the white space before it, or white space at the end.
WORD = r"\s*+\S++|\s++"
#: A chunk ends where no word so near on either side has a smaller hash.
NEAR = 4
#: Words in the shortest run of repeated chunks that goes.
LEAST_WORDS = 20


def _once(value: Column, use) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _joined(parts: Column, last: Column, build) -> Column:
    """``build(text, size)`` for each run of ``parts`` that ends at one of the places ``last``."""
    def run(end: Column, n: Column) -> Column:
        size = end - F.when(n == 0, -1).otherwise(F.get(last, n - 1))
        return build(F.array_join(F.slice(parts, end - size + 2, size), ""), size)

    return F.transform(last, run)


def line_blocks(text: Column) -> Column:
    """The lines of a text as an array of blocks. A block is a long line, or short lines up to the
    next long one or to one that ends a block by its hash."""
    def bare(line: Column) -> Column:
        return F.rtrim(line, F.lit("\n"))  # the last line of a text has no line break

    def blocks(lines: Column) -> Column:
        def end(line: Column, n: Column) -> Column:
            after = F.get(lines, n + 1)
            return F.when(after.isNull() | (F.length(bare(line)) >= LONG_LINE) | (F.length(bare(after)) >= LONG_LINE)
                          | (F.xxhash64(bare(line)) % LINES == 0), n)

        return _once(F.array_compact(F.transform(lines, end)), lambda last: _joined(lines, last, lambda block, _: block))

    return _once(F.regexp_extract_all(text, F.lit(LINE), F.lit(0)), blocks)


def line_chunks(text: Column) -> Column:
    """The chunks of a text as an array of ``(chunk, words)``."""
    def cut(words: Column) -> Column:
        # white space at the end is no word: the last line of a text has no line break
        count = F.size(words) - F.when(F.rlike(F.element_at(words, -1), F.lit(r"\S")), 0).otherwise(1)

        def ends(hashes: Column) -> Column:
            def smallest(at: Column) -> Column:
                own = F.get(hashes, at)
                tests = [test for n in range(1, NEAR + 1) for test in (own < F.get(hashes, at + n), own <= F.get(hashes, at - n))]
                return reduce(lambda rest, test: test & rest, reversed(tests))  # most words fail the first test

            inner = F.when(F.size(hashes) > 2 * NEAR, F.filter(
                F.sequence(F.lit(NEAR), F.greatest(F.size(hashes) - 1 - NEAR, F.lit(NEAR))), smallest))
            return F.concat(F.coalesce(inner, F.array().cast("array<int>")), F.array(F.size(words) - 1))

        hashes = F.transform(F.slice(words, F.lit(1), count), lambda word: F.xxhash64(word))
        return _once(_once(hashes, ends), lambda last: _joined(
            words, last, lambda chunk, size: F.struct(chunk.alias("chunk"), size.alias("words"))))

    return F.flatten(F.transform(line_blocks(text), lambda block: _once(
        F.regexp_extract_all(block, F.lit(WORD), F.lit(0)), cut)))


def chunk_hash(text: Column) -> Column:
    """Chunks with different hashes are different."""
    return F.xxhash64(text)


def _with_repeats(chunks: Column) -> Column:
    """An array of ``(key, place, words)`` of one text, with ``again`` where an earlier chunk has the key."""
    # neighbours in the order of key and place: an equal key before means a repeat within the text
    return F.transform(F.array(F.array_sort(chunks)), lambda found: F.transform(found, lambda chunk, n: F.struct(
        *[chunk[name].alias(name) for name in ("key", "place", "words")],
        F.coalesce(F.get(found, n - 1)["key"] == chunk["key"], F.lit(False)).alias("again"))))[0]


def _shared(chunks: DataFrame) -> DataFrame:
    """Chunks whose key occurs more than once; ``copy`` is false for the first of them."""
    known = store(chunks.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                  .where("n > 1").select("key", "first"), "chunks")
    copy = F.col("again") | (F.col("doc_id") != F.col("first"))
    return chunks.join(known, "key").select("doc_id", "key", "place", "words", copy.alias("copy"))


def _runs(shared: DataFrame, *found: Column) -> DataFrame:
    """``found`` for each run of copies in a document that is long enough to go."""
    run = F.col("place") - F.dense_rank().over(Window.partitionBy("doc_id").orderBy("place"))
    return (shared.where("copy").withColumn("run", run).groupBy("doc_id", "run")
            .agg(F.sum("words").alias("words"), *found).where(F.col("words") >= LEAST_WORDS))


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``repeats``, the places of the chunks to remove, of documents with any."""
    def placed(chunk: Column, place: Column, key) -> Column:
        text = F.trim(chunk["chunk"], F.lit(" \n"))  # what stands around a passage differs
        return F.struct(key(text).alias("key"), place.alias("place"), chunk["words"].alias("words"))

    hashes = F.transform(line_chunks(F.col("text")), lambda chunk, place: placed(chunk, place, chunk_hash))
    alike = store(_shared(store(docs.where("doc_id IS NOT NULL").select("doc_id", F.inline(_with_repeats(hashes))), "chunks")), "chunks")

    # of the chunks that may go, and all others with their hashes, the texts are compared
    doubtful = _runs(alike, F.collect_set("key").alias("keys")).select(F.explode("keys").alias("key")).distinct()
    places = alike.join(doubtful, "key", "left_semi").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    texts = F.transform(F.array(line_chunks(F.col("text"))), lambda chunks: F.transform(
        F.filter("places", lambda place: place < F.size(chunks)),
        lambda place: placed(F.get(chunks, place), place, lambda text: text)))[0]
    same = _shared(store(docs.join(places, "doc_id").select("doc_id", F.inline(_with_repeats(texts))), "chunks"))

    # a heading or other short piece at either end of a run may belong to what stands beside it
    long_place = F.when(F.col("words") > NEAR, F.col("place"))
    runs = _runs(same, F.min(long_place).alias("start"), F.max(long_place).alias("end"))
    return (runs.where(F.col("start").isNotNull())
            .groupBy("doc_id").agg(F.flatten(F.collect_list(F.sequence("start", "end"))).alias("repeats")))


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` without repeated chunks, with ``removed`` chunks added."""
    repeats = repeated_chunks(docs.select("doc_id", "text")).withColumnRenamed("doc_id", "_id")
    marked = docs.join(repeats.hint("shuffle_hash"), docs["doc_id"] == F.col("_id"), "left")

    def kept(chunks: Column) -> Column:
        places = F.array_except(F.transform(chunks, lambda _, place: place), F.col("repeats"))
        return F.array_join(F.transform(places, lambda place: F.get(chunks, place)["chunk"]), "")

    text = F.when(F.col("repeats").isNull(), docs["text"]).otherwise(
        F.transform(F.array(line_chunks(docs["text"])), kept)[0])
    columns = [text.alias(name) if name == "text" else docs[f"`{name}`"] for name in docs.columns]
    return marked.select(*columns, F.coalesce(F.size("repeats"), F.lit(0)).alias("removed"))


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones."""
    return drop_repeated_chunks(read_table(spark, folder, "documents").select("doc_id", "text"))
