"""Text quality classifier on supervised subword embeddings.

Every word, and every run of three characters within it, has a learned vector, found by
hashing; a word that repeats the one before it has the vectors of a common mark instead.
A document is the mean of the vectors of all its words and runs; a softmax layer
turns the mean into class probabilities. Both are trained by stochastic gradient descent
on a bounded sample of labelled documents.

A trained model scores a document by the mean of one number per vector, its share of the
difference between the two classes, so a model is a single small array.

NULL and empty texts have no features and get the score of the bias alone. A word counts as
often as it occurs; rows with equal ids are scored each on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from starling.llm.tables import gather_lists, hand_back_memory, read_table, text_slices

#: Vectors; features share one where their hashes meet.
BUCKETS = 1 << 16
#: Labelled documents a model is fitted on at most: those with the smallest id hashes.
TRAINING_ROWS = 5_000
#: Distinct words whose features a task remembers before it starts afresh.
REMEMBERED = 200_000
#: Stands for a word that repeats the one before it; no word holds white space.
AGAIN = " again "


def subword_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the features of each of ``words``, one after another, and offsets into
    them. A word has one feature for itself and one for each run of three characters of
    ``<word>``."""
    marked = "".join(f"<{word}>" for word in words).encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(marked, "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(sizes)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    mixed = codes * np.uint64(0x9E3779B97F4A7C15)
    runs = np.zeros(len(codes), np.uint64)
    runs[:-2] = mixed[:-2] * np.uint64(31) + mixed[1:-1] * np.uint64(17) + mixed[2:]
    # a word's last two places start no run of three; the first of them holds the word itself
    place = (np.arange(len(codes)) - np.repeat(ends - sizes, sizes)).astype(np.uint64)
    runs[ends - 2] = np.add.reduceat(mixed * (place * np.uint64(0x2545F4914F6CDD1D) + np.uint64(1)), ends - sizes)
    runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    buckets = (runs >> np.uint64(48)).astype(np.int64) % BUCKETS
    return np.delete(buckets, ends - 1), np.concatenate([[0], np.cumsum(sizes - 1)])


class DocumentFeatures:
    """Finds the distinct words of texts and their features, remembering words seen before."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self.code: dict[str, int] = {}
        self.buckets, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all words of ``texts`` and, for each text, the offset of its first. White
        space at an end of a text counts as an empty word there."""
        if len(self.code) > REMEMBERED:
            self._forget()
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        offsets = split.offsets.to_numpy().astype(np.int64)
        found = split.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
        distinct = found.dictionary.to_pylist()
        new = [word for word in [AGAIN, *distinct] if word not in self.code]
        self.code.update(zip(new, range(len(self.code), len(self.code) + len(new)), strict=True))
        buckets, edges = subword_features(new)
        self.buckets = np.append(self.buckets, buckets.astype(np.int32))
        self.lengths = np.concatenate([self.lengths, np.diff(edges)])
        codes = np.fromiter(map(self.code.__getitem__, distinct), np.int64, len(distinct))
        codes, offsets = codes[found.indices.to_numpy()], offsets - offsets[0]
        again = np.diff(codes, prepend=-1) == 0
        again[offsets[:-1]] = False
        codes[again] = self.code[AGAIN]
        return codes, offsets


@dataclass
class QualityModel:
    """``weights``: each bucket's share in the score, ``bias``: the score without any."""

    weights: np.ndarray
    bias: float


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dimensions: int = 8,
          passes: int = 8, rate: float = 2.0, seed: int = 7) -> QualityModel:
    """Fit vectors and softmax layer. Each example is ``(buckets, shares)``: the distinct
    buckets of a document and the share of its features in each."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dimensions, 1 / dimensions, (BUCKETS, dimensions)).astype(np.float32)
    layer, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    steps, total = 0, max(1, passes * len(examples))
    for _ in range(passes):
        for at in random.permutation(len(examples)):
            buckets, shares = examples[at]
            step = rate * (1 - steps / total)
            steps += 1
            mean = shares @ vectors[buckets]
            logits = mean @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[at]] -= 1
            vectors[buckets] -= step * np.outer(shares, layer @ error)
            layer -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit a model on ``docs(doc_id, text)`` with ``labels(doc_id, quality)`` 0 or 1. Uses at
    most ``rows`` labelled documents, chosen by the hash of their id."""
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")

    @hand_back_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = DocumentFeatures()
        for batch in batches:
            for start, length in text_slices(batch["text"]):
                part = batch.slice(start, length)
                words, edges = features.words(part["text"])
                starts = np.cumsum(features.lengths) - features.lengths
                for row, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    used, _ = gather_lists(words[a:b], starts, features.lengths, features.buckets)
                    buckets, counts = np.unique(used, return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": part["doc_id"].slice(row, 1), "quality": part["quality"].slice(row, 1),
                        "buckets": pa.array([buckets.astype(np.int32)], pa.list_(pa.int32())),
                        "shares": pa.array([(counts / max(1, len(used))).astype(np.float32)], pa.list_(pa.float32()))})

    # bounded: `rows` documents with at most BUCKETS distinct features each
    sample = texts.mapInArrow(count, T.StructType([
        texts.schema["doc_id"], T.StructField("quality", T.IntegerType()),
        T.StructField("buckets", T.ArrayType(T.IntegerType())),
        T.StructField("shares", T.ArrayType(T.FloatType()))])).toArrow().sort_by("doc_id")
    buckets, shares = (sample[name].combine_chunks() for name in ("buckets", "shares"))
    return train([(buckets[i].values.to_numpy(), shares[i].values.to_numpy()) for i in range(len(sample))],
                 sample["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, score_col: str = "score",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with ``score_col`` added: the probability that a text is of class 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias
    text_at = docs.columns.index(text_col)

    @hand_back_memory
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights = DocumentFeatures(), shared.value
        for batch in batches:
            for start, length in text_slices(batch.column(text_at), limit=2 << 20):
                part = batch.slice(start, length)
                words, edges = features.words(part.column(text_at))
                sums = np.concatenate([[0.0], np.cumsum(weights[features.buckets], dtype=np.float64)])
                ends = np.cumsum(features.lengths)
                of_word = sums[ends] - sums[ends - features.lengths]
                total = np.concatenate([[0.0], np.cumsum(of_word[words])])
                count = np.concatenate([[0], np.cumsum(features.lengths[words])])
                mean = np.diff(total[edges]) / np.maximum(1, np.diff(count[edges]))
                scores = 1 / (1 + np.exp(-np.clip(mean + bias, -500, 500)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)],
                                                 names=[*part.schema.names, score_col])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third of all ids, by their hash."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, from labels that are not held out."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    model = fit_quality_model(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
