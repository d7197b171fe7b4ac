"""The corpus pipeline from documents to token ids."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from starling.llm import line_chunks


def test_stages_keep_the_columns_and_end_in_token_ids(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns and docs.count() > 0, name
    assert corpus_pipeline.encode_documents(spark, docs, sf0001).count() == docs.count()


def test_rows_with_missing_or_repeated_ids_count_one_by_one(spark):
    # texts and ids are made up for the test
    texts = [" ".join(f"w{n * 50 + k}" for k in range(50)) for n in range(60)]
    rows = [([None, 7, n][n % 3], text, "ab"[n % 2]) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:20], "doc_id long, text string, source string")
    once = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(row["text"] for row in once.collect()) == sorted(texts)
    mixed = corpus_pipeline.mix_to_weights(spark, once, "").collect()
    assert Counter(row["source"] for row in mixed) == {"a": 20, "b": 40}
    assert {row["doc_id"] for row in mixed} >= {None, 7}


def test_repeated_passages_go_whatever_the_ids(spark):
    # texts are made up for the test; other columns have names that the operators use themselves
    unique = [" ".join(f"u{n * 200 + k}" for k in range(200)) for n in range(6)]
    shared = " ".join(f"shared{k}" for k in range(120))
    texts = [f"{unique[0]}\n{shared}", unique[1], f"{unique[2]}\n{shared}", f"{shared}\n{unique[3]}", unique[4], f"{unique[5]}\n{shared}"]
    rows = [(doc_id, text, "x", n, "y", 1) for n, (doc_id, text) in enumerate(zip([7, 7, 7, None, None, 3], texts))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _row int, repeats string, removed int").coalesce(1)
    kept = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns
    found = {row["_row"]: row for row in kept.collect()}
    assert [found[n]["doc_id"] for n in range(6)] == [7, 7, 7, None, None, 3]
    for n, text in enumerate(unique):
        assert set(text.split()) <= set(found[n]["text"].split())
    assert found[0]["text"] == texts[0]
    assert all(len(found[n]["text"].split()) < 230 for n in range(1, 6))
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").columns == docs.columns


def test_no_clash_of_hashes_removes_text(spark, monkeypatch):
    # texts are made up for the test
    texts = [" ".join(f"w{n * 97 + k * k}" for k in range(60)) for n in range(12)]
    docs = spark.createDataFrame([(7, text, "a") for text in [*texts, texts[3]]], "doc_id long, text string, source string")
    monkeypatch.setattr(line_chunks, "chunk_hash", lambda text: F.length(text) % 5)
    kept = corpus_pipeline.drop_repeated_passages(spark, docs.coalesce(1), "").collect()
    assert Counter(row["text"] for row in kept) == Counter([*texts, ""])
