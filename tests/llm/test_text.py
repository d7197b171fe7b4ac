"""Operators on texts, compared with plain versions over small rows made up for the tests."""

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.llm import host_reputation, licence_scan, line_chunks, simhash, source_mix, subword_classifier
from starling.llm import token_files, word_bpe
from starling.llm.licence_texts import LICENCE_TEXTS
from starling.llm.tables import tokenizer_file

TEXTS = ["", None, " ", "a", "\n", "\na \nb", "a  b\tc", "don't 'SS 12345", "  lead\n\n x", "é ü　k", "x" * 3000,
         "ab" * 500, "aaaa aaa aaaaa", "\r\nq\r\n", "日本語 テキスト.\nNew line", "\U0001f600\U0001f601 zz", "end. "]
SCHEMA = "doc_id long, text string, source string, token_ids string, bits int"


def documents(spark, texts, sources=()):
    """Documents with columns whose names the operators use themselves."""
    sources = [*sources, *["s"] * (len(texts) - len(sources))]
    return spark.createDataFrame([(n, text, source, "x", None) for n, (text, source) in
                                  enumerate(zip(texts, sources, strict=True))], SCHEMA)


def test_token_files_hold_the_ids_of_whole_texts(spark, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    token_files.write_token_files(documents(spark, TEXTS), str(tmp_path / "t"), path, end_id=2)
    start = 0
    for row in token_files.check_token_files(spark, str(tmp_path / "t")).orderBy("doc_id").collect():
        ids = [*plain.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_odd_white_space_anywhere_gives_the_ids_of_whole_texts():
    import pyarrow as pa
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    plain, random = Tokenizer.from_file(path), np.random.default_rng(8)
    parts = ["a", "the", "end.", "'s", " ", " ", " ", "  ", "\n", "\t", "\r\n", "\u3000", "\u00a0", "42", "\u00e9", "<|endoftext|>"[:3]]
    texts = ["".join(random.choice(parts, random.integers(0, 12))) for _ in range(3000)]
    encoder = token_files.WordEncoder(Path(path).read_text("utf-8"))
    ids, sizes = encoder.encode(pa.array(texts))
    found = [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == [one.ids for one in plain.encode_batch(texts, add_special_tokens=False)]


def test_words_met_once_are_forgotten_and_learned_again(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(token_files, "REMEMBERED", 4)
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    texts = [f"the word{n} again, the word{n}." for n in range(9)]
    once = [encoder.encode(pa.array([text]))[0].tolist() for text in texts]
    assert once == [encoder.encode(pa.array([text]))[0].tolist() for text in texts]


def test_bpe_equals_the_tokenizer_library_and_decodes(spark):
    import tiktoken

    ranks = word_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    vocabulary = word_bpe.RankMap(ranks)
    encoded = word_bpe.encode_texts(documents(spark, TEXTS), vocabulary)
    for row in word_bpe.digest_encoding(encoded, vocabulary).collect():
        text = TEXTS[row["doc_id"]] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert row["n_tokens"] == len(ids) and row["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_classifier_separates_held_out_texts(spark):
    good = [f"calm words number {n} flow on" for n in range(60)]
    bad = [f"BUY!! NOW!! {n}$$$ FREE***" for n in range(60)]
    again = [f"w{n} " * 30 for n in range(60)]
    docs = documents(spark, good + bad + again)
    labels = spark.createDataFrame([(n, int(n < 60)) for n in range(180)], "doc_id long, quality int")
    model = subword_classifier.fit_quality_model(docs, labels.where("doc_id % 3 > 0"))
    scores = subword_classifier.score_quality(docs, model).where("doc_id % 3 = 0").collect()
    assert all((row["score"] >= 0.5) == (row["doc_id"] < 60) for row in scores) and len(scores) == 60
    odd = subword_classifier.score_quality(documents(spark, TEXTS), model).collect()
    assert len(odd) == len(TEXTS) and all(0 <= row["score"] <= 1 for row in odd)


def test_mix_meets_its_targets_and_repeats(spark):
    sizes = np.random.default_rng(1).integers(0, 60, 600)
    docs = documents(spark, ["w " * int(n) for n in sizes], [[None, "a", "b", "c"][n % 4] for n in range(600)])
    mix = source_mix.mix_sources(docs).collect()
    assert sorted(mix) == sorted(source_mix.mix_sources(docs.repartition(5)).collect())
    taken, target = Counter(), {}
    for row in mix:
        source = row["doc_id"] % 4
        taken[source] += row["taken"]
        target[source] = row["target"]
        assert row["taken"] == row["copies"] * row["size"] and row["copies"] <= 3
    total = sizes.sum()
    assert [round(target[n] / total, 3) for n in (1, 2, 3, 0)] == [0.143, 0.286, 0.429, 0.143]
    assert all(abs(taken[n] - target[n]) <= 5 for n in target)


def test_mix_caps_a_small_source(spark):
    docs = documents(spark, ["w " * 10] * 20, ["z"] + ["a"] * 19)
    target = {row["source_size"]: row["target"] for row in source_mix.mix_sources(docs).collect()}
    assert target == {10: 30.0, 190: 170.0}


def brute_force_groups(values, ids, bits):
    group = dict(zip(ids, ids, strict=True))
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, values, strict=True):
            for b, y in zip(ids, values, strict=True):
                if (x ^ y).bit_count() <= bits and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_equal_all_pairs(spark):
    words = [f"w{n}" for n in range(400)]
    texts = [" ".join(words)]
    for n in range(1, 12):
        words[37 * n % 400] = f"new{n}"
        texts.append(" ".join(words))
    texts += [None, "", " \n", "One two", "one TWO", "a b c d e", *[f"other {n} text {n * n} of {n} words" for n in range(20)]]
    rows = simhash.near_duplicates(documents(spark, texts), words=4, max_bits=4).collect()
    values = [simhash.fingerprint(text, 4) for text in texts]
    assert {row["doc_id"]: int(row["fingerprint"], 16) for row in rows} == dict(enumerate(values))
    assert {row["doc_id"]: row["component_id"] for row in rows} == brute_force_groups(values, list(range(len(texts))), 4)


def test_fingerprint_by_its_definition():
    import xxhash

    text, counts = "The cat sat on the mat and the cat sat on", Counter()
    words = text.lower().split()
    shingles = [" ".join(words[n:n + 4]) for n in range(len(words) - 3)]
    for shingle in shingles:
        counts.update(bit for bit in range(64) if xxhash.xxh64_intdigest(shingle.encode(), 42) >> bit & 1)
    assert simhash.fingerprint(text, 4) == sum(1 << bit for bit, n in counts.items() if n > len(shingles) / 2)


def test_repeated_passages_go_wherever_they_stand(spark):
    passage = "".join(f"Sentence {n} of a passage that many texts share. " for n in range(8)).strip()
    lines = "\n".join(f"line {n} of a longer list" for n in range(30))
    texts = [f"First.\n{passage}\nEnd of it", f"Another start here.\n{passage}", f"{passage}\nOnly here.", "Of.", "Of.", None, "",
             f"Before\n{lines}\nafter", f"x\ny\nz\n{lines}"]
    rows = line_chunks.drop_repeated_chunks(documents(spark, texts)).orderBy("doc_id").collect()
    left = [row["text"] for row in rows]
    assert left[0] == texts[0] and left[3:8] == texts[3:8]
    assert left[1] == "Another start here.\n" and left[2] == "Only here."
    assert left[8].count("longer list") < 12 and left[8].startswith("x\n")
    assert rows[0]["token_ids"] == "x"


def test_repeated_passages_go_from_the_middle_of_a_paragraph(spark):
    draw = np.random.default_rng(5)

    def words(n):
        return " ".join(f"w{x}" for x in draw.integers(0, 10**6, n))

    passages = [words(51) for _ in range(100)]
    texts = [f"{words(30)} {passage} {words(30)}" for _ in range(2) for passage in passages]
    phrase = words(12)
    texts += [f"{words(30)} {phrase} {words(30)}" for _ in range(20)]
    rows = line_chunks.drop_repeated_chunks(documents(spark, texts)).orderBy("doc_id").collect()
    left = [row["text"] for row in rows]
    assert left[:100] == texts[:100] and left[200:] == texts[200:]
    for before, after in zip(texts[100:200], left[100:200], strict=True):
        assert len(after.split()) <= 111 - line_chunks.LEAST_WORDS
        assert after.split()[:30] == before.split()[:30] and after.split()[-30:] == before.split()[-30:]


def test_chunks_with_equal_hashes_are_compared_in_full(spark, monkeypatch):
    draw = np.random.default_rng(9)
    passage, *others = [" ".join(f"w{x}" for x in draw.integers(0, 10**6, 80)) for _ in range(12)]
    docs = documents(spark, [*others, f"{others[0]} {passage}", f"{passage} {others[1]}", passage, f"{passage}\n{passage}"])
    want = [row["text"] for row in line_chunks.drop_repeated_chunks(docs).orderBy("doc_id").collect()]
    monkeypatch.setattr(line_chunks, "chunk_hash", lambda text: F.length(text) % 5)  # nearly all clash
    found = [row["text"] for row in line_chunks.drop_repeated_chunks(docs).orderBy("doc_id").collect()]
    assert found == want and found[:11] == others and found[13] == ""


def test_short_lines_end_chunks_by_their_hashes(spark):
    lines = [f"- item {n}" for n in range(400)]  # too short for a chunk to end within one
    text, other = "\n".join(lines), "\n".join(["Something else", *lines[100:]])
    hashes = spark.createDataFrame([(line,) for line in lines], "line string").where("xxhash64(line) % 4 = 0").collect()
    for row in documents(spark, [text, other]).select("text", line_chunks.line_blocks(F.col("text")).alias("blocks")).collect():
        assert "".join(row["blocks"]) == row["text"]
        ends = {block.rstrip("\n").split("\n")[-1] for block in row["blocks"][:-1]}
        assert ends - {"Something else"} == {found["line"] for found in hashes if found["line"] in row["text"].split("\n")[:-1]}
    chunks = documents(spark, [text]).select(F.explode(line_chunks.line_chunks(F.col("text"))).alias("c")).select("c.chunk").collect()
    assert {found["line"] for found in hashes} <= {row["chunk"].rstrip("\n").split("\n")[-1] for row in chunks} | {lines[-1]}


def test_chunks_join_to_the_text(spark):
    chunks = documents(spark, TEXTS).select("text", line_chunks.line_chunks(F.col("text")).alias("c")).collect()
    assert all(row["text"] is None or "".join(c["chunk"] for c in row["c"]) == row["text"] for row in chunks)


def test_licences_match_in_any_spelling(spark):
    mit = LICENCE_TEXTS[0][1]
    other = mit.upper().replace("LICENSE", "LICENCE").replace("\n", " ").replace("MIT LICENCE", "MIT LICENCE\n(c) 2020 A. Person\n")
    docs = documents(spark, [mit, other, mit + " and more", None, "code\nReleased under the MIT licence\nmore"])
    rows = licence_scan.find_licences(docs, licence_scan.known_licences(spark)).orderBy("doc_id").collect()
    assert [row["licence"] for row in rows] == ["MIT", "MIT", None, None, None]
    assert [row["notices"] for row in rows] == [[], [], [], [], ["MIT"]]


def test_long_licences_and_other_versions_are_known(spark):
    folder = Path("/usr/share/common-licenses")
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only",
             "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    found = {licence: (folder / name).read_text() for name, licence in files.items() if (folder / name).exists()}
    notices = {"GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2.",
               "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
               "LGPL-2.1-or-later": "Licensed under the LGPL v2.1 or later"}
    docs = documents(spark, [*found.values(), *[f"some code\n{text}" for text in notices.values()]])
    rows = licence_scan.find_licences(docs, licence_scan.known_licences(spark)).orderBy("doc_id").collect()
    assert [row["licence"] for row in rows] == [*found, None, None, None]
    assert [row["notices"] for row in rows[len(found):]] == [[licence] for licence in notices]


def test_urls_by_rule_and_reputation(spark):
    urls = [("http://A.Example.NET/en/1?q", None), ("http://b.net/x", None), ("https://net", None), (None, None), ("no url", None)]
    urls += [(f"http://bad.shop.com/{n}", 1) for n in range(40)] + [(f"http://h{n % 9}.fine.org/{n}", 0) for n in range(90)]
    pages = spark.createDataFrame([(n, url, bad) for n, (url, bad) in enumerate(urls)], "page_id long, url string, bad int")
    rules = {"net/": "block", "example.net/en/": "allow"}
    rows = host_reputation.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(row)[1:5] for row in rows[:5]] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("b.net", "/x", "net/", "block"),
        ("net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]
    assert {row["verdict"] for row in rows[5:45]} == {"block"} and {row["verdict"] for row in rows[45:]} == {"allow"}


@pytest.mark.parametrize("operator", [
    lambda docs: simhash.near_duplicates(docs, 4, 4), source_mix.mix_sources, line_chunks.drop_repeated_chunks,
    lambda docs: licence_scan.find_licences(docs, licence_scan.known_licences(docs.sparkSession)),
])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, TEXTS).limit(0)).count() == 0


def test_bpe_knows_frequent_pieces_and_starts_new_lists(spark, monkeypatch):
    import tiktoken

    ranks = word_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = [f"often said, rarely w{n} and {n * 7919}x." for n in range(300)]
    for name, value in (("FREQUENT", 5), ("SAMPLED", 0.5), ("REMEMBERED", 40), ("PORTION", 20)):
        monkeypatch.setattr(word_bpe, name, value)
    found = word_bpe.encode_texts(documents(spark, texts).coalesce(2), word_bpe.RankMap(ranks)).collect()
    assert len(found) == 300 and all(row["token_ids"] == library.encode_ordinary(texts[row["doc_id"]]) for row in found)


def test_vocabulary_stands_in_no_plan_that_shuffles(spark, monkeypatch):
    plans, frame = [], type(spark.range(1))
    fetch = frame.toArrow
    monkeypatch.setattr(frame, "toArrow", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or fetch(df))
    vocabulary = word_bpe.RankMap(word_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    encoded = word_bpe.encode_texts(documents(spark, ["some words", None]), vocabulary)
    plans.append(encoded._jdf.queryExecution().executedPlan().toString())
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)
