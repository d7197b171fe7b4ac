"""Quality rules, vector codes and the manifest against plain versions, over small rows made up
for the tests."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.llm import merkle_manifest, quality_rules, vector_codes

WORD = r"[^\x20\x09-\x0D]+"
TEXTS = [None, "", " ", "\n", "a", "a\n\na\n", "a b c a b c", "a a a a", "# é\n# é\n \n ", "\n\nx\n", "x\ny", "one two three\n" * 40,
         " ".join(f"w{n}" for n in range(60)), "a b c", "a b", "x\r\nx\r\nx", "日本 $$ 語 <>|", "end\n", "\x0b\x0c z" * 3, "ab " * 70_000]


def counted(text):
    words = re.findall(WORD, text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {n + k for n, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), sum(letter in "#*$%&|<>" for letter in text or ""),
            len(lines) - len(set(lines)), len(repeated))


def test_texts_are_counted_as_by_hand(spark):
    rows = [(n, text, "s", 1) for n, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, source string, n_words int")
    found = quality_rules.count_documents(docs).collect()
    assert len(found) == 2 * len(TEXTS)
    for row in found:
        assert tuple(row)[2:] == counted(TEXTS[row["doc_id"]]), TEXTS[row["doc_id"]]


def test_bad_sites_go_and_small_ones_stay(spark):
    good = " ".join(f"word{n}" for n in range(60))
    noisy = good + " #" * 30
    rows = [(good, f"good{n % 5}") for n in range(500)] + [(noisy, "bad")] * 90 + [(good, "bad")] * 10 + [(noisy, None)]
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "doc_id long, text string, source string")
    judged = quality_rules.judge_documents(quality_rules.count_documents(docs)).collect()
    assert {row["site"] for row in judged if not row["kept"]} == {"bad"} and sum(row["kept"] for row in judged) == 501
    assert not any(row["base_failed"] for row in judged)
    rates = {row["site"]: row["site_rate"] for row in judged}
    assert 0.8 < rates["bad"] < 0.9 and rates["good0"] < 0.1 and rates[None] < 1
    assert quality_rules.judge_documents(quality_rules.count_documents(docs.limit(0))).count() == 0


def nearest(parts, books):
    """Codes and summed errors of ``parts(row, part, place)`` by comparing with every entry."""
    apart = ((parts[:, :, None] - books) ** 2).sum(axis=3)
    return apart.argmin(axis=2), apart.min(axis=2).sum(axis=1)


def plain_codes(vectors, rounds):
    parts = np.floor(vectors * 1024).astype(np.int64).reshape(len(vectors), 4, -1)
    books = parts[:256].transpose(1, 0, 2).copy()
    for _ in range(rounds):
        codes, _ = nearest(parts, books)
        for part, entry in np.ndindex(books.shape[:2]):
            if (codes[:, part] == entry).any():
                mine = parts[codes[:, part] == entry, part]
                books[part, entry] = mine.sum(axis=0) // len(mine)
    return *nearest(parts, books), books


@pytest.mark.parametrize("size", [1.0, 1e4])
def test_codes_equal_plain_rounds(spark, size):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(20, 1, 8)) + random.normal(size=(20, 40, 8)) / 8).reshape(-1, 8) * size
    vectors[100:300] = vectors[100]  # many copies, also in the first codebooks
    rows = [(n, vector.tolist(), n % 3 or None, "x") for n, vector in enumerate(vectors)]
    odd = [(-1, None, 1, "x"), (-2, [float("nan")] * 8, 1, "x"), (-3, [None] * 8, 1, "x"), (-4, [float("inf")] * 8, 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, codes string").repartition(5)
    coded, books = vector_codes.compress_vectors(table)
    codes, error, want = plain_codes(vectors, rounds=4)
    assert (books == want).all()
    assert [(row["codes"], row["error"]) for row in coded.orderBy("vec_id").collect()] == list(zip(codes.tolist(), error.tolist()))


def test_bounds_spare_distances(monkeypatch):
    random = np.random.default_rng(4)
    points = (random.normal(size=(64, 1, 4)) * 1000 + random.normal(size=(64, 50, 4)) * 30).reshape(-1, 4).astype(np.int64)
    computed, whole = [], vector_codes.squared_distances

    def counting(some, entries):
        computed[-1] += len(some) * len(entries)
        return whole(some, entries)

    monkeypatch.setattr(vector_codes, "squared_distances", counting)
    history = [points[::50][None]]
    state = np.zeros(len(points), int), np.zeros((len(points), 4)), np.zeros((len(points), 4), int)
    for _ in range(3):
        computed.append(0)
        error = vector_codes.assign(points, history[-1][0], vector_codes.group_moves(history)[:, 0], *state)
        assert (error == whole(points, history[-1][0]).min(axis=1)).all()
        history.append(np.stack([points[state[0] == n].mean(axis=0) for n in range(64)]).astype(np.int64)[None])
    assert computed[0] == points.shape[0] * 64 > 2 * computed[2]


def test_odd_vectors_have_codes(spark):
    table = spark.createDataFrame([(1, [1.0], None), (1, [2.0, 3.0], 5), (None, [], 5), (3, [1e30] * 5, 5)],
                                  "vec_id long, embedding array<double>, label int")
    coded, books = vector_codes.compress_vectors(table)
    rows = coded.collect()
    assert len(rows) == 4 and books.shape == (4, 4, 2) and all(row["error"] == 0 for row in rows)
    assert vector_codes.compress_vectors(table.limit(0))[0].count() == 0


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][n:n + 3]) for n in range(0, len(found[-1]), 3)])
    return found


def fold(tree, place, leaf):
    passed = []
    for level in tree[:-1]:
        start = place // 3 * 3
        before, after = level[start:place], level[place + 1:start + 3]
        leaf, place = digest(*before, leaf, *after), place // 3
        passed += before + after
    return leaf, passed


@pytest.mark.parametrize("upper_nodes", [5, 50_000])
def test_leaves_climb_to_the_root(spark, monkeypatch, upper_nodes):
    monkeypatch.setattr(merkle_manifest, "UPPER_NODES", upper_nodes)
    sources = ["a"] * 100 + ["b"] + ["c"] * 3 + [None] * 10 + ["é"] * 4 + ["Z"] * 28
    rows = [(source, n // 2 or None, digest(str(n // 3)), digest(str(n if n % 5 == 0 else n // 3)), "x") for n, source in enumerate(sources)]
    table = spark.createDataFrame(rows, "source string, doc_id long, hash string, found string, tree string").drop("tree")
    table = table.withColumns({name: F.unhex(name) for name in ("hash", "found")})
    manifest = merkle_manifest.build_manifest(table)
    checked = {row["leaf"]: row for row in merkle_manifest.check_leaves(manifest, "found").collect()}

    groups = defaultdict(list)
    for source, doc_id, known, found, _ in rows:
        groups[source].append((doc_id is not None, doc_id or 0, known, found))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [levels([row[2] for row in sorted(groups[name])]) for name in names]
    top = levels([tree[-1][0] for tree in trees])
    assert manifest.root[1].hex() == top[-1][0]
    leaf = {row["leaf"]: row for row in manifest.leaves.collect()}
    assert sorted(leaf) == sorted(checked) == list(range(len(rows)))
    for place, row in leaf.items():
        source = names.index(row["source"])
        subroot, lower = fold(trees[source], place - row["tree"], row["found"].hex())
        root, upper = fold(top, source, subroot)
        assert (checked[place]["folded"].hex(), checked[place]["proof"].hex()) == (root, digest(*lower, *upper))
        assert (root == top[-1][0]) == (row["found"] == row["hash"])


def test_single_and_missing_leaves(spark):
    table = spark.createDataFrame([("a", 1, b"x" * 32)], "source string, doc_id long, hash binary")
    alone = merkle_manifest.build_manifest(table)
    found = merkle_manifest.check_leaves(alone, "hash").first()
    assert alone.root[1] == found["folded"] == b"x" * 32 and found["proof"].hex() == digest()
    empty = merkle_manifest.build_manifest(table.limit(0))
    assert empty.root is None and merkle_manifest.check_leaves(empty, "hash").count() == 0


def test_fields_of_a_leaf_cannot_run_into_each_other(spark):
    row = spark.createDataFrame([(12, None, "é", "")], "a int, b string, c string, d string")
    assert row.select(merkle_manifest.leaf_hash(*map(F.col, "abcd"))).first()[0].hex() == digest("2:12", "-", "2:é", "0:")
