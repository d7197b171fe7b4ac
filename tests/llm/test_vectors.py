"""Vector searches against brute force, over small tables made up for the tests."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.llm.neighbour_graph import nearest_neighbours
from starling.llm.pivot_search import largest_products, pivot_search


def vectors(spark, count=1500):
    random = np.random.default_rng(2)
    rows = random.normal(size=(count, 12)).astype(np.float32)
    rows[50:400] = rows[50]  # many copies
    table = [(n, row.tolist(), "x") for n, row in enumerate(rows)]
    odd = [(9000, None, "x"), (9100, [0.0] * 12, "x"), (9200, [float("nan")] * 12, "x"), (9300, [1.0, None], "x"), (9400, [], "x")]
    return rows, spark.createDataFrame(table + odd, "vec_id long, embedding array<float>, vector string")


def test_neighbours_are_found_and_ties_go_to_smaller_ids(spark):
    rows, table = vectors(spark)
    found = nearest_neighbours(table, F.col("vec_id") % 100 == 0, k=10).orderBy("query_id", "rank").collect()
    hits = 0
    for query in range(0, len(rows), 100):
        distance = np.sqrt(((rows.astype(float) - rows[query].astype(float)) ** 2).sum(axis=1))
        best = [n for n in np.lexsort((np.arange(len(rows)), distance)) if n != query][:10]
        mine = [row for row in found if row["query_id"] == query]
        assert np.allclose([row["score"] for row in mine], distance[[row["vec_id"] for row in mine]], atol=1e-12)
        hits += len({row["vec_id"] for row in mine} & set(best))
        if 50 <= query < 400:
            assert [row["vec_id"] for row in mine] == best
    assert hits >= 0.9 * len(found) and len(found) == 150


def test_products_are_exact(spark):
    rows, table = vectors(spark)
    whole = np.vstack([np.floor(rows.astype(float) * 64), np.zeros((1, 12))]).astype(int)
    ids = np.append(np.arange(len(rows)), 9100)
    found = largest_products(table, F.col("vec_id") % 100 == 0, k=20).orderBy("query_id", "rank").collect()
    for query, vector in zip(ids.tolist(), whole, strict=True):
        if query % 100 == 0:
            score = whole @ vector
            best = [n for n in np.lexsort((ids, -score)) if ids[n] != query][:20]
            assert [(row["vec_id"], row["score"]) for row in found if row["query_id"] == query] == [(ids[n], score[n]) for n in best]


def test_many_queries_are_answered_together():
    random = np.random.default_rng(8)
    rows = random.normal(size=(20_000, 64)).astype(np.float32) / 8
    rows[5000:9000] = rows[5000]  # many copies
    search = pivot_search(20, 64, np.arange(len(rows)), rows)
    began = time.process_time()
    found = [search(np.arange(at, at + 250), rows[at:at + 250]) for at in range(4000, 6000, 250)]
    assert time.process_time() - began < 10  # 5 ms a query
    whole = np.floor(rows.astype(float) * 64)
    place, ids, scores = found[4]
    for query in (0, 100):
        products = whole @ whole[5000 + query]
        best = np.lexsort((np.arange(len(rows)), -products))[:21]
        mine = place == query
        order = np.lexsort((ids[mine], -scores[mine]))
        assert ids[mine][order].tolist() == best.tolist() and scores[mine][order].tolist() == products[best].tolist()


def test_few_or_no_candidates(spark):
    _, table = vectors(spark)
    few = table.where("vec_id < 3")
    assert largest_products(few, F.lit(True), k=20).count() == 6 == nearest_neighbours(few, F.lit(True), k=10).count()
    assert largest_products(table.limit(0), F.lit(True), k=20).count() == 0


def test_products_of_very_large_components(spark):
    random = np.random.default_rng(4)
    rows = [(random.normal(size=40) * 10.0 ** random.integers(0, 8)).astype(np.float32).tolist() for _ in range(300)]
    rows += [[3e38] * 40, [-3e38] * 40, rows[7], rows[7]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    found = largest_products(table, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect()
    whole = [[int(np.floor(x * 64)) for x in np.array(row, np.float32).astype(float)] for row in rows]
    for query in range(0, len(rows), 10):
        scores = {n: max(-2**63, min(2**63 - 1, sum(x * y for x, y in zip(whole[query], row, strict=True))))
                  for n, row in enumerate(whole) if n != query}
        best = sorted(scores, key=lambda n: (-scores[n], n))[:5]
        mine = [(row["vec_id"], row["score"]) for row in found if row["query_id"] == query]
        assert [score for _, score in mine] == [scores[n] for n in best]
        assert all(scores[n] == score for n, score in mine)
        if scores[best[0]] < 2**63 - 1:
            assert [n for n, _ in mine] == best


@pytest.mark.parametrize("clusters", [50, 300])
def test_neighbours_in_tight_clusters_are_found(spark, clusters):
    random = np.random.default_rng(6)
    centres = random.normal(size=(clusters, 32))
    rows = (centres[random.integers(0, clusters, 6000)] + 0.01 * random.normal(size=(6000, 32))).astype(np.float32)
    table = spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(rows)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table.coalesce(1), F.col("vec_id") % 100 == 0, k=10).collect()
    hits = 0
    for query in range(0, len(rows), 100):
        distance = ((rows.astype(float) - rows[query].astype(float)) ** 2).sum(axis=1)
        best = [n for n in np.argsort(distance)[:11] if n != query][:10]
        hits += len(set(best) & {row["vec_id"] for row in found if row["query_id"] == query})
    assert hits >= 0.9 * 600
