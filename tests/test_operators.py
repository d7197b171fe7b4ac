
import pytest

from starling.operators import (
    clean, clean_report, clean_table, dense_ids, histogram, lookup_join, sparse_columns,
)
from starling.operators.clean import row_copies
from starling.plans.quality import foreign_keys, row_counts


def test_sparse_rule_is_strictly_above_90_percent(spark):
    rows = [(None if i < 90 else i, None if i < 91 else i) for i in range(100)]
    df = spark.createDataFrame(rows, "a int, b int")
    assert sparse_columns(df) == ["b"]


def test_strict_rounds_before_the_test_and_loose_does_not(spark):
    rows = [(None,)] * 22501 + [("x",)] * 2499
    df = spark.createDataFrame(rows, "a string")
    assert sparse_columns(df) == []
    assert sparse_columns(df, loose=True) == ["a"]


def test_protected_columns_and_empty_tables_drop_nothing(spark):
    df = spark.createDataFrame([(None, 1)] * 10, "a int, b int")
    assert sparse_columns(df, keep=["a"]) == []
    assert sparse_columns(spark.createDataFrame([], "a int")) == []


def test_cleaner_counts_duplicates_then_empty_rows(spark):
    full = [(i, f"r{i}") for i in range(10)]
    df = spark.createDataFrame(full + [(None, None)] * 3, "a int, b string")
    report = clean_report(df, "t").first()
    assert (report["rows_in"], report["duplicate_rows"], report["empty_rows"], report["rows_out"]) == (13, 2, 1, 10)
    cleaned, dropped = clean_table(df, keep=df.columns)
    assert cleaned.count() == 10 and dropped == []


def test_cleaner_keeps_rows_differing_only_in_an_index_column(spark):
    df = spark.createDataFrame([("0", 1), ("1", 1)], "unnamed_0 string, v int")
    cleaned, _ = clean_table(df, keep=df.columns)
    assert cleaned.count() == 2


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [(y, g) for y in [None, 1950, 1990, 1970] for g in [None, "M", "F"]]
    one = spark.createDataFrame(rows, "y int, g string").coalesce(1)
    seven = spark.createDataFrame(list(reversed(rows)), "y int, g string").repartition(7)
    a = dense_ids(one, ["y", "g"], "id").df.collect()
    b = dense_ids(seven, ["y", "g"], "id").df.collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    ordered = sorted(a, key=lambda r: r["id"])
    assert [r["id"] for r in ordered] == list(range(1, 13))
    assert (ordered[0]["y"], ordered[0]["g"]) == (None, None)
    assert (ordered[1]["y"], ordered[1]["g"]) == (None, "F")


def test_ids_continue_after_a_start(spark):
    df = spark.createDataFrame([("b",), ("a",)], "k string")
    got = {r["k"]: r["id"] for r in dense_ids(df, ["k"], "id", start=10).df.collect()}
    assert got == {"a": 11, "b": 12}


def test_null_safe_lookup_join_keeps_null_keys(spark):
    left = spark.createDataFrame([(1, None), (2, "x")], "id int, k string")
    dim = spark.createDataFrame([(None, 7), ("x", 8)], "k string, v int")
    safe = {r["id"]: r["v"] for r in lookup_join(left, dim, [("k", "k")], ["v"], "inner", null_safe=True, rows=2).collect()}
    plain = {r["id"]: r["v"] for r in lookup_join(left, dim, [("k", "k")], ["v"], "inner", rows=2).collect()}
    assert safe == {1: 7, 2: 8} and plain == {2: 8}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in range(11)] + [(None,)], "v double")
    bins = {r["bin"]: r for r in histogram(df, "v").collect()}
    assert len(bins) == 10 and bins[10]["count"] == 2 and bins[1]["count"] == 1
    assert sum(r["count"] for r in bins.values()) == 11
    assert bins[3]["lower"] == 2.0 and bins[3]["upper"] == 3.0
    const = histogram(spark.createDataFrame([(4.0,), (4.0,)], "v double"), "v").collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in const] == [(1, 4.0, 4.0, 2)]
    assert histogram(spark.createDataFrame([(None,)], "v double"), "v").count() == 0


def test_empty_table_fails_the_row_count_check(spark):
    empty = spark.createDataFrame([], "a int")
    row = row_counts({"t": empty}).first()
    assert (row["row_count"], row["passed"]) == (0, False)


def test_foreign_key_report_counts_matches_orphans_and_nulls(spark):
    from starling.schemas import FACT_FOREIGN_KEYS

    cols = ", ".join(f"{c} string" for c in FACT_FOREIGN_KEYS)
    fact = spark.createDataFrame([("P1",) * 9, ("P9",) * 9, (None,) * 9], cols)
    tables = {"fact_immigration": fact}
    for fk, (table, key) in FACT_FOREIGN_KEYS.items():
        tables[table] = spark.createDataFrame([("P1",)], f"{key} string")
    rows = {r["fk_column"]: r for r in foreign_keys(tables).collect()}
    port = rows["iata_code_i94port"]
    assert (port["matched"], port["orphans"], port["nulls"]) == (1, 1, 1)
    assert all(r["matched"] + r["orphans"] + r["nulls"] == 3 for r in rows.values())


def test_rows_told_apart_by_a_key_have_the_same_copies(spark):
    nan = float("nan")
    rows = [(1.0, "a"), (1.0, "a"), (1.0, "b"), (2.0, None), (3.0, "c"), (None, "d"), (None, "d"), (None, "e"),
            (nan, "f"), (nan, "f"), (None, None), (nan, None)]
    df = spark.createDataFrame(rows, "id double, v string")

    def counted(copies):
        return sorted(map(str, copies.collect()))

    assert counted(row_copies(df, "id")) == counted(row_copies(df))
    cleaned, _ = clean_table(df, keep=df.columns, key="id")
    assert counted(cleaned) == counted(clean_table(df, keep=df.columns)[0])
    assert cleaned.count() == 7


def test_a_lone_row_without_values_goes(spark):
    df = spark.createDataFrame([(None, None), (1, "a")], "id int, v string")
    assert [tuple(row) for row in clean_table(df, keep=df.columns, key="id")[0].collect()] == [(1, "a")]


def test_zero_has_one_sign_in_rows_without_copies(spark):
    df = spark.createDataFrame([(1, -0.0), (2, -0.0), (2, 0.0)], "id int, v double")
    assert sorted(str(row["v"]) for row in row_copies(df, "id").collect()) == ["0.0", "0.0"]


def test_rows_are_shuffled_once_when_too_many_share_a_key(spark, monkeypatch):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d")], "id int, v string")
    monkeypatch.setattr(clean, "BROADCAST_MAX_ROWS", 1)
    copies = row_copies(df, "id")
    assert "Join" not in copies._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, copies.collect())) == [(1, "a", 2), (2, "b", 1), (2, "c", 1), (3, "d", 1)]
