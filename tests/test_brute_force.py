"""Queries without reference SQL, checked against brute-force computations."""

import math

import pandas as pd
import pytest

from starling.plans.analyses import approx_stay_quantiles_by_visa
from starling.plans.cleaning import clean_table_report
from tests.compare import duckdb_result
from starling.plans.reference_sql import CLEAN_ARRIVALS_SQL


def _bround2(x: float) -> float:
    return float(round(x, 2)) if x is not None else None


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_clean_report_matches_a_pandas_reading(spark, request, folder):
    src = request.getfixturevalue(folder)
    got = {r["table_name"]: r for r in clean_table_report(spark, src).collect()}
    for table in ("arrivals", "temperature", "demographics", "airports"):
        pdf = pd.read_parquet(f"{src}/{table}.parquet")
        rows = len(pdf)
        perc = {c: _bround2(pdf[c].isna().sum() * 100.0 / rows) for c in pdf.columns}
        dropped = sorted(c for c, p in perc.items() if p > 90)
        rest = pdf.drop(columns=dropped)
        distinct = rest.drop_duplicates()
        empty = int(distinct.isna().all(axis=1).sum())
        row = got[table]
        assert row["rows_in"] == rows
        assert list(row["dropped_columns"]) == dropped
        assert row["duplicate_rows"] == rows - len(distinct)
        assert row["empty_rows"] == empty
        assert row["rows_out"] == len(distinct) - empty


def test_stay_quantiles_lie_within_the_rank_error(spark, sf001):
    cols, rows = duckdb_result(sf001, CLEAN_ARRIVALS_SQL)
    clean = pd.DataFrame(rows, columns=cols)
    stays = clean[(clean.depdate.notna()) & (clean.arrdate.notna())]
    stays = stays[stays.depdate >= stays.arrdate]
    stays = stays.assign(stay=stays.depdate - stays.arrdate)
    got = {r["i94visa"]: r for r in approx_stay_quantiles_by_visa(spark, sf001).collect()}
    groups = {(None if (isinstance(k, float) and math.isnan(k)) else int(k)): g.stay.sort_values().tolist()
              for k, g in stays.groupby("i94visa", dropna=False)}
    assert set(got) == set(groups)
    for visa, values in groups.items():
        n = len(values)
        row = got[visa]
        assert row["stays"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = values[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= row[col] <= hi, (visa, col, row[col], lo, hi)
