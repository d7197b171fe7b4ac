"""Small hand-built inputs for the tests. All values are made up for the tests."""

from __future__ import annotations

from starling.schemas import RAW_ARRIVAL_SCHEMA


def raw_arrival(**values) -> tuple:
    """One raw arrival row (doubles and strings) with plausible defaults."""
    row = {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 4.0, "i94cit": 101.0, "i94res": 101.0,
           "i94port": "AAA", "arrdate": 20545.0, "i94mode": 1.0, "i94addr": "NY", "depdate": 20550.0,
           "i94bir": 30.0, "i94visa": 2.0, "count": 1.0, "dtadfile": "20160401", "visapost": "V1",
           "occup": None, "entdepa": "G", "entdepd": "R", "entdepu": None, "matflag": "M",
           "biryear": 1986.0, "dtaddto": "10012016", "gender": "F", "insnum": None, "airline": "XA",
           "admnum": 55000000001.0, "fltno": "00001", "visatype": "B2"}
    row.update(values)
    return tuple(row[f.name] for f in RAW_ARRIVAL_SCHEMA.fields)


def raw_arrivals(spark, rows):
    return spark.createDataFrame([raw_arrival(**r) for r in rows], RAW_ARRIVAL_SCHEMA)
