"""Physical-plan properties that matter at scale."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from starling.functions.text import title_case
from starling.plans.model import WarehouseBuild


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_joins_broadcast_and_run_no_python(spark, sf0001):
    build = WarehouseBuild(spark, sf0001)
    plan = _plan(build.fact)
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_cleaned_arrivals_never_read_the_sparse_columns(spark, sf0001):
    plan = _plan(WarehouseBuild(spark, sf0001).clean)
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for column in ("occup", "entdepu", "insnum"):
        assert column not in read_schema


_TEXT = st.text(alphabet=st.sampled_from(list("abcXYZéÉñÑ -'1.,")), max_size=20)


@settings(max_examples=40, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=8))
def test_title_case_agrees_with_python(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "v string")
    got = [r[0] for r in df.select(title_case(F.col("v"))).collect()]
    assert got == [w.title() for w in words]
