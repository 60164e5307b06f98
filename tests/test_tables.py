"""Edge cases of typed ingest, hand-over files, cross-tabs and competing-risk tables."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from tteflow.operators import cox, curves, describe
from tteflow.operators.finegray import finegray_rows
from tteflow.sources.extracts import conform, lower_names


def test_conform_can_carry_undeclared_columns(spark):
    df = spark.createDataFrame([("7", float("nan"))], "ID string, Extra double")
    schema = T.StructType([T.StructField("id", T.LongType())])
    assert conform(df, schema).columns == ["id"]
    kept = conform(df, schema, keep_others=True)
    assert [tuple(r) for r in kept.collect()] == [(7, None)]


def test_colliding_names_fail(spark):
    with pytest.raises(ValueError, match="collide"):
        lower_names(spark.range(1).selectExpr("id as x", "id + 1 as X"))


def test_contingency_counts_levels_seen_only_beside_nulls(spark):
    df = spark.createDataFrame([("x", "a"), ("y", None), (None, "b"), ("x", "a")], "a string, b string")
    got = {(r["a"], r["b"]): r["n"] for r in describe.contingency(df, "a", "b").collect()}
    assert got == {("x", "a"): 2, ("x", "b"): 0, ("y", "a"): 0, ("y", "b"): 0}


def test_finegray_weight_drops_at_once_when_a_censoring_ties_with_a_competing_event(spark):
    df = spark.createDataFrame([(1, 2, 2), (2, 2, 0), (3, 3, 1), (4, 4, 0), (5, 5, 1)], "id int, t int, s int")
    rows = finegray_rows(df, "id", "t", "s").where("id = 1").orderBy("fgstart").collect()
    got = [(r["fgstart"], r["fgstop"], round(r["fgwt"], 9)) for r in rows]
    # Five are at risk at 2, where one is censored: G = 4/5. Two are at risk at 4: G = 4/5 * 1/2.
    assert got == [(0, 2, 1), (2, 4, 0.8), (4, 5, 0.4)]


def test_incidence_has_a_variance_when_all_at_risk_have_an_event(spark):
    df = spark.createDataFrame([(1, 1, "g"), (2, 0, "g"), (3, 2, "g"), (4, 1, "g")], "t int, s int, g string")
    last = curves.aalen_johansen(df, "t", "s", "g").orderBy("time").collect()[-1]
    assert last["surv"] == 0
    assert last["var1"] > 0 and last["var2"] > 0


def test_time_effect_of_a_constant_term_is_null(spark):
    rows = [(float(t), t % 2, t % 3 == 0, 1) for t in range(1, 25)]
    df = spark.createDataFrame(rows, "t double, e int, x boolean, c int").selectExpr("t", "e", "int(x) x", "c")
    fit = next(iter(cox.fit_cox(df, "t", "e", ["x", "c"], tt=["x", "c"]).groups.values()))
    assert dict(zip(fit.names, fit.active.tolist())) == {"x": True, "c": False, "x:t": True, "c:t": False}
