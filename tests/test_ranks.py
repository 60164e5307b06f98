"""Running sums, exact quantiles, summaries and group tests against hand-made values.

All values here are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tteflow.functions.clinical import AFIB_ICD, history_flag
from tteflow.operators import compare, describe
from tteflow.operators.ranks import quantiles, ranked_values
from tteflow.operators.windows import running_sums


def test_running_sums_of_a_key_spread_over_partitions(spark):
    rng = np.random.default_rng(1)
    rows = [("hot" if i % 3 else None, i, int(rng.integers(0, 9))) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, i long, x long")
    got = {(r["k"], r["i"]): r["total"] for r in running_sums(df, ["k"], ["i"], {"total": F.col("x")}, 16).collect()}
    for key in ("hot", None):
        mine = [r for r in rows if r[0] == key]
        assert [got[r[:2]] for r in mine] == np.cumsum([r[2] for r in mine]).tolist()


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(2)
    groups = {"few": [3.0], "ties": rng.integers(0, 5, 200).astype(float).tolist(), None: rng.normal(size=501).tolist()}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g string, value double")
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["g"]: r for r in quantiles(ranked_values(df, ["g"]), ["g"], probs).collect()}
    for g, values in groups.items():
        assert got[g]["n"] == len(values) and got[g]["q"] == pytest.approx(np.quantile(values, probs).tolist())


def test_summaries_and_profile(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (2.0, None), (7.0, None), (None, None)], "a double, b double")
    rows = {r["variable"]: r for r in describe.numeric_summary(df, ["a", "b"]).collect()}
    assert tuple(rows["a"])[1:] == pytest.approx((1.0, 1.75, 2.0, 3.0, 3.25, 7.0, math.sqrt(22 / 3), 1))
    assert tuple(rows["b"])[1:] == (None,) * 7 + (5,)
    profile = {r["variable"]: r for r in describe.column_profile(df, ["a", "b"]).collect()}
    a = profile["a"]
    assert (a["n"], a["missing"], a["distinct"], a["lowest"], a["highest"]) == (4, 1, 3, [1.0, 2.0, 7.0], [1.0, 2.0, 7.0])
    assert (a["info"], a["gmd"]) == pytest.approx(((1 - 10 / 64) / (1 - 1 / 16), (1 + 1 + 6 + 0 + 5 + 5) / 6))
    assert (profile["b"]["n"], profile["b"]["distinct"], profile["b"]["p50"]) == (0, 0, None)
    assert tuple(describe.distinct_keys(df.where("a = 0"), "a").first()) == (0, 0)
    assert tuple(describe.distinct_keys(df, "a").first()) == (5, 4)
    missing = {r["variable"]: tuple(r)[1:] for r in describe.missingness(df).collect()}
    assert missing == {"a": (1, 20.0), "b": (5, 100.0)}
    counts = {tuple(r) for r in describe.value_counts(df.select(F.col("a").cast("int")), "a").collect()}
    assert counts == {("1", 1), ("2", 2), ("7", 1), (None, 1)}


def test_one_way_anova(spark):
    groups = {"a": [6, 8, 4, 5, 3, 4], "b": [8, 12, 9, 11, 6, 8], "c": [13, 9, 11, 8, 7, 12]}
    df = spark.createDataFrame([("v", g, float(x)) for g, xs in groups.items() for x in xs], "variable string, group string, value double")
    row = compare.one_way_anova(df).first()
    assert (row["df1"], row["df2"]) == (2, 15)
    assert row["f"] == pytest.approx(9.2647, abs=1e-3) and row["p"] == pytest.approx(0.0024, abs=1e-4)


def test_white_space_around_codes_changes_no_flag(spark):
    slots = [f"icd9{i:02d}" for i in range(1, 11)]
    code = sorted(AFIB_ICD)[0]
    for padded in (code, f"\t{code.lower()}\n", f" {code}\r"):
        df = spark.createDataFrame([(None,) * 9 + (padded,)], ", ".join(f"{s} string" for s in slots))
        assert df.select(history_flag(AFIB_ICD)).first()[0] == 1
