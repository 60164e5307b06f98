"""Descriptive statistics and group tests against golden and brute-force values."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from tteflow.functions.stats import chisq_sf, f_sf, normal_two_sided
from tteflow.operators import compare, describe


def test_tails():
    assert chisq_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert normal_two_sided(1.959963984540054) == pytest.approx(0.05, abs=1e-12)
    assert f_sf(3.0, 2, 10) == pytest.approx(0.0953674, abs=1e-6)


def test_medication_chi_square_golden(spark):
    # published discharge-medication counts by phenotype (value 1 out of group size)
    groups = {"hfmef": (137, 2370), "hfpef": (27, 667), "hfref": (225, 2619), "normal": (96, 4740)}
    cells = []
    for g, (yes, total) in groups.items():
        cells += [("spiro", "1", g, yes), ("spiro", "0", g, total - yes)]
    df = spark.createDataFrame(cells, "variable string, level string, group string, n long")
    r = compare.chi_square(df).collect()[0]
    assert r["chisq"] == pytest.approx(172.2290, abs=1e-4)
    assert r["df"] == 3


def test_rank_sum_example(spark):
    rows = [("k", float(v), 1) for v in (1, 2, 2, 5)] + [("k", float(v), 0) for v in (2, 3, 6, 7, 8)]
    df = spark.createDataFrame(rows, "key string, y double, first int")
    r = compare.rank_sum(df, "key", "y", "first").collect()[0]
    assert r["w"] == 3
    assert r["z"] == pytest.approx(-1.6194, abs=1e-4)
    assert r["p"] == pytest.approx(0.1054, abs=1e-4)


def test_kruskal_wallis_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [("v", float(rng.integers(0, 6)), str(rng.integers(0, 3))) for _ in range(60)]
    df = spark.createDataFrame(rows, "variable string, value double, group string")
    got = compare.kruskal_wallis(df).collect()[0]
    vals = np.array([r[1] for r in rows])
    grp = np.array([r[2] for r in rows])
    order = np.argsort(vals, kind="mergesort")
    ranks = np.empty(len(vals))
    sv = vals[order]
    i = 0
    while i < len(sv):
        j = i
        while j + 1 < len(sv) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    n = len(vals)
    h = 12 / (n * (n + 1)) * sum(ranks[grp == g].sum() ** 2 / (grp == g).sum() for g in set(grp)) - 3 * (n + 1)
    _, counts = np.unique(vals, return_counts=True)
    h /= 1 - (counts ** 3 - counts).sum() / (n ** 3 - n)
    assert got["h"] == pytest.approx(h, rel=1e-10)


def test_column_profile_brute_force(spark):
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, None, 5.0, 3.0, 5.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = describe.column_profile(df, ["x"]).collect()[0]
    xs = [v for v in values if v is not None]
    n = len(xs)
    gmd = sum(abs(a - b) for a, b in itertools.combinations(xs, 2)) / (n * (n - 1) / 2)
    _, counts = np.unique(xs, return_counts=True)
    info = (1 - ((counts / n) ** 3).sum()) / (1 - 1 / n ** 2)
    assert r["n"] == n and r["missing"] == 1 and r["distinct"] == len(counts)
    assert r["gmd"] == pytest.approx(gmd)
    assert r["info"] == pytest.approx(info)
    assert r["p25"] == pytest.approx(float(np.quantile(xs, 0.25)))
    assert r["lowest"] == [1.0, 2.0, 3.0, 4.0, 5.0]
    assert r["highest"] == [3.0, 4.0, 5.0, 6.0, 9.0]


def test_contingency_shows_zero_cells(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), (None, "y"), ("b", None)], "a string, b string")
    got = {(r["a"], r["b"]): r["n"] for r in describe.contingency(df, "a", "b").collect()}
    assert got == {("a", "x"): 1, ("a", "y"): 1, ("b", "x"): 1, ("b", "y"): 0}
