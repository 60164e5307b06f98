"""Curves against hand-worked and textbook values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tteflow.operators import curves
from tteflow.plans.curve_jobs import state_readings
from tteflow.plans.stage_jobs import home_days
from tteflow.sources.extracts import first_stored_rows

# Remission weeks of the classic 21-patient treated arm; negative means censored.
TREATED = [6, 6, 6, -6, 7, -9, 10, -10, -11, 13, 16, -17, -19, -20, 22, 23, -25, -32, -32, -34, -35]
PLACEBO = [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23]


def leukaemia(spark):
    rows = [("t", float(abs(w)), int(w > 0)) for w in TREATED]
    rows += [("p", float(w), 1) for w in PLACEBO]
    return spark.createDataFrame(rows, "arm string, time double, event int")


def test_kaplan_meier_treated_arm(spark):
    km = curves.kaplan_meier(leukaemia(spark), "time", "event", group="arm")
    got = {r["time"]: r for r in km.where("cohort = 't'").collect()}
    expected = {
        6: (21, 3, 0.8571, 0.0764, 0.7198, 1.0),
        7: (17, 1, 0.8067, 0.0869, 0.6531, 0.9964),
        10: (15, 1, 0.7529, 0.0963, 0.5859, 0.9676),
        13: (12, 1, 0.6902, 0.1068, 0.5096, 0.9348),
        16: (11, 1, 0.6275, 0.1141, 0.4394, 0.8960),
        22: (7, 1, 0.5378, 0.1282, 0.3370, 0.8582),
        23: (6, 1, 0.4482, 0.1346, 0.2488, 0.8074),
    }
    for t, (n, d, s, se, lo, hi) in expected.items():
        r = got[float(t)]
        assert (r["n_risk"], r["n_event"]) == (n, d)
        assert r["estimate"] == pytest.approx(s, abs=1e-4)
        assert r["std_error"] == pytest.approx(se, abs=1e-4)
        assert r["conf_low"] == pytest.approx(lo, abs=1e-4)
        assert r["conf_high"] == pytest.approx(hi, abs=1e-4)
    # censor-only times are rows too, and the risk set shrinks by what leaves
    assert got[9.0]["n_event"] == 0 and got[9.0]["n_censor"] == 1
    rows = sorted(got.values(), key=lambda r: r["time"])
    for a, b in zip(rows, rows[1:]):
        assert b["n_risk"] == a["n_risk"] - a["n_event"] - a["n_censor"]
        assert b["estimate"] <= a["estimate"] + 1e-15


def test_kaplan_meier_pooled_and_zero(spark):
    km = curves.kaplan_meier(leukaemia(spark), "time", "event", group="arm")
    pooled = km.where("cohort = 'all'").orderBy("time").collect()
    assert pooled[0]["n_risk"] == 42
    placebo = km.where("cohort = 'p'").orderBy("time").collect()
    last = placebo[-1]
    assert last["estimate"] == 0.0
    assert last["std_error"] is None and last["conf_low"] is None


def six_subjects(spark):
    rows = [("a", float(t), s) for t, s in zip(range(1, 7), [1, 2, 0, 1, 0, 1])]
    return spark.createDataFrame(rows, "g string, time double, status int")


def test_aalen_johansen_six_subjects(spark):
    aj = curves.aalen_johansen(six_subjects(spark), "time", "status", "g")
    got = {r["time"]: r for r in aj.collect()}
    assert sorted(got) == [1.0, 2.0, 4.0, 6.0]
    assert got[1.0]["cif1"] == pytest.approx(1 / 6)
    assert got[2.0]["cif1"] == pytest.approx(1 / 6)
    assert got[4.0]["cif1"] == pytest.approx(7 / 18)
    assert got[6.0]["cif1"] == pytest.approx(5 / 6)
    assert got[4.0]["surv"] == pytest.approx(4 / 9)
    assert got[4.0]["cif2"] == pytest.approx(1 / 6)
    for r in got.values():
        assert r["surv"] + r["cif1"] + r["cif2"] == pytest.approx(1.0)


def test_aalen_johansen_variance_matches_direct_sum(spark):
    aj = curves.aalen_johansen(six_subjects(spark), "time", "status", "g")
    rows = sorted(aj.collect(), key=lambda r: r["time"])
    # direct evaluation of the variance sum at t = 4 (rows at 1, 2, 4)
    n = [6, 5, 3]
    d = [1, 1, 1]
    d1 = [1, 0, 1]
    s_prev = [1.0, 5 / 6, 2 / 3]
    cif = [1 / 6, 1 / 6, 7 / 18]
    t = 2
    var = 0.0
    for u in range(t + 1):
        dd = cif[t] - cif[u]
        var += dd * dd * d[u] / (n[u] * (n[u] - d[u]))
        var += s_prev[u] ** 2 * d1[u] * (n[u] - d1[u]) / n[u] ** 3
        var -= 2 * dd * s_prev[u] * d1[u] / n[u] ** 2
    assert rows[2]["var1"] == pytest.approx(var)
    assert rows[2]["low1"] < rows[2]["cif1"] < rows[2]["high1"]


def intervals(spark):
    rows = [
        ("A", "x", 0, 10, 1), ("A", "x", 10, 27, 1), ("A", "x", 27, 100, 0),
        ("B", "x", 0, 20, 0), ("C", "x", 0, 10, 1), ("C", "x", 10, 50, 0),
    ]
    return spark.createDataFrame(rows, "scrssn string, cohort string, tstart int, tstop int, chf int")


def test_mean_cumulative_function(spark):
    mcf = curves.mean_cumulative(intervals(spark), "cohort")
    got = {(r["cohort"], r["time"]): r for r in mcf.collect()}
    assert got[("x", 10)]["mcf"] == pytest.approx(2 / 3)
    assert got[("x", 10)]["n_risk"] == 3
    assert got[("x", 27)]["mcf"] == pytest.approx(7 / 6)
    assert got[("all", 27)]["mcf_per_100"] == pytest.approx(700 / 6)


def test_mcf_bootstrap_brackets_estimate(spark):
    rows = []
    for i in range(60):
        end = 50 + i
        rows.append((f"s{i}", "x", 0, 5 + i % 7, 1))
        rows.append((f"s{i}", "x", 5 + i % 7, end, 0))
    df = spark.createDataFrame(rows, "scrssn string, cohort string, tstart int, tstop int, chf int")
    out = curves.mean_cumulative_bootstrap(df, "cohort", "scrssn", replicates=200)
    base = {(r["cohort"], r["time"]): r["mcf"] for r in curves.mean_cumulative(df, "cohort").collect()}
    for r in out.collect():
        assert r["mcf"] == pytest.approx(base[(r["cohort"], r["time"])], abs=1e-9)
        assert r["lower"] <= r["mcf"] <= r["upper"]
        assert r["se"] >= 0


def test_curve_at_times_and_median(spark):
    km = curves.kaplan_meier(leukaemia(spark), "time", "event", group="arm")
    at = curves.curve_at_times(km, [5.0, 6.0, 30.0, 40.0])
    got = {(r["cohort"], r["horizon"]): r for r in at.collect()}
    assert got[("t", 5.0)]["estimate"] == 1.0 and got[("t", 5.0)]["n_risk"] == 21
    assert got[("t", 6.0)]["estimate"] == pytest.approx(0.8571, abs=1e-4)
    assert got[("t", 6.0)]["n_risk"] == 21
    assert got[("t", 30.0)]["estimate"] == pytest.approx(0.4482, abs=1e-4)
    assert ("t", 40.0) not in got
    assert ("p", 30.0) not in got
    counts = km.groupBy("cohort").agg({"n_event": "sum"}).withColumnRenamed("sum(n_event)", "events")
    counts = counts.withColumn("n", counts["events"])
    med = {r["cohort"]: r for r in curves.median_times(km, counts).collect()}
    assert med["t"]["median"] == 23.0
    assert med["p"]["median"] == 8.0


def six(spark):
    rows = [("x", float(t), s) for t, s in enumerate([1, 2, 0, 1, 0, 1], start=1)]
    return spark.createDataFrame(rows, "cohort string, time double, status int")


def test_states_at_a_horizon(spark):
    got = {r["state"]: r for r in state_readings(six(spark), "time", "status", [0.5, 4.0, 7.0]).collect() if r["horizon"] == 4}
    assert {s: r["n_risk"] for s, r in got.items()} == {"free": 3, "mi": 3, "dead": 3}
    want = {"free": (4 / 9, 0.222222, 0.166805), "mi": (7 / 18, 0.218722, 0.129145), "dead": (1 / 6, 0.152145, 0.0278482)}
    for state, values in want.items():
        assert [got[state][c] for c in ("estimate", "std_error", "conf_low")] == pytest.approx(values, abs=1e-6)
        assert got[state]["conf_high"] <= 1
    early = {r["state"]: tuple(r)[4:] for r in state_readings(six(spark), "time", "status", [0.5]).collect()}
    assert early == {"free": (1.0, 0.0, 1.0, 1.0), "mi": (0.0, None, None, None), "dead": (0.0, None, None, None)}


def test_restricted_mean(spark):
    df = six(spark).withColumn("status", (F.col("status") > 0).cast("int"))
    curve = curves.kaplan_meier(df, "time", "status", group="cohort", pooled=None)
    row = curves.restricted_mean(curve, 5.0).first()
    assert (row["years"], row["se"]) == pytest.approx((3.61111, 0.646691), abs=1e-5)
    assert curves.restricted_mean(curve, 6.5).count() == 0
    shifted = curves.kaplan_meier(df.withColumn("time", F.col("time") - 3), "time", "status", group="cohort", pooled=None)
    assert curves.restricted_mean(shifted, 3.0).first()["years"] == pytest.approx(4 / 6 + 2 * 4 / 9)


def test_days_at_home(spark):
    subjects = spark.createDataFrame(
        [("a", "x", 400, 0), ("b", "x", 10, 1), ("c", "x", 0, None)], "scrssn string, cohort string, fupdays int, died int")
    stays = [("a", 0, 8), ("a", 20, 25), ("a", 24, 30), ("a", 24, 30), ("a", 26, 27), ("a", None, 90), ("a", 360, 500),
             ("b", -5, 2), ("b", 5, None), ("b", 7, 6), ("b", 11, 12), ("c", 0, 3)]
    got = home_days(subjects, spark.createDataFrame(stays, "scrssn string, first int, last int"), 365).collect()
    assert {r["scrssn"]: tuple(r)[2:] for r in got} == {"a": (365, 25, 340, 1), "b": (10, 4, 6, 1), "c": (0, 0, 0, 0)}


def test_first_stored_rows(spark, tmp_path):
    shape = "history_id long, scrssn string, hxchf int, entered_on date"
    folder = tmp_path / "hf_history.parquet"
    for name, rows in (("b", [(1, "s", 1, None), (2, "t", 1, None)]), ("a", [(9, "s", None, None), (3, "s", 1, None)])):
        spark.createDataFrame(rows, shape).coalesce(1).write.parquet(str(tmp_path / name))
        part, = (tmp_path / name).glob("*.parquet")
        folder.mkdir(exist_ok=True)
        (folder / f"{name}.parquet").write_bytes(part.read_bytes())
    got = first_stored_rows(spark, str(tmp_path), "hf_history", "scrssn")
    assert {tuple(r)[:3] for r in got.collect()} == {(9, "s", None), (2, "t", 1)}
    assert got.columns == ["history_id", "scrssn", "hxchf", "entered_on"]
