"""Therapy followed over time, risks checked on later subjects, and the table of results.

All fills, risks and times here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from tteflow.plans.result_jobs import follow_therapy, observed_by_risk, results_grid, therapy_changes


def test_therapy_is_known_on_every_day_of_follow_up(spark):
    rng = random.Random(4)
    classes = ["ace", "spiro", "betablocker", "antilipid"]
    subjects = [(f"s{i}", rng.randint(-3, 60), i % 2) for i in range(25)]
    fills = [(s, rng.choice(classes), rng.randint(-20, 60)) for s, *_ in subjects[1:] for _ in range(rng.randint(0, 9))]
    df = spark.createDataFrame(subjects, "scrssn string, days int, event int")
    dispensed = spark.createDataFrame(fills + fills[:5], "scrssn string, drug_class string, day int")
    pieces = follow_therapy(df, therapy_changes(dispensed, df, lasting=10), "days", "event").collect()

    for subject, days, event in subjects:
        mine = sorted((r for r in pieces if r["scrssn"] == subject), key=lambda r: r["tstart"])
        assert mine[-1]["tstop"] == days and [r["ended"] for r in mine] == [0] * (len(mine) - 1) + [event]
        assert all(a["tstop"] == b["tstart"] and a["gdmt_now"] != b["gdmt_now"] for a, b in zip(mine, mine[1:]))
        for day in range(-25, days + 1):
            current = {c for s, c, d in fills if s == subject and 1 <= day - d <= 10} - {"antilipid"}
            now, = (r["gdmt_now"] for r in mine if r["tstart"] < day <= r["tstop"])
            assert now == (len(current) >= 2)


def test_observed_risk_by_part(spark):
    # Ten subjects in two parts; equal risks follow the subject key.
    rows = [(f"s{i}", 0.1 if i < 6 else 0.5, float(t), e) for i, (t, e) in enumerate(
        [(6, 0), (2, 1), (7, 0), (3, 0), (8, 0), (1, 1), (1, 1), (2, 0), (3, 1), (4, 0)])]
    scored = spark.createDataFrame(rows[::-1], "scrssn string, risk double, years double, event int")
    low, high = sorted(observed_by_risk(scored, "years", "event", 5.0, parts=2).collect())
    assert (low["part"], low["n"], high["part"], high["n"]) == (1, 5, 2, 5)
    assert low["predicted_pct"] == pytest.approx(10) and high["predicted_pct"] == pytest.approx(42)
    assert low["observed_pct"] == pytest.approx(20) and low["conf_low"] <= 20 <= low["conf_high"]
    assert high["observed_pct"] is None and high["conf_low"] is None  # nobody was followed for five years


def test_results_have_every_measure_and_phenotype(spark):
    found = [spark.createDataFrame([("subjects", "hfref", 3.0), ("dead_pct", "all", 9.0)], "measure string, cohort string, value double"),
             spark.createDataFrame([("dead_pct", "hfref", 5.0, 1.0, 8.0)],
                                   "measure string, cohort string, value double, conf_low double, conf_high double")]
    got = {(r["measure"], r["cohort"]): tuple(r)[2:] for r in results_grid(spark, found).collect()}
    assert len(got) == 36
    assert got["subjects", "hfref"] == (3.0, None, None) and got["subjects", "normal"] == (0.0, None, None)
    assert got["dead_pct", "hfref"] == (5.0, 1.0, 8.0) and got["mi_hr", "hfpef"] == (None, None, None)
