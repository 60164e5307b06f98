"""Cox regression and concordance against textbook values and brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tteflow.operators.concordance import concordance, concordance_by_group
from tteflow.operators.cox import _tie_sums, fit_cox, ph_test, risk_by, scored_subjects, standardised_risks
from tteflow.operators.finegray import finegray_rows, finegray_subjects
from tteflow.plans.model_jobs import drifting_ratios, fit_by_period, split_episodes

# Remission weeks of the classic 21-patient treated arm; negative means censored.
TREATED = [6, 6, 6, -6, 7, -9, 10, -10, -11, 13, 16, -17, -19, -20, 22, 23, -25, -32, -32, -34, -35]
PLACEBO = [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23]


def leukaemia(spark):
    rows = [(f"t{i}", float(abs(w)), int(w > 0), 0.0, 1.0) for i, w in enumerate(TREATED)]
    rows += [(f"p{i}", float(w), 1, 1.0, 0.0) for i, w in enumerate(PLACEBO)]
    return spark.createDataFrame(rows, "id string, time double, event int, x double, y double")


def test_efron_fit_matches_textbook(spark):
    fit = fit_cox(leukaemia(spark), "time", "event", ["x"])
    g = fit.groups["all"]
    assert g.coef[0] == pytest.approx(1.572125, abs=1e-6)
    assert np.sqrt(g.var[0, 0]) == pytest.approx(0.412397, abs=1e-6)
    assert 2 * (g.loglik - g.loglik0) == pytest.approx(16.3517, abs=1e-4)
    assert g.wald == pytest.approx(14.5326, abs=1e-4)
    assert g.score == pytest.approx(17.2465, abs=1e-4)


def test_collinear_term_is_null(spark):
    fit = fit_cox(leukaemia(spark), "time", "event", ["x", "y"])
    tab = {r["term"]: r for r in fit.table(spark).collect()}
    assert tab["y"]["coef"] is None
    assert tab["x"]["coef"] == pytest.approx(1.572125, abs=1e-6)


def test_episode_split_leaves_fit_unchanged(spark):
    df = leukaemia(spark)
    base = fit_cox(df, "time", "event", ["x"]).groups["all"].coef[0]
    rows = []
    for r in df.collect():
        if r["time"] > 10:
            rows.append((r["id"], 0.0, 10.0, 0, r["x"]))
            rows.append((r["id"], 10.0, r["time"], r["event"], r["x"]))
        else:
            rows.append((r["id"], 0.0, r["time"], r["event"], r["x"]))
    split = spark.createDataFrame(rows, "id string, start double, stop double, event int, x double")
    got = fit_cox(split, "stop", "event", ["x"], start="start").groups["all"].coef[0]
    assert got == pytest.approx(base, abs=1e-8)


def with_early_deaths(spark):
    """The leukaemia data with made-up deaths dated at and before the start of follow-up."""
    early = spark.createDataFrame([("e1", -3.0, 1, 0.0, 1.0), ("e2", 0.0, 1, 1.0, 0.0)], leukaemia(spark).schema)
    return leukaemia(spark).union(early)


def test_first_period_takes_deaths_before_the_start(spark):
    df = with_early_deaths(spark)
    got = fit_by_period(df, "time", "event", ["x"], 10.0).groups
    until = df.withColumn("event", F.expr("if(time <= 10, event, 0)")).withColumn("time", F.expr("least(time, 10D)"))
    want = fit_cox(until, "time", "event", ["x"]).groups["all"]
    assert (got["1"].n, got["1"].events) == (44, want.events)
    assert got["1"].coef[0] == pytest.approx(want.coef[0], abs=1e-8)
    assert got["1"].var[0, 0] == pytest.approx(want.var[0, 0], abs=1e-8)
    later = fit_cox(df.where("time > 10"), "time", "event", ["x"]).groups["all"]
    assert got["2"].coef[0] == pytest.approx(later.coef[0], abs=1e-8)


def test_concordance_of_first_period_with_deaths_before_the_start(spark):
    scored = scored_subjects(fit_by_period(with_early_deaths(spark), "time", "event", ["x"], 10.0))
    rows = [(r["time"], r["event"], r["lp"]) for r in scored.where("g = '1'").collect()]
    got = concordance_by_group(scored, "time", "event", "lp", "g").where("g = '1'").first()
    pairs = [(a[2] > b[2]) - (a[2] < b[2]) for a in rows for b in rows
             if a[1] and (a[0] < b[0] or (a[0] == b[0] and not b[1]))]
    assert (got["n"], got["events"]) == (44, sum(r[1] for r in rows))
    assert (got["concordant"], got["discordant"], got["tied"]) == tuple(pairs.count(sign) for sign in (1, -1, 0))


def test_concordance_of_period_without_events(spark):
    scored = scored_subjects(fit_by_period(leukaemia(spark), "time", "event", ["x"], 23.0))
    first, later = concordance_by_group(scored, "time", "event", "lp", "g").orderBy("g").collect()
    assert (first["concordant"], first["discordant"], first["tied"]) == (335, 64, 314)
    assert tuple(later)[1:] == (5, 0, 0, 0, 0, None, None)


@pytest.mark.parametrize("transform", ["km", "identity"])
def test_proportional_hazards_of_first_period_with_deaths_before_the_start(spark, transform):
    df = with_early_deaths(spark)
    until = df.withColumn("event", F.expr("if(time <= 10, event, 0)")).withColumn("time", F.expr("least(time, 10D)"))
    want = ph_test(fit_cox(until, "time", "event", ["x"]), {"x": ["x"]}, transform)[0]
    got = ph_test(fit_by_period(df, "time", "event", ["x"], 10.0), {"x": ["x"]}, transform)[0]
    assert got[0] == "1" and got[3] == want[3] == 1
    assert got[2] == pytest.approx(want[2], abs=1e-8)


def test_proportional_hazards_of_period_without_events(spark):
    df = leukaemia(spark)
    want = ph_test(fit_cox(df, "time", "event", ["x"]), {"x": ["x"]})[0]
    first, later = ph_test(fit_by_period(df, "time", "event", ["x"], 23.0), {"x": ["x"]})
    assert first == ("1", "x", pytest.approx(want[2], abs=1e-8), 1)
    assert later == ("2", "x", None, 0)


def test_constant_weight_scales_information(spark):
    df = leukaemia(spark)
    a = fit_cox(df, "time", "event", ["x"]).groups["all"]
    b = fit_cox(df.withColumn("w", df["x"] * 0 + 2.0), "time", "event", ["x"], weight="w").groups["all"]
    assert b.coef[0] == pytest.approx(a.coef[0], abs=1e-8)
    assert b.var[0, 0] == pytest.approx(a.var[0, 0] / 2, rel=1e-8)


def brute_concordance(rows):
    conc = disc = tied = 0
    for (t1, e1, s1), (t2, e2, s2) in itertools.combinations(rows, 2):
        for (ta, ea, sa), (tb, eb, sb) in (((t1, e1, s1), (t2, e2, s2)), ((t2, e2, s2), (t1, e1, s1))):
            if ea == 1 and (tb > ta or (tb == ta and eb == 0)):
                if sa > sb:
                    conc += 1
                elif sa < sb:
                    disc += 1
                else:
                    tied += 1
    return conc, disc, tied


def test_concordance_textbook_and_brute_force(spark):
    df = leukaemia(spark)
    r = concordance(df, "time", "event", "x").collect()[0]
    assert (r["concordant"], r["discordant"], r["tied"]) == (335, 64, 314)
    assert r["concordance"] == pytest.approx(0.690042, abs=1e-6)
    rng = np.random.default_rng(7)
    rows = [(float(rng.integers(1, 30)), int(rng.integers(0, 2)), float(rng.integers(0, 12))) for _ in range(150)]
    sdf = spark.createDataFrame(rows, "time double, event int, s double")
    got = concordance(sdf, "time", "event", "s").collect()[0]
    assert (got["concordant"], got["discordant"], got["tied"]) == brute_concordance(rows)


def test_concordance_of_split_follow_up(spark):
    df = leukaemia(spark).withColumnRenamed("x", "lp")
    parts = split_episodes(df, "time", "event", 10.0, keep=["lp"])
    got = {r["period"]: r for r in concordance_by_group(parts, "tstop", "event", "lp", "period").collect()}
    assert [got["1"][c] for c in ("concordant", "discordant", "tied")] == [253, 56, 256]
    assert [got["2"][c] for c in ("concordant", "discordant", "tied")] == [82, 8, 58]
    assert got["1"]["se"] == pytest.approx(0.051275, abs=1e-6)
    assert got["2"]["se"] == pytest.approx(0.055871, abs=1e-6)


def test_tie_sums_equal_direct_sums():
    for tied, ratio in ((1, 1.0), (3, 2.5), (33, 1.0), (500, 1.0), (5000, 1.2)):
        e0 = 0.37 * tied
        share = np.arange(tied) / tied
        left = e0 * ratio - share * e0
        want = [np.log(left).sum(), (1 / left).sum(), (share / left).sum(), (left ** -2).sum(),
                (share * left ** -2).sum(), (share ** 2 * left ** -2).sum()]
        got = [v[0] for v in _tie_sums(np.array([e0 * ratio]), np.array([e0]), np.array([tied]))]
        assert got == pytest.approx(want, rel=1e-10, abs=1e-12)


def test_clustered_variance_with_ties(spark):
    g = fit_cox(leukaemia(spark), "time", "event", ["x"], cluster="id").groups["all"]
    assert np.sqrt(g.robust_var[0, 0]) == pytest.approx(0.377366, abs=1e-6)


def test_ph_test_by_time_scale(spark):
    fit = fit_cox(leukaemia(spark), "time", "event", ["x"])
    for transform, chisq in (("km", 0.022863), ("identity", 0.000197)):
        (_, _, stat, df), = ph_test(fit, {"x": ["x"]}, transform)
        assert (stat, df) == (pytest.approx(chisq, abs=1e-6), 1)


def test_risk_if_all_had_one_treatment(spark):
    fit = fit_cox(leukaemia(spark), "time", "event", ["x"])
    got = {r["level"]: r for r in standardised_risks(fit, {"treated": None, "placebo": "x"}, [10.0]).collect()}
    assert got["treated"]["risk_pct"] == pytest.approx(19.7382, abs=1e-4)
    assert got["placebo"]["risk_pct"] == pytest.approx(65.3238, abs=1e-4)
    # The only term decides the risk, so new rows have the same ones.
    new = spark.createDataFrame([(0.0,), (1.0,)], "x double").select(100 * risk_by(fit, 10.0)).collect()
    assert [r[0] for r in new] == pytest.approx([19.7382, 65.3238], abs=1e-4)


def _brute_cox(start, stop, event, weight, X, cluster):
    """Weighted counting-process Cox fit without ties, by direct sums over risk sets.

    Returns coefficients, model-based variance and the clustered sandwich
    variance from per-row score residuals.
    """
    n, p = X.shape
    beta = np.zeros(p)
    events = np.where(event == 1)[0]
    for _ in range(50):
        r = weight * np.exp(X @ beta)
        U, info = np.zeros(p), np.zeros((p, p))
        for i in events:
            at = (start < stop[i]) & (stop >= stop[i])
            s0 = r[at].sum()
            xbar = r[at] @ X[at] / s0
            s2 = X[at].T @ (r[at][:, None] * X[at]) / s0
            U += weight[i] * (X[i] - xbar)
            info += weight[i] * (s2 - np.outer(xbar, xbar))
        step = np.linalg.solve(info, U)
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    V = np.linalg.inv(info)
    risk = np.exp(X @ beta)
    resid = np.zeros((n, p))
    for i in events:
        t = stop[i]
        at = (start < t) & (stop >= t)
        s0 = (weight * risk)[at].sum()
        xbar = (weight * risk)[at] @ X[at] / s0
        d_lambda = weight[i] / s0
        resid[i] += weight[i] * (X[i] - xbar)
        resid[at] -= (weight[at] * risk[at] * d_lambda)[:, None] * (X[at] - xbar)
    B = np.zeros((p, p))
    for c in np.unique(cluster):
        u = resid[cluster == c].sum(axis=0)
        B += np.outer(u, u)
    return beta, V, V @ B @ V


def test_weighted_entry_time_fit_and_robust_variance_match_brute_force(spark):
    # Made-up intervals: 40 subjects with one or two rows each, distinct stop
    # times (no ties), entry times, non-unit weights and a continuous and a
    # binary term.
    rng = np.random.default_rng(11)
    rows = []
    for s in range(40):
        x1, x2 = float(rng.normal()), float(rng.integers(0, 2))
        start = 0.0
        for piece in range(int(rng.integers(1, 3))):
            stop = start + float(rng.uniform(0.5, 6.0))
            ev = int(rng.random() < 0.55)
            w = float(rng.uniform(0.3, 2.0))
            rows.append((f"s{s}", start, stop, ev, w, x1, x2))
            start = stop
    sdf = spark.createDataFrame(
        rows, "id string, start double, stop double, event int, w double, x1 double, x2 double"
    )
    arr = np.array([r[1:] for r in rows], dtype=float)
    ids = np.array([r[0] for r in rows])
    beta, V, Vr = _brute_cox(arr[:, 0], arr[:, 1], arr[:, 2].astype(int), arr[:, 3], arr[:, 4:6], ids)
    fit = fit_cox(sdf, "stop", "event", ["x1", "x2"], start="start", weight="w", cluster="id")
    g = fit.groups["all"]
    assert g.coef == pytest.approx(beta, abs=1e-7)
    assert np.diag(g.var) == pytest.approx(np.diag(V), rel=1e-6)
    assert np.diag(g.robust_var) == pytest.approx(np.diag(Vr), rel=1e-6)


def test_unit_weight_robust_variance_matches_brute_force(spark):
    # Made-up single-row subjects with unit weights, grouped into clusters of three.
    rng = np.random.default_rng(5)
    rows = [(f"c{i // 3}", 0.0, float(rng.uniform(0.1, 9.0)), int(rng.random() < 0.6), 1.0,
             float(rng.normal()), float(rng.integers(0, 2))) for i in range(60)]
    sdf = spark.createDataFrame(
        rows, "id string, start double, stop double, event int, w double, x1 double, x2 double"
    )
    arr = np.array([r[1:] for r in rows], dtype=float)
    ids = np.array([r[0] for r in rows])
    beta, V, Vr = _brute_cox(arr[:, 0], arr[:, 1], arr[:, 2].astype(int), arr[:, 3], arr[:, 4:6], ids)
    fit = fit_cox(sdf, "stop", "event", ["x1", "x2"], cluster="id")
    g = fit.groups["all"]
    assert g.coef == pytest.approx(beta, abs=1e-7)
    assert np.diag(g.robust_var) == pytest.approx(np.diag(Vr), rel=1e-6)


def test_ph_score_test_matches_brute_force(spark):
    # Made-up subjects with distinct times (no ties) and two terms.
    rng = np.random.default_rng(23)
    n = 80
    X = np.column_stack([rng.normal(size=n), rng.integers(0, 2, size=n).astype(float)])
    time = rng.uniform(0.1, 10.0, size=n) * np.exp(-0.4 * X[:, 0])
    event = (rng.random(n) < 0.7).astype(int)
    rows = [(float(time[i]), int(event[i]), float(X[i, 0]), float(X[i, 1])) for i in range(n)]
    sdf = spark.createDataFrame(rows, "time double, event int, x1 double, x2 double")
    fit = fit_cox(sdf, "time", "event", ["x1", "x2"])
    got = {name: stat for _, name, stat, _ in ph_test(fit, {"x1": ["x1"], "x2": ["x2"], "GLOBAL": ["x1", "x2"]})}

    beta, _, _ = _brute_cox(np.zeros(n), time, event, np.ones(n), X, np.arange(n))
    risk = np.exp(X @ beta)
    order = np.argsort(time)
    surv, km_before = 1.0, {}
    for i in order:
        km_before[i] = surv
        if event[i]:
            surv *= 1.0 - 1.0 / np.sum(time >= time[i])
    p = X.shape[1]
    u = np.zeros(p)
    i_bb, i_bg, i_gg = np.zeros((p, p)), np.zeros((p, p)), np.zeros((p, p))
    for i in np.where(event == 1)[0]:
        at = time >= time[i]
        s0 = risk[at].sum()
        xbar = risk[at] @ X[at] / s0
        v = X[at].T @ (risk[at][:, None] * X[at]) / s0 - np.outer(xbar, xbar)
        g = 1.0 - km_before[i]
        u += g * (X[i] - xbar)
        i_bb += v
        i_bg += g * v
        i_gg += g * g * v

    def stat(idx):
        cross = i_bg[:, idx]
        var = i_gg[np.ix_(idx, idx)] - cross.T @ np.linalg.inv(i_bb) @ cross
        return float(u[idx] @ np.linalg.inv(var) @ u[idx])

    assert got["x1"] == pytest.approx(stat([0]), rel=1e-6)
    assert got["x2"] == pytest.approx(stat([1]), rel=1e-6)
    assert got["GLOBAL"] == pytest.approx(stat([0, 1]), rel=1e-6)


def test_finegray_fit_in_factors_equals_fit_on_written_weights(spark):
    # Made-up subjects on few distinct days, so events, competing events and censorings tie.
    rng = np.random.default_rng(3)
    rows = [(f"s{i}", float(rng.integers(1, 25)), int(rng.integers(0, 3)), float(rng.normal()), float(rng.integers(0, 2)))
            for i in range(120)]
    df = spark.createDataFrame(rows, "id string, time double, status int, x double, y double")
    args = {"start": "fgstart", "weight": "fgwt", "cluster": "id"}
    written = fit_cox(finegray_rows(df, "id", "time", "status", ["x", "y"]), "fgstop", "fgstatus", ["x", "y"], **args)
    factors = fit_cox(finegray_subjects(df, "id", "time", "status", ["x", "y"]), "fgstop", "fgstatus", ["x", "y"],
                      faded="faded", fade="fade", **args)
    a, b = written.groups["all"], factors.groups["all"]
    assert b.coef == pytest.approx(a.coef, abs=1e-8)
    assert b.loglik == pytest.approx(a.loglik, rel=1e-9)
    assert b.var == pytest.approx(a.var, rel=1e-7)
    assert b.robust_var == pytest.approx(a.robust_var, rel=1e-7)


def test_effect_drifting_with_log_time_matches_textbook(spark):
    for unit in (1.0, 7.0):
        data = leukaemia(spark).withColumn("time", F.col("time") * unit)
        fit = fit_cox(data, "time", "event", ["x"], drift=["x"])
        row = drifting_ratios(fit, ["x"], [10.0 * unit]).first()
        assert [row["hazard_ratio"], row["conf_low"], row["conf_high"]] == pytest.approx([4.60134, 1.98479, 10.6673], rel=1e-5)
        assert (row["trend"], row["n"], row["events"]) == (pytest.approx(-0.283609, abs=1e-6), 42, 30)


@pytest.mark.parametrize("function", ["log", "identity"])
def test_drifting_effects_match_rows_split_at_every_event(spark, function):
    rng = np.random.default_rng(5)
    n = 120
    z, d = rng.normal(size=n) * 9 + 60, rng.integers(0, 2, n)
    time = np.ceil(rng.exponential(12 * np.exp(-0.03 * (z - 60) - 0.5 * d))) / 4
    event = rng.random(n) < 0.8
    whole = spark.createDataFrame(
        [(float(t), int(e), float(a), float(b)) for t, e, a, b in zip(time, event, z, d)], "time double, event int, z double, d double")
    got = fit_cox(whole, "time", "event", ["z", "d"], drift=["z", "d"], drift_time=function).groups["all"]
    cuts, rows = np.unique(time[event]), []
    for t, e, a, b in zip(time, event, z, d):
        edges = [0.0, *[float(c) for c in cuts if c < t], float(t)]
        for lo, hi in zip(edges, edges[1:]):
            g = float(np.log(hi)) if function == "log" else hi
            rows.append((lo, hi, int(e and hi == t), float(a), float(b), float(a) * g, float(b) * g))
    split = spark.createDataFrame(rows, "start double, stop double, event int, z double, d double, zt double, dt double")
    want = fit_cox(split, "stop", "event", ["z", "d", "zt", "dt"], start="start").groups["all"]
    assert got.converged and got.coef == pytest.approx(want.coef, rel=1e-6)
    assert got.var == pytest.approx(want.var, rel=1e-5)
    assert (got.loglik, got.wald, got.score) == pytest.approx((want.loglik, want.wald, want.score), rel=1e-6)


def test_drift_without_different_times_is_null(spark):
    same = leukaemia(spark).withColumn("time", F.lit(3.0))
    fit = fit_cox(same, "time", "event", ["x"], drift=["x"])
    assert tuple(drifting_ratios(fit, ["x"], [1.0]).first())[2:7] == (None,) * 5


def test_grouped_fits_equal_separate_fits(spark):
    data = leukaemia(spark).withColumn("arm", F.when(F.col("id").rlike("[02468]$"), "even").otherwise("odd"))
    both = fit_cox(data, "time", "event", ["x"], by="arm")
    for arm in ("even", "odd"):
        alone = fit_cox(data.where(F.col("arm") == arm), "time", "event", ["x"]).groups["all"]
        one = both.groups[arm]
        assert (one.n, one.events) == (alone.n, alone.events)
        assert [one.coef[0], one.var[0, 0], one.loglik] == pytest.approx([alone.coef[0], alone.var[0, 0], alone.loglik], rel=1e-8)


def test_pair_counts_are_not_broadcast(spark):
    found = concordance_by_group(leukaemia(spark), "time", "event", "x", "y")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_weighted_rows_stand_in_order_of_failure(spark):
    rows = [(f"s{i:02}", float(1 + i * 7 % 5), 2) for i in range(20)] + [(f"c{i}", i + 0.5, 0) for i in range(7)]
    found = finegray_rows(spark.createDataFrame(rows, "id string, t double, s int"), "id", "t", "s").collect()
    seen = list(dict.fromkeys(r["id"] for r in found if r["id"].startswith("s")))
    assert seen == [name for _, name in sorted((t, name) for name, t, s in rows if s == 2)]
