"""Cox proportional-hazards regression as an iterated Spark job.

A fit never collects subject rows.  Each Newton step takes two passes:

1. executors compute ``r = w exp(x'b)`` per row and reduce rows to sums per
   ``(group, category, time)`` -- ``sum r`` and ``sum r x`` of rows leaving the
   risk set at their stop time (with entry times, minus the same at their start
   time), plus the sums over events.  Spark combines these map-side, so the
   shuffle is bounded by the number of distinct times, not of rows.  A grouped
   pandas step turns them into risk-set sums (reverse running sums over time)
   with Efron's tie correction: log partial likelihood, score vector, and the
   cumulative hazard at every time;
2. second moments are needed only in total.  A row adds ``x x'`` times ``r``
   times the hazard it was exposed to, so rows meet the hazards of their own
   times in a join, and each task adds up one small matrix per group.

The driver solves the small ``p x p`` system for the next coefficients.

Time-varying effects ``x * t`` of 0/1 terms (``tt``) are handled without
expanding rows: rows are reduced per category of those terms and each
category's risk-set sums are scaled by ``exp(gamma * t)`` at every event
time.  Effects of any term that drift with ``log t`` or ``t`` (``drift``) do not fall into
categories: the factor ``exp(g(t) x'c)`` differs for every row and time.  It is expanded
in Chebyshev polynomials of ``x'c``, whose coefficients depend on ``t`` alone, so the same
sums per time serve with the polynomials in place of categories.

Entry times (``start``) give counting-process ``(start, stop]``
risk sets, weights give weighted fits, and ``cluster`` adds a sandwich
variance from per-subject score residuals.

Numerics follow the usual contract: Efron ties, covariates centred,
step-halving when the likelihood falls, convergence at a relative change of
the log likelihood of 1e-9 or after 20 steps, and aliased (collinear or
constant) terms reported with null coefficients.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass, field
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tteflow.functions.stats import normal_two_sided
from tteflow.session import checkpoint_root, ship_package

Z95 = 1.959963984540054


def _pairs(p: int) -> list[tuple[int, int]]:
    return [(j, k) for j in range(p) for k in range(j, p)]


@dataclass
class GroupFit:
    """Result of one model group."""

    group: str
    names: list[str]
    coef: np.ndarray
    active: np.ndarray
    var: np.ndarray
    loglik0: float
    loglik: float
    score: float
    wald: float
    n: int
    events: float
    iterations: int
    converged: bool
    robust_var: np.ndarray | None = None
    lp_mean: np.ndarray | None = None


@dataclass
class CoxFit:
    """Fitted Cox model(s), one per group."""

    groups: dict[str, GroupFit] = field(default_factory=dict)
    terms: list[str] = field(default_factory=list)
    tt_terms: list[str] = field(default_factory=list)
    by: str | None = None

    def table(self, spark: SparkSession, robust: bool = False) -> DataFrame:
        """Coefficient table: one row per (group, term)."""
        rows = []
        for g, fit in self.groups.items():
            for j, name in enumerate(fit.names):
                if not fit.active[j]:
                    rows.append((g, name) + (None,) * 8 + (
                        fit.n, float(fit.events), fit.loglik_ratio_value(), fit.wald, fit.score))
                    continue
                b = float(fit.coef[j])
                se = math.sqrt(fit.var[j, j]) if fit.var[j, j] >= 0 else float("nan")
                se_r = None
                if fit.robust_var is not None:
                    se_r = math.sqrt(max(fit.robust_var[j, j], 0.0))
                use = se_r if (robust and se_r is not None) else se
                z = b / use if use > 0 else float("nan")
                p = normal_two_sided(z) if not math.isnan(z) else None
                rows.append((
                    g, name, b, _exp(b), se, se_r, z, p,
                    _exp(b - Z95 * use), _exp(b + Z95 * use),
                    fit.n, float(fit.events), fit.loglik_ratio_value(), fit.wald, fit.score,
                ))
        schema = (
            "grp string, term string, coef double, exp_coef double, se double, se_robust double, "
            "z double, p double, conf_low double, conf_high double, n bigint, events double, "
            "loglik_ratio double, wald double, score double"
        )
        return spark.createDataFrame(rows, schema)


def _exp(v: float) -> float:
    try:
        return math.exp(v)
    except OverflowError:
        return float("inf")


def _loglik_ratio(self: GroupFit) -> float:
    return 2.0 * (self.loglik - self.loglik0)


GroupFit.loglik_ratio_value = _loglik_ratio


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True).persist()


#: Terms of a tie that are added one by one; the others follow from a closed form.
TIE_TERMS = 32


def _tie_sums(s0: np.ndarray, e0: np.ndarray, d: np.ndarray) -> tuple[np.ndarray, ...]:
    """Efron's sums over the ``d`` tied events of each time, in arrays of one entry per time.

    With ``f = k/d`` and ``A = s0 - f e0`` for ``k = 0..d-1``, returns the sums of
    ``log A``, ``1/A``, ``f/A``, ``1/A^2``, ``f/A^2`` and ``f^2/A^2``.  As
    ``A = (e0/d) (a - k)`` with ``a = d s0/e0``, they reduce to sums of ``log m``,
    ``1/m`` and ``1/m^2`` over ``m = a, a-1, ..., a-d+1``.  The smallest ``TIE_TERMS``
    values are added directly, the rest by the Euler-Maclaurin formula.
    """
    d = d.astype(float)
    unit = e0 / d
    a = s0 / unit
    many = np.maximum(d - TIE_TERMS, 0.0)
    logs, ones, squares = np.zeros_like(a), np.zeros_like(a), np.zeros_like(a)
    for j in range(TIE_TERMS):
        m = a - many - j
        m = np.where(many + j < d, np.maximum(m, 1e-300), np.inf)
        inside = np.isfinite(m)
        logs += np.log(m, where=inside, out=np.zeros_like(m))
        ones += 1.0 / m
        squares += 1.0 / (m * m)
    i = np.where(many > 0)[0]
    if i.size:
        top, span = a[i], many[i] - 1.0
        low = top - span
        grow = np.log1p(span / low)
        logs[i] += (top * grow - span + span * np.log(low) + (np.log(top) + np.log(low)) / 2
                    + (1 / top - 1 / low) / 12 - (top ** -3 - low ** -3) / 360)
        ones[i] += (grow + (1 / top + 1 / low) / 2 - (top ** -2 - low ** -2) / 12
                    + (top ** -4 - low ** -4) / 120)
        squares[i] += (span / (top * low) + (top ** -2 + low ** -2) / 2
                       - (top ** -3 - low ** -3) / 6 + (top ** -5 - low ** -5) / 30)
    return (
        logs + d * np.log(unit), ones / unit, (a * ones - d) / e0, squares / unit ** 2,
        (a * squares - ones) * d / e0 ** 2, (a * a * squares - 2 * a * ones + d) / e0 ** 2,
    )


class _TimeTable:
    """Sums of one group by time and category, as arrays over its sorted times."""

    def __init__(self, pdf: pd.DataFrame, n_cat: int):
        self.pdf, self.n_cat = pdf, n_cat
        self.times, self.ti = np.unique(pdf["t"].to_numpy(), return_inverse=True)
        self.ci = pdf["c"].to_numpy().astype(int)

    def sums(self, *cols: str) -> np.ndarray:
        out = np.zeros((len(self.times), self.n_cat, len(cols)))
        np.add.at(out, (self.ti, self.ci), self.pdf[list(cols)].to_numpy(dtype=float))
        return out

    def at_risk(self, *cols: str) -> np.ndarray:
        """Sums over rows whose stop time has not passed and whose start time has."""
        return np.flip(np.cumsum(np.flip(self.sums(*cols), axis=0), axis=0), axis=0)

    def fade(self) -> np.ndarray:
        """Factor of each category's rows at every time: 1, and that of the faded rows."""
        return np.column_stack([np.ones(len(self.times)), self.sums("fade").sum(axis=(1, 2))])


#: Sums over all times of a group, then the hazards of one (category, time) for each power of g(t).
_STEP_SCHEMA = (
    "g string, c int, t double, loglik double, u array<double>, ug array<double>, info array<double>, "
    + ", ".join(f"cum{k} double, tie{k} double" for k in range(3)))


def _polynomial_factors(a: np.ndarray, n: int) -> np.ndarray:
    """Coefficients of the first ``n`` Chebyshev polynomials in ``exp(a y)``, ``-1 <= y <= 1``."""
    nodes = (np.arange(2 * n) + 0.5) * np.pi / (2 * n)
    values = np.exp(np.outer(a, np.cos(nodes)))
    coefs = values @ np.cos(np.outer(nodes, np.arange(n))) / n
    coefs[:, 0] /= 2
    return coefs


def _efron_rows(pdf: pd.DataFrame, p: int, n_tt: int, gammas: dict, zph: str | None = None,
                faded: bool = False, reach: tuple[float, int] | None = None) -> pd.DataFrame:
    """Hazards of one group at every time, from its first-order sums.

    ``cum`` is the cumulative hazard up to and including the time, ``tie`` the part of
    the time's own hazard that Efron's correction takes from rows with an event there;
    their numbers 1 and 2 (with ``zph``) weigh each event time by ``g(t)`` and its
    square.  With ``reach``, categories stand for polynomials: their number is its second
    part, and its first bounds the rows' ``x'c``.  The first row also carries the log likelihood, the score, the score weighted
    by ``g(t)``, and the information (per power of ``g(t)``) but for the ``x x'`` sums.
    """
    group = pdf["g"].iloc[0]
    n_cat = reach[1] if reach else 2 if faded else n_tt + 1
    table = _TimeTable(pdf, n_cat)
    times, ti, ci = table.times, table.ti, table.ci
    first = range(p)
    D = table.sums("d", "wev", "etaev", *[f"xev_{j}" for j in first])
    event = D[:, :, 0].sum(axis=1) > 0
    S = table.at_risk("s0", *[f"s1_{j}" for j in first])[event]
    E = table.sums("e0", *[f"e1_{j}" for j in first])[event]
    n_risk = table.at_risk("n0").sum(axis=(1, 2))[event]
    D, tv = D[event], times[event]
    m, P = len(tv), p + n_tt
    gam = np.array([0.0] + [0.0 if reach else gammas.get((group, l), 0.0) for l in range(1, n_cat)])
    if reach:
        f = _polynomial_factors((np.log(tv) if zph == "log" else tv) * reach[0], n_cat)
    else:
        f = table.fade()[event] if faded else np.exp(np.outer(tv, gam))

    def moments(A):
        """Sums over categories of 1, z and (for pairs with a time effect) z z', z = (x, t by category)."""
        by_cat = f[:, :, None] * A
        a1, a2 = np.zeros((m, P)), np.zeros((m, P, P))
        a1[:, :p] = by_cat[:, :, 1:].sum(axis=1)
        for l in range(1, n_tt + 1):
            col = p + l - 1
            a1[:, col] = tv * by_cat[:, l, 0]
            a2[:, :p, col] = a2[:, col, :p] = tv[:, None] * by_cat[:, l, 1:]
            a2[:, col, col] = tv * a1[:, col]
        return by_cat[:, :, 0].sum(axis=1), a1, a2

    S0, S1, S2 = moments(S)
    E0, E1, E2 = moments(E)
    d, wev, etaev = D[:, :, :3].sum(axis=1).T
    xev = np.concatenate([D[:, :, 3:].sum(axis=1), tv[:, None] * D[:, 1:n_tt + 1, 1]], axis=1)
    etaev = etaev + tv * (D[:, :, 1] @ gam)
    sum_log, a0, a1, b0, b1, b2 = _tie_sums(S0, E0, np.rint(d))
    meanw = wev / d
    resid = xev - meanw[:, None] * (S1 * a0[:, None] - E1 * a1[:, None])
    powers = [np.ones(m)]
    if zph:
        gt = tv
        if zph == "km":
            gt = 1.0 - np.concatenate([[1.0], np.cumprod(1.0 - d / n_risk)])[:m]
        elif zph == "log":
            gt = np.log(tv)
        powers += [gt, gt * gt]
    out = pdf[["g", "c", "t"]].copy()
    info = []
    for k, power in enumerate(powers):
        w = meanw * power
        cross = (S1 * (w * b1)[:, None]).T @ E1
        info.append(np.einsum("t,tjk->jk", w * a0, S2) - np.einsum("t,tjk->jk", w * a1, E2)
                    - (S1 * (w * b0)[:, None]).T @ S1 + cross + cross.T - (E1 * (w * b2)[:, None]).T @ E1)
        cum, tie = np.zeros((len(times), n_cat)), np.zeros((len(times), n_cat))
        cum[event] = f * (w * a0)[:, None]
        tie[event] = f * (w * a1)[:, None]
        out[f"cum{k}"] = np.cumsum(cum, axis=0)[ti, ci]
        out[f"tie{k}"] = tie[ti, ci]
    head = {"loglik": float(np.sum(etaev - meanw * sum_log)), "u": resid.sum(axis=0),
            "ug": powers[-2 if zph else 0] @ resid, "info": np.concatenate([i.reshape(-1) for i in info])}
    for name, value in head.items():
        out[name] = [value] + [None] * (len(out) - 1)
    columns = [column.split()[0] for column in _STEP_SCHEMA.split(", ")]
    return out.reindex(columns=columns)


class _Design:
    """Model rows prepared once: centred terms, group and tt category."""

    def __init__(self, df: DataFrame, time: str, event: str, terms: Sequence[str],
                 start: str | None, weight: str | None, by: str | None, tt: Sequence[str],
                 cluster: str | None, faded: str | None = None, fade: str | None = None,
                 drift: Sequence[str] = (), drift_time: str = "log"):
        self.terms = list(terms)
        self.tt = list(tt)
        self.drift, self.drift_time = [self.terms.index(t) for t in drift], drift_time
        self.p = len(self.terms)
        self.faded = faded is not None
        self.has_start = start is not None
        needed = [time, event, *self.terms] + ([start] if start else []) + ([weight] if weight else [])
        needed += [by] if by else []
        rows = df
        for c in needed:
            rows = rows.where(F.col(c).isNotNull())
        cat = F.lit(0)
        for l, name in enumerate(self.tt, start=1):
            cat = F.when(F.col(name) == 1, F.lit(l)).otherwise(cat)
        cols = [
            (F.col(by).cast("string") if by else F.lit("all")).alias("g"),
            cat.alias("c"),
            F.col(time).cast("double").alias("tstop"),
            (F.col(start).cast("double") if start else F.lit(None).cast("double")).alias("tstart"),
            (F.col(event) != 0).cast("double").alias("ev"),
            (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("w"),
            (F.col(cluster).cast("string") if cluster else F.lit(None).cast("string")).alias("cl"),
        ] + [F.col(t).cast("double").alias(f"x{j}") for j, t in enumerate(self.terms)]
        if faded:
            if self.tt:
                raise ValueError("faded rows and time-varying terms cannot be combined")
            cols[1] = F.col(faded).cast("int").alias("c")
        raw = rows.select(*cols, (F.col(fade).cast("double") if fade else F.lit(None).cast("double")).alias("fd"))
        # Cut lineage once: every Newton step rescans these rows, not the pipeline.
        self.rows = _checkpointed(raw)
        self.spark = self.rows.sparkSession
        p = self.p
        aggs = [F.count(F.lit(1)).alias("n"), F.sum("ev").alias("events"),
                F.sum(F.col("ev") * F.col("w")).alias("wevents")]
        aggs += [F.avg(f"x{j}").alias(f"m{j}") for j in range(p)]
        aggs += [F.sum(F.col(f"x{j}") * F.col(f"x{k}")).alias(f"c{j}_{k}") for j, k in _pairs(p)]
        stats = self.rows.groupBy("g").agg(*aggs).collect()
        self.groups = sorted(r["g"] for r in stats)
        self.n = {r["g"]: int(r["n"]) for r in stats}
        self.events = {r["g"]: float(r["events"] or 0) for r in stats}
        self.means = np.zeros(p)
        tot = sum(self.n.values())
        for r in stats:
            for j in range(p):
                self.means[j] += (r[f"m{j}"] or 0.0) * r["n"] / max(tot, 1)
        if self.drift:
            if self.tt or faded:
                raise ValueError("drifting effects cannot be combined with tt terms or faded rows")
            far = [F.max(F.abs(F.col(f"x{j}") - float(self.means[j]))) for j in self.drift]
            when = F.when(F.col("ev") == 1, F.log("tstop") if drift_time == "log" else F.col("tstop"))
            *self.far, self.span = self.rows.agg(*far, F.max(F.abs(when))).first()
        self.active = {}
        for r in stats:
            n = r["n"]
            cross = np.zeros((p, p))
            mean = np.array([r[f"m{j}"] or 0.0 for j in range(p)])
            for j, k in _pairs(p):
                cross[j, k] = cross[k, j] = (r[f"c{j}_{k}"] or 0.0) - n * mean[j] * mean[k]
            self.active[r["g"]] = _non_aliased(cross)

    def reach(self, gammas: dict) -> tuple[float, int] | None:
        """Bound of the drifting part ``x'c`` over all rows, and how many polynomials it needs."""
        if not self.drift:
            return None
        bound = max(sum(abs(gammas[g, l]) * (far or 0.0) for l, far in enumerate(self.far, start=1)) for g in self.groups)
        return bound, 1 if bound == 0 else 20 + int(1.5 * bound * (self.span or 0.0))

    def polynomial_rows(self, betas: dict[str, np.ndarray], gammas: dict) -> DataFrame:
        """``scored_rows`` once for each polynomial, which ``c`` numbers and ``r`` is multiplied by.

        ``one`` is 1 for the first polynomial only, so that plain sums count a row once;
        ``eta`` holds the whole predictor at the row's stop time.
        """
        bound, n = self.reach(gammas)
        rows = self.scored_rows(betas)
        steps = [(g, bound or 1.0, n, *[gammas[g, l] for l in range(1, len(self.drift) + 1)]) for g in self.groups]
        names = [f"c{l}" for l in range(len(self.drift))]
        steps = self.spark.createDataFrame(steps, "g string, bound double, n int" + "".join(f", {c} double" for c in names))
        drifting = " + ".join(f"{c} * x{j}" for c, j in zip(names, self.drift))
        time = "ln(tstop)" if self.drift_time == "log" else "tstop"
        rows = rows.join(F.broadcast(steps), "g").selectExpr("*", f"{drifting} AS part").drop("c")
        rows = rows.selectExpr("*", "explode(sequence(0, n - 1)) AS c")
        return rows.withColumns({
            "r": F.expr("r * cos(c * acos(greatest(-1D, least(1D, part / bound))))"),
            "eta": F.expr(f"eta + CASE WHEN ev = 1 THEN {time} * part ELSE 0D END"),
            "one": F.expr("CAST(c = 0 AS double)")})

    def scored_rows(self, betas: dict[str, np.ndarray]) -> DataFrame:
        """Rows with centred terms, ``eta = x'b`` and ``r = w exp(eta)``.

        Coefficients arrive as a per-group parameter table joined on the group
        key (one row per group, broadcast), not as literals, so every Newton
        step runs the same generated code.
        """
        p = self.p
        params = [(g, *[float(v) for v in betas[g][:p]]) for g in self.groups]
        schema = "g string" + "".join(f", b{j} double" for j in range(p))
        ptab = self.spark.createDataFrame(params, schema)
        rows = self.rows.join(F.broadcast(ptab), "g")
        centred = [f"x{j} - {float(self.means[j])!r} AS x{j}" for j in range(p)]
        rows = rows.selectExpr("g", "c", "tstop", "tstart", "ev", "w", "cl", "fd",
                               *[f"b{j}" for j in range(p)], *centred)
        eta = " + ".join(f"b{j} * x{j}" for j in range(p)) or "0.0"
        rows = rows.selectExpr("g", "c", "tstop", "tstart", "ev", "w", "cl", "fd",
                               *[f"x{j}" for j in range(p)], f"{eta} AS eta")
        return rows.selectExpr("*", "w * exp(eta) AS r")

    def moments(self, betas: dict[str, np.ndarray], gammas: dict | None = None) -> DataFrame:
        """First-order sums per (group, category, time) at coefficients ``betas``.

        With entry times a row counts twice: at its stop time, and with a minus sign
        and no event at its start time.
        """
        rows = self.polynomial_rows(betas, gammas) if self.drift else self.scored_rows(betas).withColumn("one", F.lit(1.0))
        terms = [f"x{j}" for j in range(self.p)]
        ends = ["struct(tstop AS t, 1D AS side, ev)"]
        if self.has_start:
            ends.append("struct(tstart AS t, -1D AS side, 0D AS ev)")
        rows = rows.selectExpr("g", "c", "w", "eta", "r", "fd", "one", *terms, f"inline(array({', '.join(ends)}))")
        sums = {"n0": "one * side", "s0": "side * r", "e0": "ev * r", "d": "one * ev", "wev": "one * ev * w",
                "etaev": "one * ev * w * eta"}
        for j, x in enumerate(terms):
            sums |= {f"s1_{j}": f"side * r * {x}", f"e1_{j}": f"ev * r * {x}", f"xev_{j}": f"one * ev * w * {x}"}
        columns = [F.expr(f"sum({v}) AS {name}") for name, v in sums.items()]
        if self.faded:
            columns.append(F.expr("coalesce(max(CASE WHEN ev = 1 THEN fd END), 0D) AS fade"))
        return rows.groupBy("g", "c", "t").agg(*columns)

    def second_moments(self, betas: dict[str, np.ndarray], hazards: DataFrame, powers: int,
                       gammas: dict | None = None) -> dict[str, np.ndarray]:
        """Per group and power of ``g(t)``: sum over rows of ``x x'`` times ``r`` times the hazard met."""
        p = self.p
        terms = [f"x{j}" for j in range(p)]
        met = [f"m{k}" for k in range(powers)]
        rows = self.polynomial_rows(betas, gammas) if self.drift else self.scored_rows(betas)
        at_stop = hazards.selectExpr("g", "c", "t AS tstop", *[f"cum{k}" for k in range(powers)],
                                     *[f"tie{k}" for k in range(powers)])
        rows = rows.join(at_stop, ["g", "c", "tstop"])
        before = ["0D"] * powers
        if self.has_start:
            at_start = hazards.selectExpr("g", "c", "t AS tstart", *[f"cum{k} AS before{k}" for k in range(powers)])
            rows = rows.join(at_start, ["g", "c", "tstart"])
            before = [f"before{k}" for k in range(powers)]
        rows = rows.selectExpr("g", *terms, *[
            f"r * (cum{k} - {before[k]} - ev * tie{k}) AS {met[k]}" for k in range(powers)])

        def add_up(batches):
            total = {}
            for pdf in batches:
                for g, part in pdf.groupby("g"):
                    x = part[terms].to_numpy()
                    sums = np.stack([(x * part[[name]].to_numpy()).T @ x for name in met])
                    total[g] = total.get(g, 0.0) + sums
            for g, sums in total.items():
                yield pd.DataFrame({"g": g, "i": np.arange(sums.size), "v": sums.reshape(-1)})

        parts = rows.mapInPandas(add_up, "g string, i int, v double")
        out = {g: np.zeros(powers * p * p) for g in self.groups}
        for r in parts.groupBy("g", "i").agg(F.sum("v").alias("v")).collect():
            out[r["g"]][r["i"]] = r["v"]
        return {g: v.reshape(powers, p, p) for g, v in out.items()}

    def evaluate(self, betas: dict[str, np.ndarray], gammas: dict, zph: str | None = None) -> dict[str, tuple]:
        """Log likelihood, score and information per group.

        With ``zph`` also the score weighted by ``g(t)`` and the information weighted by
        ``g(t)`` and by its square.
        """
        p, n_tt, faded, reach = self.p, len(self.tt), self.faded, self.reach(gammas)
        zph = self.drift_time if reach else zph
        P, powers = p + n_tt, 3 if zph else 1

        def step(pdf: pd.DataFrame) -> pd.DataFrame:
            return _efron_rows(pdf, p, n_tt, gammas, zph, faded, reach)

        hazards = self.moments(betas, gammas).groupBy("g").applyInPandas(step, schema=_STEP_SCHEMA).persist()
        heads = hazards.where("loglik IS NOT NULL").select("g", "loglik", "u", "ug", "info").collect()
        second = self.second_moments(betas, hazards, powers, gammas)
        hazards.unpersist()
        wide, d = P + len(self.drift), self.drift
        out = {g: (None, np.zeros(wide), np.full((wide, wide), np.nan)) for g in self.groups}
        for r in heads:
            info = np.array(r["info"], dtype=float).reshape(powers, P, P)
            info[:, :p, :p] += second[r["g"]]
            out[r["g"]] = (r["loglik"], np.array(r["u"], dtype=float), info[0])
            if reach:
                score = np.concatenate([r["u"], np.array(r["ug"])[d]])
                out[r["g"]] = (r["loglik"], score, np.block([[info[0], info[1][:, d]], [info[1][d], info[2][np.ix_(d, d)]]]))
            elif zph:
                out[r["g"]] += (np.array(r["ug"], dtype=float), info[1], info[2])
        return out


def _non_aliased(cross: np.ndarray, tol: float = 1e-9) -> np.ndarray:
    """Terms kept in order; a term explained by earlier kept ones is aliased."""
    p = cross.shape[0]
    keep = np.zeros(p, dtype=bool)
    for j in range(p):
        if cross[j, j] <= 0:
            continue
        idx = np.where(keep)[0]
        if idx.size:
            sub = cross[np.ix_(idx, idx)]
            v = cross[idx, j]
            try:
                resid = cross[j, j] - v @ np.linalg.solve(sub, v)
            except np.linalg.LinAlgError:
                resid = 0.0
        else:
            resid = cross[j, j]
        if resid > tol * cross[j, j]:
            keep[j] = True
    return keep


def fit_cox(df: DataFrame, time: str, event: str, terms: Sequence[str], start: str | None = None,
            weight: str | None = None, by: str | None = None, tt: Sequence[str] = (),
            cluster: str | None = None, max_iter: int = 20, eps: float = 1e-9,
            faded: str | None = None, fade: str | None = None,
            drift: Sequence[str] = (), drift_time: str = "log") -> CoxFit:
    """Fit Cox models (one per ``by`` group) by Newton-Raphson over Spark sums.

    ``tt`` names 0/1 terms that also get an effect linear in time, reported
    as ``<term>:t``.  ``drift`` names terms of any kind whose effect changes with the log of
    time (``drift_time`` "log", reported as ``<term>:log``) or with time ("identity");
    event times must be positive for "log".  ``cluster`` names the subject column for a sandwich
    variance.  Rows with a null in any model column are dropped.

    ``faded`` names a 0/1 column of event-free rows whose weight changes with time: at
    every event time it is multiplied by the ``fade`` of the event rows there.
    """
    ship_package(df.sparkSession)
    if drift_time not in ("log", "identity"):
        raise ValueError(f"unknown time function {drift_time!r}")
    design = _Design(df, time, event, terms, start, weight, by, tt, cluster, faded, fade, drift, drift_time)
    p = design.p
    L = len(design.tt) + len(design.drift)
    P = p + L
    names = list(terms) + [f"{t}:t" for t in design.tt] + [f"{t}:{drift_time}" for t in drift]
    timed = [list(terms).index(t) for t in (*design.tt, *drift)]
    active = {g: np.concatenate([design.active[g], design.active[g][timed]]) for g in design.groups}
    for g in design.groups:
        if design.events[g] <= 0:
            active[g][:] = False

    def split(beta_full: dict[str, np.ndarray]):
        betas = {g: b[:p] for g, b in beta_full.items()}
        gammas = {}
        for g, b in beta_full.items():
            for l in range(1, L + 1):
                gammas[(g, l)] = float(b[p + l - 1])
        return betas, gammas

    beta = {g: np.zeros(P) for g in design.groups}
    res = design.evaluate(*split(beta))
    start_vals = {g: res[g] for g in design.groups}
    if drift:  # a drift may equal an effect, as when all events share one time
        for g in design.groups:
            active[g] &= _non_aliased(np.nan_to_num(res[g][2]))
    state = {g: {"beta": beta[g], "lik": res[g][0], "u": res[g][1], "i": res[g][2],
                 "done": False, "iter": 0, "halving": 0} for g in design.groups}
    for g in design.groups:
        st = state[g]
        st["new"] = st["beta"] + _solve(st["i"], st["u"], active[g])
    for _ in range(max_iter):
        todo = [g for g in design.groups if not state[g]["done"]]
        if not todo:
            break
        trial = {g: (state[g]["new"] if g in todo else state[g]["beta"]) for g in design.groups}
        res = design.evaluate(*split(trial))
        for g in todo:
            st = state[g]
            st["iter"] += 1
            lik, u, imat = res[g]
            if lik is None or not np.isfinite(lik) or not np.all(np.isfinite(imat)):
                st["new"] = (st["beta"] + st["new"]) / 2
                st["halving"] += 1
                if st["halving"] > 30:
                    st["done"] = True
                continue
            if abs(lik - st["lik"]) <= eps * abs(lik) and st["halving"] == 0:
                st.update(beta=st["new"], lik=lik, u=u, i=imat, done=True)
                continue
            if lik < st["lik"]:
                st["halving"] += 1
                st["new"] = (st["beta"] + st["new"]) / 2
                continue
            st["halving"] = 0
            st.update(beta=st["new"], lik=lik, u=u, i=imat)
            st["new"] = st["beta"] + _solve(imat, u, active[g])
            if st["iter"] >= max_iter:
                break
    for g in design.groups:
        if not state[g]["done"]:
            warnings.warn(f"Cox fit of group {g!r} did not converge in {max_iter} steps", stacklevel=2)
    fit = CoxFit(terms=list(terms), tt_terms=[f"{t}:t" for t in design.tt], by=by)
    for g in design.groups:
        st = state[g]
        act = active[g]
        var = np.full((P, P), np.nan)
        idx = np.where(act)[0]
        l0, u0, i0 = start_vals[g]
        if idx.size:
            var[np.ix_(idx, idx)] = np.linalg.pinv(st["i"][np.ix_(idx, idx)])
            score = float(u0[idx] @ np.linalg.pinv(i0[np.ix_(idx, idx)]) @ u0[idx])
        else:
            score = float("nan")
        b = st["beta"]
        wald = float(b[idx] @ st["i"][np.ix_(idx, idx)] @ b[idx])
        coef = np.where(act, b, np.nan)
        fit.groups[g] = GroupFit(
            group=g, names=names, coef=coef, active=act, var=var, loglik0=l0, loglik=st["lik"],
            score=score, wald=wald, n=design.n[g], events=design.events[g], iterations=st["iter"],
            converged=st["done"], lp_mean=design.means,
        )
    if cluster:
        _robust(design, fit)
    design.rows.unpersist()
    fit.design = design
    return fit


def _solve(imat: np.ndarray, u: np.ndarray, act: np.ndarray) -> np.ndarray:
    idx = np.where(act)[0]
    step = np.zeros_like(u)
    try:
        step[idx] = np.linalg.solve(imat[np.ix_(idx, idx)], u[idx])
    except np.linalg.LinAlgError:
        step[idx] = np.linalg.lstsq(imat[np.ix_(idx, idx)], u[idx], rcond=None)[0]
    return step


def _robust(design: _Design, fit: CoxFit) -> None:
    """Sandwich variance from subject-clustered score residuals (no ``tt`` terms).

    Per event time the Efron-averaged hazard increments and mean covariates
    are formed from the reduced time table; each row then needs only the
    running sums at its start and stop times, joined by time.
    """
    if design.tt or design.drift:
        raise ValueError("robust variance is not available with time-varying terms")
    p = design.p
    spark = design.rows.sparkSession
    betas = {g: np.nan_to_num(f.coef[:p]) for g, f in fit.groups.items()}
    mom = design.moments(betas)
    pairs = _pairs(p)

    faded = design.faded
    hz_fields = [T.StructField("g", T.StringType()), T.StructField("c", T.IntegerType()),
                 T.StructField("t", T.DoubleType())]
    hz_fields += [T.StructField(n, T.DoubleType()) for n in ["ch", "h", "hd"]]
    hz_fields += [T.StructField(f"cg_{j}", T.DoubleType()) for j in range(p)]
    hz_fields += [T.StructField(f"g_{j}", T.DoubleType()) for j in range(p)]
    hz_fields += [T.StructField(f"gd_{j}", T.DoubleType()) for j in range(p)]
    hz_fields += [T.StructField(f"xb_{j}", T.DoubleType()) for j in range(p)]
    schema = T.StructType(hz_fields)

    def hazards(pdf: pd.DataFrame) -> pd.DataFrame:
        g = pdf["g"].iloc[0]
        table = _TimeTable(pdf, 2 if faded else 1)
        t = table.times
        fading = table.fade() if faded else np.ones((len(t), 1))
        S = (fading[:, :, None] * table.at_risk("s0", *[f"s1_{j}" for j in range(p)])).sum(axis=1)
        E = table.sums("e0", *[f"e1_{j}" for j in range(p)]).sum(axis=1)
        s0, s1, e0, e1 = S[:, 0], S[:, 1:], E[:, 0], E[:, 1:]
        d, wev = table.sums("d", "wev").sum(axis=1).T
        d = np.rint(d)
        m = len(t)
        H = np.zeros(m); Hd = np.zeros(m)
        G = np.zeros((m, p)); Gd = np.zeros((m, p)); XB = np.zeros((m, p))
        ev = d > 0
        if ev.any():
            a0, a1, b0, b1, b2 = (np.zeros(m) for _ in range(5))
            _, a0[ev], a1[ev], b0[ev], b1[ev], b2[ev] = _tie_sums(s0[ev], e0[ev], d[ev])
            mw = np.where(ev, wev / np.maximum(d, 1), 0.0)
            H = mw * a0
            Hd = mw * (a0 - a1)
            G = mw[:, None] * (s1 * b0[:, None] - e1 * b1[:, None])
            Gd = mw[:, None] * (s1 * (b0 - b1)[:, None] - e1 * (b1 - b2)[:, None])
            with np.errstate(invalid="ignore", divide="ignore"):
                XB = np.where(ev[:, None], (s1 * a0[:, None] - e1 * a1[:, None]) / np.maximum(d, 1)[:, None], 0.0)
        at = (table.ti, table.ci)

        def met(increments):
            """Hazards as rows of each category meet them."""
            return fading * increments[:, None]

        out = {"g": g, "c": table.ci, "t": t[table.ti], "ch": np.cumsum(met(H), axis=0)[at], "h": met(H)[at],
               "hd": met(Hd)[at]}
        for j in range(p):
            out[f"cg_{j}"] = np.cumsum(met(G[:, j]), axis=0)[at]
            out[f"g_{j}"] = met(G[:, j])[at]
            out[f"gd_{j}"] = met(Gd[:, j])[at]
            out[f"xb_{j}"] = XB[table.ti, j]
        return pd.DataFrame(out)

    hz = mom.groupBy("g").applyInPandas(hazards, schema=schema)
    hz = _checkpointed(hz)
    rows = design.scored_rows(betas)
    at_stop = hz.select(
        F.col("g").alias("_g1"), F.col("c").alias("_c1"), F.col("t").alias("_t1"), F.col("ch").alias("ch_stop"),
        F.col("h").alias("h_stop"), F.col("hd").alias("hd_stop"),
        *[F.col(f"cg_{j}").alias(f"cg_stop_{j}") for j in range(p)],
        *[F.col(f"g_{j}").alias(f"g_stop_{j}") for j in range(p)],
        *[F.col(f"gd_{j}").alias(f"gd_stop_{j}") for j in range(p)],
        *[F.col(f"xb_{j}").alias(f"xb_stop_{j}") for j in range(p)],
    )
    rows = rows.join(at_stop, (rows["g"] == at_stop["_g1"]) & (rows["c"] == at_stop["_c1"]) & (rows["tstop"] == at_stop["_t1"]), "left")
    if design.has_start:
        at_start = hz.select(
            F.col("g").alias("_g2"), F.col("c").alias("_c2"), F.col("t").alias("_t2"), F.col("ch").alias("ch_start"),
            *[F.col(f"cg_{j}").alias(f"cg_start_{j}") for j in range(p)],
        )
        rows = rows.join(at_start, (rows["g"] == at_start["_g2"]) & (rows["c"] == at_start["_c2"]) & (rows["tstart"] == at_start["_t2"]), "left")
        ch_start = F.coalesce(F.col("ch_start"), F.lit(0.0))
        cg_start = [F.coalesce(F.col(f"cg_start_{j}"), F.lit(0.0)) for j in range(p)]
    else:
        ch_start = F.lit(0.0)
        cg_start = [F.lit(0.0)] * p
    ev = F.col("ev")
    resid = []
    for j in range(p):
        x = F.col(f"x{j}")
        # exposure before the stop time, then the stop time itself (share for deaths)
        cum_h = F.col("ch_stop") - F.col("h_stop") - ch_start
        cum_g = F.col(f"cg_stop_{j}") - F.col(f"g_stop_{j}") - cg_start[j]
        last_h = F.when(ev == 1, F.col("hd_stop")).otherwise(F.col("h_stop"))
        last_g = F.when(ev == 1, F.col(f"gd_stop_{j}")).otherwise(F.col(f"g_stop_{j}"))
        # ``r = w exp(eta)`` already carries the row weight
        exposure = F.col("r") * (x * (cum_h + last_h) - (cum_g + last_g))
        death = ev * (x - F.col(f"xb_stop_{j}"))
        resid.append((F.col("w") * death - exposure).alias(f"u{j}"))
    per_row = rows.select("g", "cl", *resid)
    per_cluster = per_row.groupBy("g", "cl").agg(*[F.sum(f"u{j}").alias(f"u{j}") for j in range(p)])
    meat = per_cluster.groupBy("g").agg(
        *[F.sum(F.col(f"u{j}") * F.col(f"u{k}")).alias(f"b{j}_{k}") for j, k in pairs]
    ).collect()
    for r in meat:
        fitg = fit.groups[r["g"]]
        B = np.zeros((p, p))
        for j, k in pairs:
            B[j, k] = B[k, j] = r[f"b{j}_{k}"] or 0.0
        V = np.nan_to_num(fitg.var[:p, :p])
        fitg.robust_var = V @ B @ V
    hz.unpersist()


def _estimates(fit: CoxFit) -> dict[str, np.ndarray]:
    """Coefficients per group, 0 for aliased terms."""
    return {g: np.nan_to_num(f.coef[: fit.design.p]) for g, f in fit.groups.items()}


def scored_subjects(fit: CoxFit) -> DataFrame:
    """Rows of every fit with their linear predictor: ``g``, ``time``, ``event``, ``lp``.

    ``g`` is the model group.  Terms are centred, which shifts ``lp`` by a constant.
    """
    rows = fit.design.scored_rows(_estimates(fit))
    return rows.select("g", F.col("tstop").alias("time"), F.col("ev").cast("int").alias("event"),
                       F.col("eta").alias("lp"))


def baseline_hazard(fit: CoxFit) -> DataFrame:
    """Hazard increment ``h`` at every event time ``t`` of each group ``g``, at centred terms.

    Efron's shares in ties.  Fits with time-varying effects are not supported.
    """
    design = fit.design
    if design.tt or design.drift or design.faded:
        raise ValueError("the baseline hazard is not available with time-varying terms or faded rows")
    rows = design.scored_rows(_estimates(fit))
    leaving = rows.select("g", F.col("tstop").alias("t"), F.col("r").alias("s0"),
                          (F.col("ev") * F.col("r")).alias("e0"), F.col("ev").alias("d"))
    if design.has_start:
        leaving = leaving.union(rows.select("g", "tstart", -F.col("r"), F.lit(0.0), F.lit(0.0)))
    per_time = leaving.groupBy("g", "t").agg(*[F.sum(c).alias(c) for c in ("s0", "e0", "d")])

    def increments(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t", ascending=False)
        pdf["s0"] = pdf["s0"].cumsum()
        pdf = pdf[pdf["d"] > 0]
        _, hazard, *_ = _tie_sums(*(pdf[c].to_numpy() for c in ("s0", "e0", "d")))
        return pd.DataFrame({"g": pdf["g"], "t": pdf["t"], "h": hazard})

    return per_time.groupBy("g").applyInPandas(increments, schema="g string, t double, h double")


def risk_by(fit: CoxFit, horizon: float) -> Column:
    """Risk by ``horizon`` for any rows that have the fit's term columns; for fits of one group."""
    (_, coef), = _estimates(fit).items()
    hazard = baseline_hazard(fit).where(F.col("t") <= horizon).agg(F.sum("h")).first()[0] or 0.0
    terms = zip(fit.design.terms, coef, fit.design.means)
    score = sum(((F.col(name).cast("double") - float(mean)) * float(b) for name, b, mean in terms), F.lit(0.0))
    return -F.expm1(-F.lit(hazard) * F.exp(score))


def standardised_risks(fit: CoxFit, levels: dict[str, str | None], horizons: Sequence[float]) -> DataFrame:
    """Mean risk by each horizon if every row had the given level of one variable.

    ``levels`` maps a level to its 0/1 term, or to None for the reference.
    Other terms keep their values.  One row per level and horizon, with ``n``
    rows and ``risk_pct``; horizons beyond the largest time give none.  For fits
    of one group.
    """
    design = fit.design
    (group, coef), = _estimates(fit).items()
    index = {level: design.terms.index(term) for level, term in levels.items() if term}
    rows = design.scored_rows({group: coef})
    last = rows.agg(F.max("tstop").alias("t")).collect()[0]["t"]
    shown = [float(h) for h in horizons if last is not None and h <= last]
    hazards = baseline_hazard(fit).agg(
        F.count(F.lit(1)), *[F.sum(F.when(F.col("t") <= h, F.col("h"))) for h in shown]).collect()[0][1:]
    others = F.col("eta") - sum((F.col(f"x{j}") * float(coef[j]) for j in index.values()), F.lit(0.0))
    shift = -sum(float(coef[j]) * float(design.means[j]) for j in index.values())
    cases = [
        F.struct(F.lit(level).alias("level"), F.lit(h).alias("horizon"),
                 (-F.expm1(-F.lit(hazard or 0.0) * F.exp(
                     others + shift + (float(coef[index[level]]) if level in index else 0.0)))).alias("risk"))
        for level in levels for h, hazard in zip(shown, hazards)]
    if not cases:
        return design.spark.createDataFrame([], "level string, horizon double, n bigint, risk_pct double")
    return rows.select(F.explode(F.array(*cases)).alias("case")).groupBy("case.level", "case.horizon").agg(
        F.count(F.lit(1)).alias("n"), (100 * F.avg("case.risk")).alias("risk_pct"))


def ph_test(fit: CoxFit, sets: dict[str, list[str]], transform: str = "km") -> list[tuple]:
    """Score tests of proportional hazards at the fitted coefficients.

    For each named set of terms, the statistic for adding ``x g(t)``:
    ``U' V^-1 U`` with ``V = I_gg - I_gb I_bb^-1 I_bg``, all from one more pass at
    the estimate.  ``g(t)`` is ``1 - KM(t-)`` of the group's rows (``km``) or ``t``
    itself (``identity``).  Returns ``(group, name, chisq, df)``
    rows; the set ``GLOBAL`` should list every term.
    """
    if transform not in ("km", "identity"):
        raise ValueError(f"unknown time transform {transform!r}")
    p = fit.design.p
    gammas = {(g, l): float(np.nan_to_num(b)) for g, f in fit.groups.items()
              for l, b in enumerate(f.coef[p:], start=1)}
    res = fit.design.evaluate(_estimates(fit), gammas, zph=transform)
    out = []
    for g, (lik, u, imat, ug, ibg, igg) in res.items():
        act = np.where(fit.groups[g].active)[0]
        names = fit.groups[g].names
        ibb = imat[np.ix_(act, act)]
        for set_name, terms in sets.items():
            idx = [names.index(t) for t in terms if t in names and fit.groups[g].active[names.index(t)]]
            if not idx:
                out.append((g, set_name, None, 0))
                continue
            cross = ibg[np.ix_(act, idx)]
            v = igg[np.ix_(idx, idx)] - cross.T @ np.linalg.pinv(ibb) @ cross
            stat = float(ug[idx] @ np.linalg.pinv(v) @ ug[idx])
            out.append((g, set_name, stat, len(idx)))
    return out
