"""Joint gamma-frailty model of recurrent events and a terminal event.

Subject ``i`` has frailty ``u`` (gamma, mean 1, variance ``theta``).  Given ``u``,
recurrent events follow the hazard ``u r0(t) exp(x'b1)`` and the terminal event
``u^alpha h0(t) exp(z'b2)``.  Both baselines are cubic M-splines with positive
coefficients, and their curvature is penalised, each with a weight of its own.

Spark keeps one row per subject: its event times, end and status of follow-up, and
covariates.  A step of the fit is one pass over these rows.  Given its frailty, a
subject's log likelihood is simple, and all derivatives of the frailty itself are
moments of ``u``, ``u^alpha``, ``log u`` and ``u^alpha log u`` under the subject's
posterior.  So each task returns one likelihood, one score vector and one information
matrix, whatever its number of rows.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tteflow.functions.splines import constant_weights, i_splines, m_splines, roughness
from tteflow.functions.stats import polygamma
from tteflow.session import checkpoint_root, ship_package

NODES = 96


def frailty_moments(c: np.ndarray, B: np.ndarray, D: np.ndarray, alpha: float) -> tuple[np.ndarray, ...]:
    """Integral over ``s = log u`` of ``exp(c s - B e^s - D e^(alpha s))``, and moments under it.

    Returns, per subject, the log of the integral, the means of ``u``, ``u^alpha``, ``s`` and
    ``s u^alpha``, their covariance matrix, and the mean of ``s^2 u^alpha``.  The exponent is
    concave; a trapezoid sum runs over a grid around its mode whose left end stretches
    out, as a small ``c`` makes that tail long.
    """
    s = np.log(np.maximum(c, 1e-3) / B)
    for _ in range(100):
        rise = c - B * np.exp(s) - alpha * D * np.exp(alpha * s)
        bend = B * np.exp(s) + alpha * alpha * D * np.exp(alpha * s)
        step = np.clip(rise / bend, -2.0, 2.0)
        s = s + step
        if np.max(np.abs(step), initial=0.0) < 1e-10:
            break
    sigma = 1.0 / np.sqrt(B * np.exp(s) + alpha * alpha * D * np.exp(alpha * s))
    y = np.linspace(-9.5, 10.0, NODES)
    stretch = np.exp(-(y + 4.0))
    x = s[:, None] + sigma[:, None] * (y - stretch)
    u, v = np.exp(x), np.exp(alpha * x)
    height = c[:, None] * x - B[:, None] * u - D[:, None] * v + np.log1p(stretch)
    top = height.max(axis=1)
    weight = np.exp(height - top[:, None])
    total = weight.sum(axis=1)
    weight /= total[:, None]
    values = np.stack([u, v, x, x * v], axis=1)
    values[~np.isfinite(values)] = 0.0  # far right, where the weight is zero
    mean = np.einsum("nk,nmk->nm", weight, values)
    apart = values - mean[:, :, None]
    cov = np.einsum("nak,nbk->nab", apart * weight[:, None, :], apart)
    square = np.einsum("nk,nk->n", weight, x * values[:, 3])
    return top + np.log(total * sigma * (y[1] - y[0])), mean, cov, square


def joint_derivatives(subjects: pd.DataFrame, X: np.ndarray, Z: np.ndarray, theta: np.ndarray, knots: np.ndarray) -> tuple:
    """Log likelihood, score and information (minus the Hessian) of the subjects.

    ``subjects`` has ``times`` (arrays of event times), ``end`` and ``dead``; ``X`` and ``Z`` are
    the covariates of recurrence and death.  ``theta`` holds the logs of both baselines'
    spline coefficients, the effects of ``X`` and ``Z``, the log of the frailty variance and
    ``alpha``.
    """
    k, P, n, p, q = len(knots) + 2, len(theta), len(subjects), X.shape[1], Z.shape[1]
    rec, death, b1, b2 = slice(0, k), slice(k, 2 * k), slice(2 * k, 2 * k + p), slice(2 * k + p, 2 * k + p + q)
    tau, power = P - 2, P - 1
    a, alpha = math.exp(-theta[tau]), theta[power]
    dead = subjects["dead"].to_numpy(float)
    events = subjects["times"].map(len).to_numpy(float)
    reach = i_splines(subjects["end"].to_numpy(float), knots)

    info, fixed = np.zeros((P, P)), np.zeros((n, P))
    loglik = float(events @ (X @ theta[b1]) + dead @ (Z @ theta[b2]))
    fixed[:, b1], fixed[:, b2] = X * events[:, None], Z * dead[:, None]
    score = fixed.sum(axis=0)
    died = dead > 0
    for part, times in ((rec, np.concatenate([*subjects["times"], []])), (death, subjects["end"].to_numpy(float)[died])):
        shares = m_splines(times, knots) * np.exp(theta[part])
        hazard = shares.sum(axis=1)
        shares /= hazard[:, None]
        loglik += float(np.log(hazard).sum())
        score[part] += shares.sum(axis=0)
        info[part, part] += shares.T @ shares - np.diag(shares.sum(axis=0))

    # Cumulative hazards R and D of both processes and their derivatives.
    JR, JD = np.zeros((n, P)), np.zeros((n, P))
    JR[:, rec] = np.exp(X @ theta[b1])[:, None] * reach * np.exp(theta[rec])
    JD[:, death] = np.exp(Z @ theta[b2])[:, None] * reach * np.exp(theta[death])
    R, D = JR.sum(axis=1), JD.sum(axis=1)
    JR[:, b1], JD[:, b2] = R[:, None] * X, D[:, None] * Z
    log_integral, mean, cov, square = frailty_moments(events + alpha * dead + a, R + a, np.maximum(D, 1e-300), alpha)
    u, v, s, sv = mean.T
    digamma, trigamma = polygamma(a)
    loglik += float(log_integral.sum()) + n * (a * math.log(a) - math.lgamma(a))

    # Given the frailty, the score is linear in (u, u^alpha, s, s u^alpha) with these factors.
    G = np.zeros((4, n, P))
    G[0], G[1] = -JR, -JD
    G[0, :, tau], G[2, :, tau], G[2, :, power], G[3, :, power] = a, -a, dead, -D
    score += np.einsum("nm,mnp->p", mean, G)
    slope = math.log(a) + 1.0 - digamma
    score[tau] -= n * a * slope
    for i in range(4):
        for j in range(4):
            info -= (G[i] * cov[:, i, j, None]).T @ G[j]
    for J, part, effects, W, moment in ((JR, rec, b1, X, u), (JD, death, b2, Z, v)):
        spline = J[:, part] * moment[:, None]
        cross = spline.T @ W
        info[part, part] += np.diag(spline.sum(axis=0))
        info[part, effects] += cross
        info[effects, part] += cross.T
        info[effects, effects] += (W * spline.sum(axis=1)[:, None]).T @ W
    mixed = sv @ JD
    info[power] += mixed
    info[:, power] += mixed
    info[power, power] += float(D @ square)
    info[tau, tau] -= a * float((s - u).sum() + n * slope) + n * a * a * (1.0 / a - trigamma)
    return loglik, score, info


def penalised(theta: np.ndarray, derivatives: tuple, bend: np.ndarray, smoothing: tuple[float, float]) -> tuple:
    """Likelihood, score and information less the curvature of both baselines."""
    value, score, info = derivatives
    k = len(bend)
    for process, kappa in enumerate(smoothing):
        part = slice(process * k, (process + 1) * k)
        c = np.exp(theta[part])
        pull = 2.0 * kappa * c * (bend @ c)
        value -= kappa * float(c @ bend @ c)
        score[part] -= pull
        info[part, part] += np.diag(pull) + 2.0 * kappa * c[:, None] * bend * c
    return value, score, info


def maximise(evaluate, theta: np.ndarray, max_iter: int, tol: float) -> tuple:
    """Damped Newton steps from ``theta``: the maximum, its value and information, and whether it was reached."""
    value, score, info = evaluate(theta)
    damping = 1e-3
    for _ in range(max_iter):
        scale = np.diag(np.maximum(np.abs(np.diag(info)), 1e-6))
        while np.linalg.eigvalsh(info + damping * scale)[0] <= 0:
            damping = max(10 * damping, 1e-3)
        # Each entry is held back by itself: the effect of a level without events runs off for ever.
        step = np.clip(np.linalg.solve(info + damping * scale, score), -2.0, 2.0)
        new = evaluate(theta + step)
        if not np.isfinite(new[0]) or new[0] < value - 1e-9 * abs(value):
            damping = max(10 * damping, 1e-3)
            continue
        gain, theta = new[0] - value, theta + step
        value, score, info = new
        if gain < tol * (1 + abs(value)) and damping <= 1e-3:
            return theta, value, info, True
        damping = max(damping / 10, 1e-9)
    return theta, value, info, False


@dataclass
class JointFit:
    """Estimates with covariance; effects that the data cannot tell apart have a variance of NaN."""

    names: list[str]
    coef: np.ndarray
    cov: np.ndarray
    loglik: float
    converged: bool
    knots: np.ndarray

    def survival(self, process: int, times: Sequence[float]) -> list[tuple[float, float, float]]:
        """Share without an event of process 0 (recurrent) or 1 (terminal) by each time, with 95% limits.

        For a subject of frailty 1 whose 0/1 covariates are 0 and whose other ones are average.
        """
        k = len(self.knots) + 2
        part = slice(process * k, (process + 1) * k)
        pieces = i_splines(np.asarray(times, float), self.knots) * np.exp(self.coef[part])
        hazard = pieces.sum(axis=1)
        slope = pieces / np.maximum(hazard, 1e-300)[:, None]
        spread = 1.959963984540054 * np.sqrt(np.einsum("tj,jk,tk->t", slope, np.nan_to_num(self.cov[part, part]), slope).clip(0))
        return [tuple(float(v) for v in row) for row in
                np.exp(-np.column_stack([hazard, hazard * np.exp(spread), hazard * np.exp(-spread)]))]


def subject_rows(intervals: DataFrame, subject: str, stop: str, event: str, died: str, unit: float = 1.0) -> DataFrame:
    """One row per subject of counting-process intervals from 0: event ``times``, ``end`` and ``dead``.

    Times are divided by ``unit``.
    """
    time = F.col(stop) / unit
    return intervals.groupBy(subject).agg(
        F.collect_list(F.when(F.col(event) == 1, time)).alias("times"), F.max(time).alias("end"),
        F.max(F.coalesce(F.col(died), F.lit(0))).alias("dead"))


def fit_joint_frailty(subjects: DataFrame, recurrent: Sequence[str], terminal: Sequence[str], n_knots: int = 12,
                      smoothing: tuple[float, float] = (1.0, 1.0), max_iter: int = 60, tol: float = 1e-8) -> JointFit:
    """Maximise the penalised joint likelihood over ``subject_rows`` with covariates.

    ``recurrent`` and ``terminal`` name the covariates of the two hazards.  Subjects with a
    null covariate are left out.  ``smoothing`` weighs the integrated squared curvature of
    the recurrent and the terminal baseline; knots are equally spaced.
    """
    spark = subjects.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    p, q = len(recurrent), len(terminal)
    used = list(dict.fromkeys([*recurrent, *terminal]))
    names = [f"x{i}" for i in range(len(used))]
    in_recurrent, in_terminal = [[names[used.index(c)] for c in terms] for terms in (recurrent, terminal)]
    columns = [F.col(c).cast("double").alias(name) for c, name in zip(used, names)]
    # One condition per column: the optimiser follows a joint one through every mix of old and new names.
    whole = reduce(lambda kept, c: kept.where(F.col(c).isNotNull()), ["end", *used], subjects)
    rows = whole.select("times", "end", "dead", *columns).checkpoint(eager=True)
    seen = rows.agg(F.max("end"), F.sum("end"), F.sum(F.size("times")), F.sum("dead"), F.count(F.lit(1)),
                    *[F.when((F.max(F.abs(F.col(c) * (1 - F.col(c)))) > 0) | (F.min(c) == F.max(c)), F.avg(c)).otherwise(0.0)
                      for c in names]).first()
    last, exposure, events, deaths, n = seen[:5]
    if not n or not events or not deaths:
        raise ValueError("a joint fit needs subjects, recurrent events and terminal events")
    # 0/1 covariates stay as they are: the effect of a level without events then leaves the baseline alone.
    rows = rows.select("times", "end", "dead", *[(F.col(c) - m).alias(c) for c, m in zip(names, seen[5:])])
    knots = np.linspace(0.0, last, n_knots)
    k, bend = n_knots + 2, roughness(knots)
    P = 2 * k + p + q + 2

    def evaluate(theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def add_up(batches):
            total = np.zeros(1 + P + P * P)
            for batch in batches:
                if len(batch):
                    with np.errstate(all="ignore"):
                        loglik, score, info = joint_derivatives(
                            batch, batch[in_recurrent].to_numpy(float), batch[in_terminal].to_numpy(float), theta, knots)
                    total += np.concatenate([[loglik], score, info.ravel()])
            yield pd.DataFrame({"i": np.arange(len(total)), "v": total})

        sums = np.zeros(1 + P + P * P)
        for r in rows.mapInPandas(add_up, "i int, v double").groupBy("i").agg(F.sum("v")).collect():
            sums[r[0]] = r[1]
        return penalised(theta, (sums[0], sums[1:P + 1], sums[P + 1:].reshape(P, P)), bend, smoothing)

    theta = np.zeros(P)
    width = constant_weights(knots)
    theta[:k], theta[k:2 * k] = np.log(events / exposure * width), np.log(deaths / exposure * width)
    theta[-2:] = math.log(0.5), 1.0
    theta, value, info, converged = maximise(evaluate, theta, max_iter, tol)
    if not converged:
        warnings.warn(f"the joint frailty fit did not converge in {max_iter} steps", stacklevel=2)
    # Spline coefficients that went to zero, and effects of constant covariates, have no information.
    told = np.diag(info) > 1e-6
    cov = np.full((P, P), np.nan)
    cov[np.ix_(told, told)] = np.linalg.pinv(info[np.ix_(told, told)], hermitian=True)
    labels = [f"recurrent_spline{j}" for j in range(k)] + [f"death_spline{j}" for j in range(k)]
    labels += [f"recurrent:{c}" for c in recurrent] + [f"death:{c}" for c in terminal] + ["log_theta", "alpha"]
    return JointFit(labels, theta, cov, float(value), converged, knots)
