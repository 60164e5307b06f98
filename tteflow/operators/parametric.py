"""Royston-Parmar proportional-hazards model fitted by Spark aggregations.

The log cumulative hazard is a natural cubic spline of log time plus a
linear predictor: ``eta = g0 + sum g_k B_k(log t) + x'b``.  A row contributes
``event * (eta + log(eta') - log t) - exp(eta)`` to the log likelihood, where
``eta'`` is the derivative in log time and must stay positive.  The
likelihood is a sum over rows, so each Newton step is one aggregation of
the log likelihood, gradient and Hessian over the (checkpointed) model rows;
the driver solves the small system and halves steps that lower the
likelihood or leave the hazard undefined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tteflow.functions.splines import natural_basis, natural_basis_derivative
from tteflow.session import checkpoint_root


def _pairs(q: int):
    return [(i, j) for i in range(q) for j in range(i, q)]


def fit_royston_parmar(df: DataFrame, time: str, event: str, terms: Sequence[str],
                       baseline_df: int = 3, max_iter: int = 50, eps: float = 1e-10) -> dict:
    """Fit the model; returns coefficients, covariance, log likelihood and names."""
    rows = df.where(F.col(time).isNotNull() & F.col(event).isNotNull() & (F.col(time) > 0))
    for t in terms:
        rows = rows.where(F.col(t).isNotNull())
    rows = rows.select(
        F.log(F.col(time).cast("double")).alias("u"), (F.col(event) != 0).cast("double").alias("ev"),
        *[F.col(t).cast("double").alias(f"x{j}") for j, t in enumerate(terms)],
    )
    checkpoint_root(df.sparkSession)
    rows = rows.checkpoint(eager=True).persist()
    probs = [i / baseline_df for i in range(1, baseline_df)]
    # inner knots at quantiles of log event time; none for one baseline degree of freedom
    inner = F.percentile("u", probs) if probs else F.array().cast("array<double>")
    st = rows.where(F.col("ev") == 1).agg(
        F.min("u").alias("lo"), F.max("u").alias("hi"), inner.alias("q"),
        F.count(F.lit(1)).alias("d"),
    ).collect()[0]
    tot = rows.agg(F.sum(F.exp("u")).alias("tsum"), F.count(F.lit(1)).alias("n"),
                   *[F.avg(f"x{j}").alias(f"m{j}") for j in range(len(terms))]).collect()[0]
    knots = [st["lo"], *st["q"], st["hi"]]
    u = F.col("u")
    basis = natural_basis(u, knots)
    deriv = natural_basis_derivative(u, knots)
    p = len(terms)
    means = [tot[f"m{j}"] or 0.0 for j in range(p)]
    # design: intercept, spline columns, centred terms
    z = [F.lit(1.0)] + basis + [F.col(f"x{j}") - means[j] for j in range(p)]
    zd = [F.lit(0.0)] + deriv + [F.lit(0.0)] * p
    q = len(z)
    named = rows.select("u", "ev", *[c.alias(f"z{i}") for i, c in enumerate(z)],
                        *[c.alias(f"zd{i}") for i, c in enumerate(zd)])
    named = named.checkpoint(eager=True).persist()
    # start: exponential hazard, log H = log(d / sum t) + log t
    theta = np.zeros(q)
    theta[0] = math.log(max(st["d"], 1) / tot["tsum"]) + knots[0]
    span = (knots[-1] - knots[0]) or 1.0
    theta[1] = span  # coefficient of u / span equals one: slope one in log time
    theta[0] -= knots[0]

    def evaluate(th: np.ndarray):
        eta = " + ".join(f"({float(th[i])!r}) * z{i}" for i in range(q))
        sp = " + ".join(f"({float(th[i])!r}) * zd{i}" for i in range(q) if th[i] != 0.0) or "0.0"
        base = named.selectExpr("*", f"{eta} AS eta", f"{sp} AS sp")
        base = base.selectExpr("*", "exp(eta) AS h")
        aggs = [
            "sum(CASE WHEN ev = 1 AND sp <= 0 THEN 1 ELSE 0 END) AS bad",
            "sum(ev * (eta + ln(CASE WHEN sp > 0 THEN sp ELSE 1 END) - u) - h) AS ll",
        ]
        aggs += [f"sum(ev * z{i} + ev * zd{i} / CASE WHEN sp > 0 THEN sp ELSE 1 END - h * z{i}) AS g{i}"
                 for i in range(q)]
        aggs += [f"sum(-ev * zd{i} * zd{j} / CASE WHEN sp > 0 THEN sp * sp ELSE 1 END - h * z{i} * z{j}) AS h{i}_{j}"
                 for i, j in _pairs(q)]
        r = base.agg(*[F.expr(a) for a in aggs]).collect()[0]
        grad = np.array([r[f"g{i}"] for i in range(q)])
        hess = np.zeros((q, q))
        for i, j in _pairs(q):
            hess[i, j] = hess[j, i] = r[f"h{i}_{j}"]
        return (r["ll"] if r["bad"] == 0 else -math.inf), grad, hess

    ll, grad, hess = evaluate(theta)
    for _ in range(max_iter):
        step = np.linalg.solve(-hess, grad)
        new = theta + step
        for _half in range(30):
            nll, ngrad, nhess = evaluate(new)
            if np.isfinite(nll) and nll >= ll - 1e-12:
                break
            new = (theta + new) / 2
        converged = abs(nll - ll) <= eps * (abs(ll) + eps)
        theta, ll, grad, hess = new, nll, ngrad, nhess
        if converged:
            break
    cov = np.linalg.pinv(-hess)
    named.unpersist()
    rows.unpersist()
    names = ["(intercept)"] + [f"spline{k}" for k in range(1, len(basis) + 1)] + list(terms)
    return {"names": names, "coef": theta, "cov": cov, "loglik": ll, "knots": knots,
            "n_baseline": 1 + len(basis)}
