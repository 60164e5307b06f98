"""Royston-Parmar model: with one baseline degree of freedom it is a Weibull PH model."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tteflow.operators.parametric import fit_royston_parmar


def _weibull_ph(u, ev, X):
    """Maximum likelihood of log H = a + k log t + x'b by Newton with analytic derivatives."""
    p = X.shape[1]
    theta = np.zeros(p + 2)
    theta[0], theta[1] = math.log(ev.sum() / np.exp(u).sum()), 1.0

    def parts(th):
        a, k, b = th[0], th[1], th[2:]
        eta = a + k * u + X @ b
        h = np.exp(eta)
        ll = float(np.sum(ev * (eta + np.log(k) - u) - h))
        Z = np.column_stack([np.ones_like(u), u, X])
        grad = Z.T @ (ev - h)
        grad[1] += ev.sum() / k
        hess = -(Z.T @ (h[:, None] * Z))
        hess[1, 1] -= ev.sum() / k ** 2
        return ll, grad, hess

    ll, grad, hess = parts(theta)
    for _ in range(100):
        new = theta + np.linalg.solve(-hess, grad)
        while new[1] <= 0 or parts(new)[0] < ll - 1e-12:
            new = (theta + new) / 2
        nll, grad, hess = parts(new)
        theta, done = new, abs(nll - ll) < 1e-13 * abs(ll)
        ll = nll
        if done:
            break
    return theta, ll


def test_one_baseline_df_is_weibull(spark):
    # Made-up survival times from a Weibull model with two terms, some censored.
    rng = np.random.default_rng(3)
    n = 300
    X = np.column_stack([rng.normal(size=n), rng.integers(0, 2, size=n).astype(float)])
    t = (rng.exponential(size=n) / np.exp(0.5 * X[:, 0] - 0.7 * X[:, 1])) ** (1 / 1.4)
    ev = (rng.random(n) < 0.75).astype(float)
    rows = [(float(t[i]), int(ev[i]), float(X[i, 0]), float(X[i, 1])) for i in range(n)]
    sdf = spark.createDataFrame(rows, "time double, event int, x1 double, x2 double")
    fit = fit_royston_parmar(sdf, "time", "event", ["x1", "x2"], baseline_df=1)
    theta, ll = _weibull_ph(np.log(t), ev, X)
    assert fit["n_baseline"] == 2
    assert fit["loglik"] == pytest.approx(ll, rel=1e-9)
    assert fit["coef"][-2:] == pytest.approx(theta[2:], abs=1e-6)
    span = fit["knots"][-1] - fit["knots"][0]
    assert fit["coef"][1] / span == pytest.approx(theta[1], abs=1e-6)
