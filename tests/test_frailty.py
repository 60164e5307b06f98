"""Joint frailty model: frailty moments, derivatives, spline bases, and recovery of known effects.

All subjects here are simulated for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tteflow.functions.splines import constant_weights, i_splines, m_splines, roughness
from tteflow.functions.stats import polygamma
from tteflow.operators.frailty import fit_joint_frailty, frailty_moments, joint_derivatives, subject_rows


@pytest.mark.parametrize("theta,alpha", [(0.01, 1.0), (0.3, 0.5), (1.0, 2.0), (4.0, 0.5), (10.0, 1.3)])
def test_frailty_moments_match_a_dense_grid(theta, alpha):
    rng = np.random.default_rng(1)
    c = rng.integers(0, 8, 12) + 1 / theta
    B, D = rng.uniform(0, 4, 12) + 1 / theta, rng.uniform(0, 2, 12)
    log_integral, mean, cov, square = frailty_moments(c, B, D, alpha)
    s = np.linspace(-600.0, 9.0, 1_200_001)
    u, v = np.exp(s), np.exp(alpha * s)
    for i in range(12):
        f = c[i] * s - B[i] * u - D[i] * v
        w = np.exp(f - f.max())
        assert log_integral[i] == pytest.approx(f.max() + math.log(np.trapezoid(w, s)), abs=1e-5)
        w /= w.sum()
        values = np.stack([u, v, s, s * v])
        want = values @ w
        assert mean[i] == pytest.approx(want, rel=1e-4, abs=1e-6)
        assert cov[i] == pytest.approx((values - want[:, None]) * w @ (values - want[:, None]).T, rel=1e-3, abs=1e-5)
        assert square[i] == pytest.approx(w @ (s * s * v), rel=1e-3, abs=1e-6)


def test_derivatives_match_finite_differences():
    rng = np.random.default_rng(2)
    knots, n = np.linspace(0, 8, 5), 40
    end = rng.uniform(1, 8, n)
    rows = pd.DataFrame({
        "times": [np.sort(rng.uniform(0, e, rng.integers(0, 5))) for e in end], "end": end, "dead": rng.integers(0, 2, n)})
    X, Z = np.column_stack([rng.normal(size=n), rng.integers(0, 2, n)]), rng.normal(size=(n, 1))
    theta = np.concatenate([rng.normal(-1, 0.3, 14), [0.4, -0.3, 0.2, math.log(0.7), 1.2]])

    def at(t):
        return joint_derivatives(rows, X, Z, t, knots)

    _, score, info = at(theta)
    for j in range(len(theta)):
        h = np.zeros(len(theta))
        h[j] = 1e-4
        up, down = at(theta + h), at(theta - h)
        assert score[j] == pytest.approx((up[0] - down[0]) / 2e-4, rel=1e-5, abs=1e-5)
        assert info[j] == pytest.approx((down[1] - up[1]) / 2e-4, rel=1e-4, abs=1e-4)


def test_spline_bases():
    knots, x = np.linspace(0, 10, 7), np.linspace(0, 10, 20_001)
    m = m_splines(x, knots)
    assert (m >= 0).all() and m @ constant_weights(knots) == pytest.approx(np.ones(len(x)))
    assert np.trapezoid(m, x, axis=0) == pytest.approx(np.ones(9), abs=1e-6)
    assert i_splines(x[:12_001], knots)[-1] == pytest.approx(np.trapezoid(m[:12_001], x[:12_001], axis=0), abs=1e-6)
    curve = np.gradient(np.gradient(m, x, axis=0), x, axis=0)[3:-3]
    assert roughness(knots) == pytest.approx(np.trapezoid(curve[:, :, None] * curve[:, None], x[3:-3], axis=0), rel=0.01, abs=1e-3)


def test_polygamma():
    assert polygamma(1.0) == pytest.approx((-0.5772156649015329, math.pi ** 2 / 6))
    assert polygamma(0.5)[1] == pytest.approx(math.pi ** 2 / 2)


def test_fit_recovers_simulated_effects(spark):
    rng = np.random.default_rng(7)
    n, theta, alpha, b1, b2 = 2500, 0.8, 1.3, (0.5, -0.4), 0.6
    u = rng.gamma(1 / theta, theta, n)
    x, z = rng.normal(size=n), rng.integers(0, 2, n)
    death = rng.exponential(1 / (0.08 * u ** alpha * np.exp(b2 * z)))
    end = np.minimum(death, rng.uniform(4, 10, n))
    rows = []
    for i in range(n):
        t, rate = 0.0, 0.25 * u[i] * math.exp(b1[0] * x[i] + b1[1] * z[i])
        while (nxt := t + rng.exponential(1 / rate)) < end[i]:
            rows.append((i, t, nxt, 1, int(death[i] <= end[i])))
            t = nxt
        rows.append((i, t, float(end[i]), 0, int(death[i] <= end[i])))
    intervals = spark.createDataFrame([tuple(map(float, r)) for r in rows], "id double, start double, stop double, event double, died double")
    covariates = spark.createDataFrame([(float(i), float(x[i]), float(z[i])) for i in range(n)], "id double, x double, z double")
    subjects = subject_rows(intervals, "id", "stop", "event", "died").join(covariates, "id")
    fit = fit_joint_frailty(subjects.withColumn("same", F.lit(1.0)), ["x", "z", "same"], ["z"], n_knots=6)
    assert fit.converged
    truth = {"recurrent:x": b1[0], "recurrent:z": b1[1], "death:z": b2, "log_theta": math.log(theta), "alpha": alpha}
    for name, value in truth.items():
        j = fit.names.index(name)
        assert abs(fit.coef[j] - value) < 2 * math.sqrt(fit.cov[j, j]), name
    assert math.isnan(fit.cov[fit.names.index("recurrent:same")][0])
    for process, rate in ((0, 0.25 * math.exp(b1[0] * x.mean())), (1, 0.08)):
        (_, *_), (share, low, high) = fit.survival(process, [0.0, 5.0])
        assert low < math.exp(-5 * rate) < high and low < share < high
