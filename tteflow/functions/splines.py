"""Natural cubic spline bases as column expressions, and positive splines for hazards.

With knots ``k_1 < ... < k_K`` (the outer two are boundary knots) the basis
of ``K - 1`` columns is ``x`` and ``d_j(x) - d_{K-1}(x)`` for ``j = 1..K-2``, where
``d_j(x) = ((x - k_j)_+^3 - (x - k_K)_+^3) / (k_K - k_j)``.  It is linear beyond the
boundary knots and spans the same functions as other natural-spline bases,
so fitted values and the remaining coefficients do not depend on the choice.
Columns are scaled by the knot range for numerical balance.

Hazards use cubic M-splines, which are positive and integrate to one; their
integrals are I-splines.  These work on arrays, inside tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def _pos3(x: Column, k: float) -> Column:
    return F.pow(F.greatest(x - k, F.lit(0.0)), 3)


def _pos2(x: Column, k: float) -> Column:
    return F.pow(F.greatest(x - k, F.lit(0.0)), 2)


def natural_basis(x: Column, knots: Sequence[float]) -> list[Column]:
    """Natural cubic spline basis columns of ``x`` (``len(knots) - 1`` columns)."""
    k = [float(v) for v in knots]
    span = (k[-1] - k[0]) or 1.0
    last = k[-1]

    def d(j: int) -> Column:
        return (_pos3(x, k[j]) - _pos3(x, last)) / (last - k[j])

    cols = [x / span]
    for j in range(len(k) - 2):
        cols.append((d(j) - d(len(k) - 2)) / (span * span))
    return cols


def natural_basis_derivative(x: Column, knots: Sequence[float]) -> list[Column]:
    """Derivatives in ``x`` of :func:`natural_basis`."""
    k = [float(v) for v in knots]
    span = (k[-1] - k[0]) or 1.0
    last = k[-1]

    def dd(j: int) -> Column:
        return 3 * (_pos2(x, k[j]) - _pos2(x, last)) / (last - k[j])

    cols = [F.lit(1.0 / span)]
    for j in range(len(k) - 2):
        cols.append((dd(j) - dd(len(k) - 2)) / (span * span))
    return cols


def _b_splines(x: np.ndarray, knots: np.ndarray, order: int) -> np.ndarray:
    """B-splines of ``order`` at ``x``, one column each; outer knots count ``order`` times."""
    t = np.concatenate([np.repeat(knots[0], order - 1), knots, np.repeat(knots[-1], order - 1)])
    x = np.clip(x, knots[0], knots[-1])[:, None]
    # The last interval also holds its right end.
    piece = np.clip(np.searchsorted(knots, x[:, 0], side="right") - 1, 0, len(knots) - 2) + order - 1
    out = (np.arange(len(t) - 1) == piece[:, None]).astype(float)
    for d in range(1, order):
        left, right = t[d:-1] - t[:-d - 1], t[d + 1:] - t[1:-d]
        rise = np.divide(x - t[:-d - 1], left, out=np.zeros((len(x), len(left))), where=left > 0)
        fall = np.divide(t[d + 1:] - x, right, out=np.zeros((len(x), len(right))), where=right > 0)
        out = rise * out[:, :-1] + fall * out[:, 1:]
    return out


def constant_weights(knots: np.ndarray) -> np.ndarray:
    """Coefficients with which the M-splines add up to 1 everywhere."""
    t = np.concatenate([np.repeat(knots[0], 3), knots, np.repeat(knots[-1], 3)])
    return (t[4:] - t[:-4]) / 4


def m_splines(x: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Cubic M-splines at ``x``: ``len(knots) + 2`` columns, each with integral 1."""
    return _b_splines(x, knots, 4) / constant_weights(knots)


def i_splines(x: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Integrals of the M-splines from the first knot to ``x``."""
    above = np.cumsum(_b_splines(x, knots, 5)[:, ::-1], axis=1)[:, ::-1]
    return above[:, 1:]


def roughness(knots: np.ndarray) -> np.ndarray:
    """Integrals of products of the M-splines' second derivatives.

    These are straight lines between knots, so central differences and two Gauss points
    in every interval are exact.
    """
    width = np.diff(knots)
    middle = (knots[:-1] + knots[1:]) / 2
    total = np.zeros((len(knots) + 2, len(knots) + 2))
    for side in (-1.0, 1.0):
        x, h = middle + side * width / np.sqrt(12.0), 0.2 * width
        curve = (m_splines(x + h, knots) - 2 * m_splines(x, knots) + m_splines(x - h, knots)) / (h * h)[:, None]
        total += (curve * (width / 2)[:, None]).T @ curve
    return total
