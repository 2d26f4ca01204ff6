"""Collinearity diagnostics from one distributed Gram-matrix aggregate."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pairs(p: int):
    return [(i, j) for i in range(p) for j in range(i, p)]


def gram_matrix(df: DataFrame, features: Sequence[str], center: bool = False) -> np.ndarray:
    """XᵀX over all rows (optionally of mean-centred columns) as a p×p array.

    One aggregate computes every upper-triangle product sum; centring uses a
    first aggregate for the means, so no row ever reaches the driver.
    """
    feats = list(features)
    x = [F.col(c).cast("double") for c in feats]
    if center:
        means = df.agg(*[F.avg(c) for c in x]).first()
        x = [c - F.lit(float(m)) for c, m in zip(x, means)]
    pairs = _pairs(len(feats))
    row = df.agg(*[F.sum(x[i] * x[j]) for i, j in pairs]).first()
    g = np.zeros((len(feats), len(feats)))
    for (i, j), v in zip(pairs, row):
        g[i, j] = g[j, i] = float(v or 0.0)
    return g


def vif_from_gram(g: np.ndarray) -> np.ndarray:
    """VIF_j = G_jj / residual sum of squares of column j on the others.

    Equal to G_jj·(G⁻¹)_jj when G is invertible; a column that is an exact
    combination of the others gets infinity.
    """
    p = g.shape[0]
    out = np.empty(p)
    for j in range(p):
        others = [k for k in range(p) if k != j]
        gjj = g[j, j]
        if not others:
            out[j] = 1.0
            continue
        a = g[np.ix_(others, others)]
        b = g[others, j]
        coef = np.linalg.lstsq(a, b, rcond=None)[0]
        rss = gjj - b @ coef
        out[j] = np.inf if gjj <= 0 or rss <= 1e-10 * gjj else gjj / rss
    return out


def variance_inflation(df: DataFrame, features: Sequence[str], centered: bool = False) -> DataFrame:
    """VIF of each feature, highest first; uncentred (no intercept) by default."""
    g = gram_matrix(df, features, center=centered)
    vif = vif_from_gram(g)
    rows = sorted(zip(features, (float(v) for v in vif)), key=lambda r: (-r[1], r[0]))
    return df.sparkSession.createDataFrame(rows, "feature string, vif double")
