"""Bounded training samples and the small models fitted on them."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label value, or all where there are fewer.

    The choice depends only on a hash of ``key``, so reruns and other
    partitionings pick the same rows.  Only the label counts reach the driver.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30))
    keep = ((F.col(label) == n[label]) & (draw < int(min(1.0, per_label / n["count"]) * (1 << 30))) for n in counts)
    return rows.where(reduce(lambda a, b: a | b, keep, F.lit(False)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the intercept.

    ``y`` may hold soft labels.  Without rows every weight is zero.
    """
    x = np.hstack([x, np.ones((len(x), 1))]).astype(float)
    penalty = np.append(np.full(x.shape[1] - 1, ridge), 1e-3)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = logistic(x @ w)
        slope = x.T @ (p - y) + penalty * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 4.0 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return w


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def predict_logistic(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return logistic(x @ w[:-1] + w[-1])
