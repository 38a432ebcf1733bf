"""Learning from labelled documents: bounded samples and score calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of the longest example; with their number this bounds what the driver holds while a model is fitted.
LONGEST_EXAMPLE = 100_000


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    id_col: str = "doc_id", text_col: str = "text", longest: int = LONGEST_EXAMPLE) -> DataFrame:
    """Up to ``per_class`` documents of either label: ``id``, ``text``, ``label``.

    The ids with the smallest hashes are taken, so the choice does not depend
    on the order of the rows, and at most ``2 * per_class`` ids are joined to
    the documents.  Rows without a label, null texts and texts of more than
    ``longest`` characters are no examples.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
    chosen = None
    for value in (0, 1):
        part = marked.where(F.col("label") == value).distinct().orderBy(F.xxhash64("id"), "id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= longest)
    return texts.join(F.broadcast(chosen), "id")


def fit_logistic(values: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of ``P(label = 1) = 1 / (1 + exp(-(slope * value + intercept)))``.

    Newton steps on the log-likelihood; a small ridge on the slope and one
    added example of either label keep it finite where the classes separate.
    """
    if not len(values):
        return 0.0, 0.0
    scale = float(np.std(values)) or 1.0
    x = np.column_stack([np.append(values, [values.mean()] * 2) / scale, np.ones(len(values) + 2)])
    y = np.append(labels, [0.0, 1.0])
    weights = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-2, 1e-9])
        step = np.linalg.solve(hessian, x.T @ (y - p) - np.array([1e-2, 0]) * weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] / scale), float(weights[1])


def probability(value, slope: float, intercept: float):
    return 1 / (1 + np.exp(-np.clip(slope * np.asarray(value, float) + intercept, -700, 700)))
