"""Cross-validation of logistic regressions over a grid of penalties, in shared passes.

A fit per fold and penalty would read the training rows thousands of times. Here the models of
all folds and penalties advance together: each pass over the rows returns the gradients of all
of them, and one last pass ranks the held-out rows. The curvature of the log loss is at most a
quarter of the features' second moments, which are counted once; a step that minimises this
bound plus the penalty never overshoots, so no pass is spent on a search for the step's length
(Böhning and Lindsay, 1988). A pass returns a few numbers per feature and model, and the
driver holds a square matrix of the features, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Passes end when no model's scores move by more than this (root mean square, in log odds). The
# mean loss then falls by about a ten-millionth per pass, less than where MLlib's fits end.
TOLERANCE = 1e-3
MAX_PASSES = 100
# Above so many features, their square matrix becomes a burden.
MOST_FEATURES = 2048
# Classes of scores, about equally full, that the area under the ROC curve is counted in.
SCORE_CLASSES = 2048


def fold_moments(rows: DataFrame, numeric: Sequence[str], sizes: dict[str, int], folds: int) -> np.ndarray:
    """Sums of the products of any two features, per fold. The features are a constant one, the
    ``numeric`` columns, and an indicator for each value of the index columns in ``sizes``."""
    starts = dict(zip(sizes, 1 + len(numeric) + np.cumsum([0, *sizes.values()])))
    out = np.zeros((folds, *[1 + len(numeric) + sum(sizes.values())] * 2))
    values = [F.lit(1.0), *[F.col(c) for c in numeric]]
    pairs = list(combinations_with_replacement(range(len(values)), 2))
    groups = [[], *[[c] for c in sizes], *map(list, combinations(sizes, 2))]
    found = rows.groupingSets([["fold", *g] for g in groups], "fold", *sizes).agg(
        *[F.sum(values[i] * values[j]).alias(f"s{i}_{j}") for i, j in pairs]
    )
    for r in found.toLocalIterator():
        at = [starts[c] + r[c] for c in sizes if r[c] is not None]
        if not at:
            for i, j in pairs:
                out[r["fold"], i, j] = out[r["fold"], j, i] = r[f"s{i}_{j}"]
        elif len(at) == 1:
            out[r["fold"], at[0], at[0]] = r["s0_0"]
            for i in range(len(values)):
                out[r["fold"], i, at[0]] = out[r["fold"], at[0], i] = r[f"s0_{i}"]
        else:
            out[r["fold"], at[0], at[1]] = out[r["fold"], at[1], at[0]] = r["s0_0"]
    return out


def summed(
    rows: DataFrame, numeric: Sequence[str], sizes: dict[str, int], shape: tuple[int, ...],
    add: Callable[[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray, int], None], folds: int,
) -> np.ndarray:
    """The sum over all rows of what ``add(out, numbers, indices, labels, fold)`` adds to an
    array of this shape for the rows of one fold in a batch."""
    starts = 1 + len(numeric) + np.cumsum([0, *sizes.values()])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(shape)
        for part in parts:
            column = {c: part.column(c).to_numpy(zero_copy_only=False) for c in part.schema.names}
            numbers = np.column_stack([np.ones(part.num_rows), *[column[c] for c in numeric]])
            indices = [column[c] + start for c, start in zip(sizes, starts)]
            for fold in range(folds):
                here = np.flatnonzero(column["fold"] == fold)
                if len(here):
                    add(out, numbers[here], [i[here] for i in indices], column["label"][here], fold)
        yield pa.RecordBatch.from_pydict({"sums": [out.tobytes()]})

    sums = rows.mapInArrow(batches, "sums binary").rdd.map(lambda r: np.frombuffer(r["sums"]))
    return sums.treeReduce(np.add).reshape(shape)


def scores(weights: np.ndarray, numbers: np.ndarray, indices: list[np.ndarray]) -> np.ndarray:
    """Log odds per row and model."""
    out = numbers @ weights[: numbers.shape[1]]
    for i in indices:
        out += weights[i]
    return out


def penalised_minimum(
    curvature: np.ndarray, axes: tuple[np.ndarray, np.ndarray], slope: np.ndarray, start: np.ndarray,
    l1: np.ndarray, l2: np.ndarray,
) -> np.ndarray:
    """Per column b: the minimum of b'Cb/2 - slope'b + l1 |b| + l2 b'b/2, where ``axes`` are the
    eigenvalues and eigenvectors of C."""
    out = start.copy()
    plain = np.flatnonzero(l1 == 0)
    # the small extra weight keeps what the features leave undetermined where it was
    extra = 1e-7
    along = axes[1].T @ (slope[:, plain] + extra * start[:, plain])
    out[:, plain] = axes[1] @ (along / (np.maximum(axes[0], 0)[:, None] + l2[plain] + extra))
    some = np.flatnonzero(l1 > 0)
    b, l1, l2, own = out[:, some], l1[some], l2[some], np.diag(curvature)[:, None]
    left = slope[:, some] - curvature @ b
    for _ in range(1000):
        moved = 0.0
        for j in np.flatnonzero(((np.abs(left + own * b) > l1) | (b != 0)).any(axis=1) & (own[:, 0] > 0)):
            pull = left[j] + own[j] * b[j]
            step = np.sign(pull) * np.maximum(np.abs(pull) - l1, 0) / (own[j] + l2) - b[j]
            if step.any():
                b[j] += step
                left -= np.outer(curvature[:, j], step)
                moved = max(moved, np.abs(step).max())
        if moved < TOLERANCE / 1000:
            break
    out[:, some] = b
    return out


def cross_validated_auc(
    rows: DataFrame, numeric: Sequence[str], sizes: dict[str, int], penalties: Sequence[tuple[float, float]], folds: int
) -> np.ndarray:
    """Area under the ROC curve on each held-out fold (rows) for each penalty (columns) of
    logistic models trained on the other folds.

    ``rows`` has ``label`` (0 or 1), ``fold`` (from 0), ``numeric`` doubles, and integer columns
    of category numbers, whose ``sizes`` tell how many there are. A penalty is MLlib's pair of
    ``regParam`` and ``elasticNetParam``, on the coefficients of standardised features."""
    reg, mix = np.array(penalties, dtype=float).T
    n_models = len(penalties)
    held_out = np.repeat(np.arange(folds), n_models)
    moments = fold_moments(rows, numeric, sizes, folds)
    width = moments.shape[1]
    n, mean, scale, alike, axes = [], [], [], [], []
    for fold in range(folds):
        m = moments.sum(axis=0) - moments[fold]
        n.append(max(m[0, 0], 1.0))
        mean.append(m[0] / n[-1])
        spread = (m - np.outer(m[0], mean[-1])) / max(n[-1] - 1, 1)
        own = np.diag(spread)
        varies = own > 1e-12 * np.diag(m) / n[-1]
        scale.append(np.where(varies, 1 / np.sqrt(np.where(varies, own, 1)), 0))
        alike.append(spread * np.outer(scale[-1], scale[-1]))
        axes.append(np.linalg.eigh(alike[-1] / 4))
    weights = np.zeros((width, folds * n_models))
    coefficients, level = np.zeros((folds, width, n_models)), np.zeros((folds, n_models))

    def add_gradients(out, numbers, indices, labels, fold):
        models = np.flatnonzero(held_out != fold)
        error = (np.tanh(scores(weights[:, models], numbers, indices) / 2) + 1) / 2 - labels[:, None]
        out[: numbers.shape[1], models] += numbers.T @ error
        for i in indices:
            order = np.argsort(i, kind="stable")
            first = np.flatnonzero(np.diff(i[order], prepend=-1))
            out[np.ix_(i[order][first], models)] += np.add.reduceat(error[order], first, axis=0)

    for _ in range(MAX_PASSES):
        gradients = summed(rows, numeric, sizes, weights.shape, add_gradients, folds)
        moved = 0.0
        for fold in range(folds):
            mine = held_out == fold
            g = gradients[:, mine] / n[fold]
            curvature = alike[fold] / 4
            slope = curvature @ coefficients[fold] - scale[fold][:, None] * (g - np.outer(mean[fold], g[0]))
            new = penalised_minimum(curvature, axes[fold], slope, coefficients[fold], reg * mix, reg * (1 - mix))
            step = new - coefficients[fold]
            moved = max(moved, np.sqrt(np.maximum((step * (alike[fold] @ step)).sum(axis=0), 0) + (4 * g[0]) ** 2).max())
            coefficients[fold], level[fold] = new, level[fold] - 4 * g[0]
            raw = new * scale[fold][:, None]
            raw[0] = level[fold] - mean[fold] @ raw
            weights[:, mine] = raw
        if moved < TOLERANCE:
            break

    deviation = np.stack([np.sqrt(np.maximum((c * (a @ c)).sum(axis=0), 0)) for a, c in zip(alike, coefficients)])

    def add_counts(out, numbers, indices, labels, fold):
        # a logistic curve of this slope is near the normal distribution, so classes fill evenly
        z = scores(weights[:, held_out == fold], numbers, indices) - level[fold]
        share = (np.tanh(0.85 * z / np.where(deviation[fold] > 1e-9, deviation[fold], np.inf)) + 1) / 2
        at = np.minimum((share * SCORE_CLASSES).astype(int), SCORE_CLASSES - 1) + np.arange(n_models) * SCORE_CLASSES
        for label in (0, 1):
            found = np.bincount(at[labels == label].ravel(), minlength=n_models * SCORE_CLASSES)
            out[fold, label] += found.reshape(n_models, SCORE_CLASSES)

    counts = summed(rows, numeric, sizes, (folds, 2, n_models, SCORE_CLASSES), add_counts, folds)
    negative, positive = counts[:, 0], counts[:, 1]
    won = (positive * (negative.cumsum(axis=-1) - negative / 2)).sum(axis=-1)
    return won / np.maximum(positive.sum(axis=-1) * negative.sum(axis=-1), 1)
