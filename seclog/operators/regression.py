"""Multinomial logistic regression on sparse binary features.

Spark ML's implementation divides every feature by its standard deviation, even when the penalty
applies to the unscaled weights. A term seen once in n events then has about n times the curvature
in its direction, so the optimiser needs more passes as the data grows. This module minimises the
same objective over the unscaled weights, where the L2 penalty bounds the curvature from below
however rare a term is, so the number of passes does not grow with the data.

Executors compute and aggregate the gradient. The driver holds only the weights.
"""

import math
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, Row

from seclog.errors import ModelError

_BLOCK_ROWS = 20_000
_LBFGS_HISTORY_SIZE = 30


class _SparseBlock(NamedTuple):
    """A block of examples in sparse COO format: example ``rows[i]`` has feature ``slots[i]``."""

    rows: np.ndarray
    slots: np.ndarray
    classes: np.ndarray
    counts: np.ndarray


def fit_logistic(
    examples: DataFrame,
    num_features: int,
    num_classes: int,
    penalty: float,
    tolerance: float,
    max_passes: int,
) -> LogisticRegressionModel:
    """Fit a model on materialized rows of (sparse binary vector, class index, event count).

    Minimises the mean log loss plus ``penalty`` / 2 times the sum of squared weights, excluding
    intercepts. Raises ``ModelError`` if the gradient norm still exceeds ``tolerance`` after
    ``max_passes``.
    """
    num_partitions = math.ceil(examples.count() / _BLOCK_ROWS)
    num_partitions = min(
        num_partitions, examples.sparkSession.sparkContext.defaultParallelism
    )
    blocks = examples.repartition(num_partitions).rdd.mapPartitions(
        partial(_build_blocks, num_features)
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (feature_counts,) = _sum_over_blocks(
            blocks, lambda b: np.bincount(b.slots, b.counts[b.rows], num_features + 1)
        )
        # Features that never occur keep a weight of 0, so they need not be sent to the executors.
        used = np.flatnonzero(feature_counts)
        event_count = feature_counts[-1]
        penalties = np.where(used < num_features, penalty, 0)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            means = (
                _sum_over_blocks(blocks, partial(_gradient_and_loss, used, weights))
                / event_count
            )
            loss = means[:, -1].sum() + (penalties * weights**2).sum() / 2
            return loss, means[:, :-1] + penalties * weights

        hessian_diag = feature_counts[used] / event_count / num_classes**2 + penalties
        initial_weights = np.zeros((num_classes, len(used)))
        weights = _expand_weights(
            used,
            _minimize(objective, initial_weights, hessian_diag, tolerance, max_passes),
        )
    finally:
        blocks.unpersist()
    return _to_spark_model(weights[:, :-1], weights[:, -1])


def _build_blocks(intercept: int, examples: Iterator[Row]) -> Iterator[_SparseBlock]:
    """Batch examples into sparse blocks, adding a constant feature at index ``intercept``."""
    while chunk := list(islice(examples, _BLOCK_ROWS)):
        vectors, classes, counts = zip(*chunk)
        cols = [np.append(vector.indices, np.int32(intercept)) for vector in vectors]
        rows = np.repeat(np.arange(len(chunk), dtype=np.int32), [*map(len, cols)])
        yield _SparseBlock(
            rows, np.concatenate(cols), np.array(classes, int), np.array(counts, float)
        )


def _sum_over_blocks(
    blocks: RDD, block_fn: Callable[[_SparseBlock], np.ndarray]
) -> np.ndarray:
    """Sum ``block_fn`` over all blocks. The driver collects one matrix regardless of task count."""
    sums = blocks.mapPartitions(
        lambda part: enumerate(np.atleast_2d(sum(map(block_fn, part))))
    )
    if sums.getNumPartitions() > 1:
        sums = sums.reduceByKey(add)
    rows = sums.collectAsMap()
    return np.array([rows[index] for index in sorted(rows)])


def _expand_weights(used: np.ndarray, weights: np.ndarray) -> np.ndarray:
    expanded = np.zeros((len(weights), used[-1] + 1))
    expanded[:, used] = weights
    return expanded


def _gradient_and_loss(
    used: np.ndarray, weights: np.ndarray, block: _SparseBlock
) -> np.ndarray:
    """Return one row per class: its weight gradient, followed by the log loss of its examples."""
    rows, cols, classes, counts = block
    margins = np.array(
        [np.bincount(rows, coefs[cols]) for coefs in _expand_weights(used, weights)]
    )
    margins -= margins.max(0)
    log_probs = margins - np.log(np.exp(margins).sum(0))
    one_hot = np.arange(len(weights))[:, None] == classes
    errors = (np.exp(log_probs) - one_hot) * counts
    gradient = [np.bincount(cols, class_errors[rows])[used] for class_errors in errors]
    return np.column_stack([gradient, -(log_probs * one_hot * counts).sum(1)])


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    hessian_diag: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS, preconditioned by an estimate of the Hessian diagonal.

    A backtracking line search halves the step until it satisfies the Armijo condition.
    """
    loss, gradient = objective(weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step = None
    passes = 1
    while not np.sqrt((gradient**2).sum()) <= tolerance:
        if (passes := passes + 1) > max_passes:
            raise ModelError(f"the classifier did not converge in {max_passes} passes")
        step = (
            _compute_search_direction(gradient, history, hessian_diag)
            if step is None
            else step / 2
        )
        new_loss, new_gradient = objective(weights + step)
        if new_loss <= loss + 1e-4 * (gradient * step).sum():
            grad_diff = new_gradient - gradient
            if (curvature := (step * grad_diff).sum()) > 0:
                history.append((step, grad_diff, curvature))
            weights = weights + step
            loss = new_loss
            gradient = new_gradient
            step = None
    return weights


def _compute_search_direction(
    gradient: np.ndarray, history: deque, hessian_diag: np.ndarray
) -> np.ndarray:
    step, alphas = -gradient, []
    for prev_step, grad_diff, curvature in reversed(history):
        alphas.append((prev_step * step).sum() / curvature)
        step = step - alphas[-1] * grad_diff
    step = step / hessian_diag
    if not history:
        return step / np.abs(step).max()
    _, grad_diff, curvature = history[-1]
    step = step * curvature / (grad_diff**2 / hessian_diag).sum()
    for (prev_step, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
        step = step + (alpha - (grad_diff * step).sum() / curvature) * prev_step
    return step


def _to_spark_model(
    weights: np.ndarray, intercepts: np.ndarray
) -> LogisticRegressionModel:
    """Build a native Spark ML model, which is saved with a pipeline and scores without Python."""
    java_model = LogisticRegressionModel._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        f"LogisticRegression_{uuid.uuid4().hex[-12:]}",
        DenseMatrix(*weights.shape, weights.ravel(), isTransposed=True),
        DenseVector(intercepts.tolist()),
        len(intercepts),
        True,
    )
    return LogisticRegressionModel(java_model)
