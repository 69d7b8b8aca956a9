"""L1-regularized logistic regression with non-negative weights and a logit pairing penalty."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_SWEEPS = 200
TOLERANCE = 1e-3

# Clip Newton steps, which can overshoot where the loss is nearly flat.
_MAX_STEP = 1.0


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, positive: pa.ChunkedArray, *negative: pa.ChunkedArray) -> "SparseRows":
        """Build a matrix from per-row lists of column indices, set to 1 for ``positive`` and -1 for ``negative``."""
        arrays = [column.combine_chunks() for column in (positive, *negative)]
        rows = np.concatenate(
            [
                np.repeat(np.arange(len(positive), dtype=np.int32), arr.value_lengths())
                for arr in arrays
            ]
        )
        columns = np.concatenate([arr.flatten().to_numpy() for arr in arrays])
        order = np.argsort(columns, kind="stable")
        return cls(
            rows[order],
            columns[order],
            np.where(order < len(arrays[0].flatten()), np.int8(1), np.int8(-1)),
        )

    def by_column(self, n_columns: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each column."""
        split_points = self.columns.searchsorted(np.arange(1, n_columns))
        return list(
            zip(np.split(self.rows, split_points), np.split(self.values, split_points))
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_paired_logistic(
    examples: SparseRows,
    labels: np.ndarray,
    differences: SparseRows,
    pair_weights: np.ndarray,
    n_features: int,
    l1_penalty: float,
) -> tuple[float, np.ndarray]:
    """Fit the bias and weights ``w >= 0`` by coordinate descent, minimising

    ``log loss(examples, labels) + l1_penalty * sum(w) + sum(pair_weights * (differences @ w) ** 2)``.

    ``examples`` must store only ones. A featureless pseudo-observation with label 0.25 keeps the bias finite.
    """
    example_cols = examples.by_column(n_features)
    pair_cols = differences.by_column(n_features)
    bias = float(np.log((labels.sum() + 0.25) / (len(labels) - labels.sum() + 0.75)))
    weights = np.zeros(n_features)
    logits = np.full(len(labels), bias)
    logit_diffs = np.zeros(len(pair_weights))

    for sweep in range(MAX_SWEEPS):
        prev_params = np.append(weights, bias)
        is_full_sweep = sweep % 10 == 0
        for feature in range(n_features) if is_full_sweep else np.flatnonzero(weights):
            (rows, _), (pairs, signs) = example_cols[feature], pair_cols[feature]
            probs = sigmoid(logits[rows])
            gradient = (
                (probs - labels[rows]).sum()
                + l1_penalty
                + 2 * (pair_weights[pairs] * logit_diffs[pairs]) @ signs
            )
            hessian = probs @ (1 - probs) + 2 * pair_weights[pairs].sum()
            step = max(_newton_step(gradient, hessian), -weights[feature])
            weights[feature] += step
            logits[rows] += step
            logit_diffs[pairs] += step * signs

        probs = sigmoid(np.append(logits, bias))
        step = _newton_step(probs.sum() - labels.sum() - 0.25, probs @ (1 - probs))
        bias += step
        logits += step
        if (
            is_full_sweep
            and np.abs(np.append(weights, bias) - prev_params).max() < TOLERANCE
        ):
            break
    return bias, weights


def _newton_step(gradient: float, hessian: float) -> float:
    return float(min(max(-gradient / (hessian + 1e-12), -_MAX_STEP), _MAX_STEP))
