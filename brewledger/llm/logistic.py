"""Logistic regression on a bounded, sparse sample with an arbitrary quadratic penalty, which Spark ML lacks."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa

from brewledger.llm.arrays import element_row_indices

LinearMap = Callable[[np.ndarray], np.ndarray]

NEWTON_STEPS = 200
TOLERANCE = 1e-3
MIN_CURVATURE = 0.01


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    design_matrix: pa.Table, num_features: int, penalty_gradient: LinearMap
) -> np.ndarray:
    """Return the weights (bias last) that minimise logistic loss plus a quadratic penalty, using damped Newton steps.

    Each row of `design_matrix` has a 0/1 `label` and a sparse vector of length `num_features`, stored as the indices
    (`columns`) and `values` of its non-zero entries.
    """
    labels = design_matrix["label"].to_numpy()
    column_lists = design_matrix["columns"].combine_chunks()
    row_indices = element_row_indices(column_lists.value_lengths().to_numpy())
    col_indices = column_lists.flatten().to_numpy()
    values = design_matrix["values"].combine_chunks().flatten().to_numpy()

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(row_indices, values * weights[col_indices], len(labels))
            + weights[-1]
        )

    def transpose_dot(vector: np.ndarray, power: int = 1) -> np.ndarray:
        return np.append(
            np.bincount(col_indices, values**power * vector[row_indices], num_features),
            vector.sum(),
        )

    def objective(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * compute_logits(weights)).sum()
            + weights @ penalty_gradient(weights) / 2
        )

    def hessian_vector_product(
        variances: np.ndarray, direction: np.ndarray
    ) -> np.ndarray:
        return transpose_dot(variances * compute_logits(direction)) + penalty_gradient(
            direction
        )

    weights = np.zeros(num_features + 1)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(compute_logits(weights))
        gradient = transpose_dot(probs - labels) + penalty_gradient(weights)
        variances = probs * (1 - probs)
        preconditioner = transpose_dot(variances, power=2) + MIN_CURVATURE
        step = _conjugate_gradients(
            partial(hessian_vector_product, variances), gradient, preconditioner
        )
        if gradient @ step <= TOLERANCE:
            return weights
        while objective(weights - step) > objective(weights):
            step /= 2
        weights = weights - step
    raise ArithmeticError(
        f"The toxicity model did not converge in {NEWTON_STEPS} steps"
    )


def _conjugate_gradients(
    matvec: LinearMap, rhs: np.ndarray, preconditioner: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system with a diagonal `preconditioner`, until the residual norm drops tenfold."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / preconditioner
    sq_norm = initial_sq_norm = residual @ direction
    while sq_norm > initial_sq_norm / 100:
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (residual / preconditioner), sq_norm
        direction = residual / preconditioner + sq_norm / prev_sq_norm * direction
    return solution
