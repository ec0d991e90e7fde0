"""Linear classifier using non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Unlabelled examples are a mixture of both classes, with the positive fraction given by the class
prior. The negative-class risk is therefore the unlabelled risk minus the positives' contribution.
Its true value is non-negative, so an estimate below zero means the model is overfitting the
positives. In that case, the step performs gradient ascent on that term instead.
"""

import math
from dataclasses import dataclass

import numpy as np

TRAINING_STEPS = 400
LEARNING_RATE = 0.1

# Divided by the number of positives, so regularization weakens with more labelled data.
L2_PENALTY = 0.02


@dataclass(frozen=True)
class SparseDataset:
    """A sparse feature matrix in COO format (`rows`, `columns`, `values`), with labels."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    is_positive: np.ndarray
    n_features: int


def fit_nnpu(
    dataset: SparseDataset, prior: float, max_base_rate: float = 1
) -> tuple[np.ndarray, float]:
    """Minimize the non-negative logistic risk with Adam and return the weights and bias.

    Features are evidence for the positive class only, so weights are constrained to be
    non-negative. The bias is capped so that an example with no features has a predicted
    probability of at most `min(prior, max_base_rate)`.
    """
    base_rate = min(prior, max_base_rate)
    max_bias = math.log(base_rate / (1 - base_rate))
    parameters = np.append(np.zeros(dataset.n_features), max_bias)
    weights = parameters[:-1]
    l2_strength = L2_PENALTY / dataset.is_positive.sum()
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, TRAINING_STEPS + 1):
        products = dataset.values * weights[dataset.columns]
        margins = (
            np.bincount(dataset.rows, products, len(dataset.is_positive))
            + parameters[-1]
        )
        margin_grads = compute_risk_gradients(margins, dataset.is_positive, prior)
        weight_grads = np.bincount(
            dataset.columns, dataset.values * margin_grads[dataset.rows], len(weights)
        )
        gradient = np.append(weight_grads + l2_strength * weights, margin_grads.sum())

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        parameters -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
        np.maximum(weights, 0, out=weights)
        parameters[-1] = min(parameters[-1], max_bias)
    return weights, float(parameters[-1])


def compute_risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the next step's nnPU objective with respect to each margin."""
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    probabilities = sigmoid(margins)
    if negative_weights @ np.logaddexp(0, margins) < 0:
        return -negative_weights * probabilities
    return positive_weights * (probabilities - 1) + negative_weights * probabilities


def sigmoid(margins):
    """Convert a margin or an array of margins to positive-class probabilities."""
    return np.exp(-np.logaddexp(0, -margins))
