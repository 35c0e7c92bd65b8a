"""L2-regularised logistic regression and probability calibration for a bounded sample."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NUM_FOLDS = 3
_RIDGE, _BIAS_RIDGE = 0.02, 1e-3
_MOST_STEPS, _SMALLEST_STEP = 50, 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds. Each row is summed independently, so its result does not depend on the batch."""
        return (features * self.weights).sum(axis=1) + self.bias


def fit(
    features: np.ndarray, targets: np.ndarray, initial_model: LinearModel | None = None
) -> LinearModel:
    """Fit a logistic regression using Newton's method with step halving.

    Targets may be soft labels between 0 and 1. Empty input gives a model that predicts a probability of 0.5.
    """
    design = np.column_stack([features, np.ones(len(features))])
    l2_penalty = np.append(np.full(features.shape[1], _RIDGE), _BIAS_RIDGE)
    weights = (
        np.zeros(design.shape[1])
        if initial_model is None
        else np.append(*initial_model)
    )

    def compute_loss(candidate_weights: np.ndarray) -> float:
        margins = design @ candidate_weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + l2_penalty @ candidate_weights**2 / 2

    for _ in range(_MOST_STEPS):
        probabilities = sigmoid(design @ weights)
        current_loss = compute_loss(weights)
        weighted_design = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(l2_penalty),
            design.T @ (probabilities - targets) + l2_penalty * weights,
        )
        while (
            np.abs(step).max() > _SMALLEST_STEP
            and compute_loss(weights - step) > current_loss
        ):
            step /= 2
        weights = weights - step
        if np.abs(step).max() <= _SMALLEST_STEP:
            break
    return LinearModel(weights[:-1], float(weights[-1]))


def calibrate(margins: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit Platt scaling on one or more columns of held-out margins.

    Label smoothing prevents overconfidence on small samples.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    return fit(
        margins,
        np.where(
            labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        ),
    )


def fit_calibrated(
    features: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> tuple[LinearModel, np.ndarray]:
    """Return a calibrated model and the out-of-fold log odds for rows with a non-negative fold.

    Rows with a negative fold hold pseudo-labels: they are always used for training but never for calibration.
    """
    model = fit(features, labels)
    out_of_fold_margins = np.zeros(len(labels))
    has_true_label = folds >= 0
    for fold in range(NUM_FOLDS):
        is_held_out = folds == fold
        out_of_fold_margins[is_held_out] = fit(
            features[~is_held_out], labels[~is_held_out], model
        ).margins(features[is_held_out])
    (slope,), intercept = calibrate(
        out_of_fold_margins[has_true_label, None], labels[has_true_label]
    )
    return (
        LinearModel(model.weights * slope, model.bias * slope + intercept),
        out_of_fold_margins[has_true_label] * slope + intercept,
    )
