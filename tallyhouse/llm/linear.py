"""Logistic regression fitted on a bounded sample, for models that Spark then applies to the full dataset."""

import numpy as np

BATCH_ROWS = 256
MOMENTUM = 0.9
SQUARE_MOMENTUM = 0.95
ADAM_RATE = 0.3


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float, steps: int = 800
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a feature-by-class weight matrix and a per-class bias. ``targets`` holds each row's class probabilities.

    Minimises the cross-entropy plus an L2 ``penalty`` using stochastic gradient descent with a fixed seed.
    """
    rng = np.random.default_rng(0)
    parameters = np.zeros((features.shape[1] + 1, targets.shape[1]), np.float32)
    weights = parameters[:-1]
    bias = parameters[-1]
    velocity = np.zeros_like(parameters)
    learning_rate = 4 / (
        1 + float(np.einsum("ij,ij->", features, features)) / len(features)
    )
    for step in range(steps):
        batch_indices = rng.integers(
            len(features), size=min(BATCH_ROWS, 4 * len(features))
        )
        batch = features[batch_indices]
        errors = (
            (softmax(batch @ weights + bias) - targets[batch_indices])
            / len(batch_indices)
        ).astype(np.float32)
        velocity = MOMENTUM * velocity + np.vstack(
            [batch.T @ errors + penalty * weights, errors.sum(axis=0)]
        )
        parameters -= learning_rate * (1 - step / steps) * velocity
    return weights, bias


def fit_logistic_adam(
    features: np.ndarray, targets: np.ndarray, penalty: float, steps: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the same model as ``fit_logistic`` with full-batch Adam, so rare features train as fast as common ones."""
    parameters = np.zeros((features.shape[1] + 1, targets.shape[1]), np.float32)
    weights = parameters[:-1]
    bias = parameters[-1]
    first_moment = 0.0
    second_moment = 0.0
    bias += np.log(targets.mean(axis=0) + 1e-6)
    for step in range(1, steps + 1):
        errors = (
            (softmax(features @ weights + bias) - targets) / len(features)
        ).astype(np.float32)
        gradient = np.vstack(
            [features.T @ errors + penalty * weights, errors.sum(axis=0)]
        )
        first_moment += (gradient - first_moment) * max(1 - MOMENTUM, 1 / step)
        second_moment += (gradient**2 - second_moment) * max(
            1 - SQUARE_MOMENTUM, 1 / step
        )
        parameters -= (
            ADAM_RATE
            * (1 - step / steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-12)
        )
    return weights, bias
