"""A two-layer NumPy neural network, calibrated with temperature scaling.

See Guo et al., "On calibration of modern neural networks" (2017).
"""

from dataclasses import dataclass, replace

import numpy as np

_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.2, 20, 401)
# Clip standardised inputs to this magnitude so that an outlier text cannot saturate the score.
_INPUT_LIMIT = 6.0


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return _forward(self.weights, self.standardise(inputs))[1]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(inputs) / self.temperature)

    def standardise(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip((inputs - self.mean) / self.spread, -_INPUT_LIMIT, _INPUT_LIMIT)


def fit_network(
    inputs: np.ndarray,
    labels: np.ndarray,
    hidden_units: int = 32,
    steps: int = 1500,
    weight_decay: float = 1e-3,
) -> MLPClassifier:
    """Train on 80% of each class and calibrate the temperature on the held-out 20%.

    If either class is missing, the model always predicts the smoothed positive rate.
    """
    num_features = inputs.shape[1]
    positives = labels.sum()
    if positives in (0, len(labels)):
        prior_logit = np.log([(positives + 1) / (len(labels) - positives + 1)])
        return MLPClassifier(
            np.zeros(num_features),
            np.ones(num_features),
            [np.zeros((num_features, 1)), 0, np.zeros(1), prior_logit],
        )

    rank_in_class = np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
    is_holdout = rank_in_class % _CALIBRATION_STRIDE == 0
    scaler = MLPClassifier(
        inputs.mean(axis=0, dtype=float), inputs.std(axis=0, dtype=float) + 1e-3, []
    )
    weights = _train_with_adam(
        scaler.standardise(inputs[~is_holdout]),
        labels[~is_holdout],
        hidden_units,
        steps,
        weight_decay,
    )
    network = replace(scaler, weights=weights)
    temperature = fit_temperature(
        network.logits(inputs[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss.

    Uses Platt's target smoothing, since separable data would otherwise drive the temperature to 0.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _train_with_adam(
    inputs: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    steps: int,
    weight_decay: float,
) -> list[np.ndarray]:
    """Minimise log loss with mini-batch Adam, decaying the learning rate linearly to zero."""
    rng = np.random.RandomState(0)
    num_features = inputs.shape[1]
    weights = [
        rng.normal(0, num_features**-0.5, (num_features, hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, hidden_units**-0.5, hidden_units),
        np.zeros(1),
    ]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.randint(len(inputs), size=256)
        hidden, logits = _forward(weights, inputs[batch])
        error = (_sigmoid(logits) - labels[batch]) / len(batch)
        hidden_error = np.outer(error, weights[2]) * (hidden > 0)
        gradients = (
            inputs[batch].T @ hidden_error + weight_decay * weights[0],
            hidden_error.sum(axis=0),
            hidden.T @ error + weight_decay * weights[2],
            error.sum(),
        )
        learning_rate = (
            0.01 * (1 - step / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for weight, m, v, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weight -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return weights
