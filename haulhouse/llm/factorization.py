"""A second-order factorization machine over sparse binary features (Rendle, 2010).

Every feature has a weight and a short vector of latent factors. An example's log-odds are the bias, plus its feature
weights, plus the dot product of the factors of every pair of its features. The pairwise sum takes linear time.
"""

from typing import NamedTuple

import numpy as np

from haulhouse.llm.ragged import lengths_to_offsets, segment_ids, concat_ranges

# Additive smoothing: the number of pseudo-examples at the base rate added to every feature.
_SMOOTHING = 30
_INIT_SCALE = 0.02


class SparseExamples(NamedTuple):
    """The concatenated feature indices of all examples, and the number of features per example."""

    features: np.ndarray
    sizes: np.ndarray


class TrainingConfig(NamedTuple):
    """Training hyperparameters. The regularization penalties are in units of one example's loss."""

    rank: int = 8
    steps: int = 300
    batch_size: int = 256
    weight_rate: float = 1.0
    factor_rate: float = 0.1
    weight_penalty: float = 1.0
    factor_penalty: float = 4.0
    seed: int = 0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


class FactorizationMachine(NamedTuple):
    """Model parameters: a bias, a weight per feature, and a factor matrix of shape (rank, number of features)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def evaluate(self, examples: SparseExamples) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's log-odds and the sum of its factor vectors."""
        # Half the squared factor sum counts every pair once but includes self-interactions, so subtract those here.
        adjusted_weights = self.weights - 0.5 * np.square(self.factors).sum(axis=0)
        is_active = ((self.weights != 0) | self.factors.any(axis=0))[examples.features]
        rows = segment_ids(examples.sizes)[is_active]
        features = examples.features[is_active]
        linear, *factor_sums = (
            np.bincount(rows, values[features], len(examples.sizes))
            for values in (adjusted_weights, *self.factors)
        )
        factor_sums = np.reshape(factor_sums, (len(self.factors), len(linear)))
        return (
            self.bias + linear + 0.5 * np.square(factor_sums).sum(axis=0),
            factor_sums,
        )


class _ProximalAdagrad:
    """Optimizer for a parameter matrix with one column per feature. Group soft-thresholding zeroes small columns."""

    def __init__(
        self, values: np.ndarray, learning_rate: float, penalty: float
    ) -> None:
        self.values = values
        self._rate = learning_rate
        self._penalty = penalty
        self._squares = np.ones(values.shape[1])

    def step(self, gradient: np.ndarray) -> None:
        self._squares += np.square(gradient).sum(axis=0)
        step_sizes = self._rate / np.sqrt(self._squares)
        updated = self.values - step_sizes * gradient
        norms = np.linalg.norm(updated, axis=0)
        self.values = updated * (
            np.maximum(norms - step_sizes * self._penalty, 0) / np.maximum(norms, 1e-12)
        )


def _feature_importance(
    examples: SparseExamples, labels: np.ndarray, feature_count: int, base_rate: float
) -> np.ndarray:
    """Return each feature's squared marginal shift in log-odds, smoothed toward zero for rare features."""
    positives = np.bincount(
        examples.features, np.repeat(labels, examples.sizes), feature_count
    )
    positive_rates = (positives + _SMOOTHING * base_rate) / (
        np.bincount(examples.features, None, feature_count) + _SMOOTHING
    )
    return np.square(_logit(positive_rates) - _logit(base_rate))


def fit_factorization_machine(
    examples: SparseExamples,
    labels: np.ndarray,
    feature_count: int,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Minimize the logistic loss in random batches: first with weights alone, then with factors for what those miss.

    A weight pays a penalty that is the lower the more its feature tells alone (adaptive lasso: Zou, 2006), and each
    feature's factors pay for their length. Most end at exactly zero, so a long text adds no noise to its score.
    """
    num_examples = len(labels)
    rng = np.random.default_rng(config.seed)
    batch_size = min(config.batch_size, num_examples)
    offsets = lengths_to_offsets(examples.sizes)
    base_rate = (labels.sum() + 0.5) / (num_examples + 1.5)
    batch_fraction = batch_size / max(num_examples, 1)
    scales = _feature_importance(examples, labels, feature_count, base_rate)
    bias = _ProximalAdagrad(np.full((1, 1), _logit(base_rate)), config.weight_rate, 0)
    weights = _ProximalAdagrad(
        np.zeros((1, feature_count)),
        config.weight_rate,
        config.weight_penalty * batch_fraction,
    )

    def build_model() -> FactorizationMachine:
        return FactorizationMachine(
            bias.values.item(), weights.values[0] * scales, factors.values
        )

    for rank in (0, config.rank):
        initial_factors = rng.normal(0, _INIT_SCALE, (rank, feature_count))
        factors = _ProximalAdagrad(
            initial_factors, config.factor_rate, config.factor_penalty * batch_fraction
        )
        for _ in range(config.steps):
            batch_indices = rng.choice(num_examples, batch_size, replace=False)
            sizes = examples.sizes[batch_indices]
            features = examples.features[concat_ranges(offsets[batch_indices], sizes)]
            log_odds, factor_sums = build_model().evaluate(
                SparseExamples(features, sizes)
            )
            errors = sigmoid(log_odds) - labels[batch_indices]

            example_grads = np.vstack([errors, errors * factor_sums])
            feature_grads = np.array(
                [
                    np.bincount(features, np.repeat(row, sizes), feature_count)
                    for row in example_grads
                ]
            )
            bias.step(errors.sum().reshape(1, 1))
            weights.step(feature_grads[:1] * scales)
            factors.step(feature_grads[1:] - feature_grads[0] * factors.values)
    return build_model()
