"""A bag-of-passages classifier with gated attention (Ilse, Tomczak and Welling, "Attention-based deep
multiple instance learning"). Only bags are labelled; passage importance is learned during training.

Bags are represented by a ``features`` matrix, one row per passage, and bag ``offsets``. Bags must be non-empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lendtally.llm.arrays import gather_rows, offsets_to_row_indices

EMBEDDING_SIZE = 24
ATTENTION_SIZE = 12
TRAINING_STEPS = 600
BAGS_PER_STEP = 64
LEARNING_RATE = 0.02
WEIGHT_DECAY = 1e-4


class AttentionModel(NamedTuple):
    """Parameters of the encoder, the gated attention layer and the classifier."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    @classmethod
    def untrained(cls, feature_count: int, rng: np.random.Generator) -> AttentionModel:
        """Initialise a model that predicts a probability of 0.5 for every bag."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(scale=shape[0] ** -0.5, size=shape)

        return cls(
            encoder=init_weights(feature_count, EMBEDDING_SIZE),
            encoder_bias=np.zeros(EMBEDDING_SIZE),
            content=init_weights(EMBEDDING_SIZE, ATTENTION_SIZE),
            gate=init_weights(EMBEDDING_SIZE, ATTENTION_SIZE),
            attention=init_weights(ATTENTION_SIZE),
            classifier=np.zeros(EMBEDDING_SIZE),
            classifier_bias=np.zeros(1),
        )

    def embed(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.encoder + self.encoder_bias)

    def pool(self, embeddings: np.ndarray, offsets: np.ndarray) -> PoolingOutput:
        """Compute attention weights within each bag and classify the weighted mean of its passage embeddings."""
        bag_ids = offsets_to_row_indices(offsets)
        bag_starts = offsets[:-1]
        content = np.tanh(embeddings @ self.content)
        gate = _sigmoid(embeddings @ self.gate)
        scores = (content * gate) @ self.attention
        weights = np.exp(scores - np.maximum.reduceat(scores, bag_starts)[bag_ids])
        weights /= np.add.reduceat(weights, bag_starts)[bag_ids]
        means = np.add.reduceat(embeddings * weights[:, None], bag_starts)
        return PoolingOutput(
            content,
            gate,
            weights,
            means,
            _sigmoid(means @ self.classifier + self.classifier_bias),
        )

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> AttentionModel:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        bag_ids = offsets_to_row_indices(offsets)
        embeddings = self.embed(features)
        content, gate, weights, means, probabilities = self.pool(embeddings, offsets)
        errors = (probabilities - labels) / len(labels)
        weighted_errors = errors[bag_ids] * weights
        d_scores = weighted_errors * ((embeddings - means[bag_ids]) @ self.classifier)
        d_product = np.outer(d_scores, self.attention)
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_embeddings = (
            np.outer(weighted_errors, self.classifier)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_preactivation = d_embeddings * (1 - embeddings**2)
        return self._replace(
            encoder=features.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=embeddings.T @ d_content,
            gate=embeddings.T @ d_gate,
            attention=d_scores @ (content * gate),
            classifier=errors @ means,
            classifier_bias=errors.sum(keepdims=True),
        )


class PoolingOutput(NamedTuple):
    """``content``, ``gate`` and ``weights`` have a row per passage; ``means`` and ``probabilities`` one per bag."""

    content: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    means: np.ndarray
    probabilities: np.ndarray


def fit(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int = 0
) -> AttentionModel:
    """Train end to end with Adam and learning rate decay. Deterministic for the same seed, bags and bag order."""
    rng = np.random.default_rng(seed)
    model = AttentionModel.untrained(features.shape[1], rng)
    if not len(labels):
        return model
    feature_means = features.mean(axis=0, dtype=float)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BAGS_PER_STEP)
        batch_features, batch_offsets = gather_rows(features, offsets, batch_indices)
        grads = model.gradient(
            batch_features - feature_means, batch_offsets, labels[batch_indices]
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / (TRAINING_STEPS + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            grad += WEIGHT_DECAY * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model._replace(
        encoder_bias=model.encoder_bias - feature_means @ model.encoder
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
