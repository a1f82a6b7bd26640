"""A small feed-forward network that predicts a masked word from its left and right context."""

import math
from dataclasses import dataclass

import numpy as np

_EXAMPLES_PER_BATCH = 2048
# Latent factors are initialized identically, so only differing mixture weights break the symmetry.
_BLENDING_GAIN = 5


@dataclass(frozen=True)
class WindowNetwork:
    """Embeddings of ``reach`` context words per side, followed by one ReLU layer and a softmax.

    The softmax predicts the word class. A second softmax outputs a mixture over ``n_traits`` latent
    factors; a higher affinity to that mixture makes a word more likely within its class. A word is
    represented by one input ID, or by several along the last axis whose embeddings are summed.

    All weights are stored in one flat vector, which tasks train and Spark averages.
    """

    n_inputs: int
    n_classes: int
    reach: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    n_traits: int = 8

    def initial_weights(
        self, class_priors: np.ndarray, seed: int, zero_init_ids: slice = slice(0)
    ) -> np.ndarray:
        """Return random weights that approximately predict the class priors in any context.

        All words start with equal affinities, and the embeddings of ``zero_init_ids`` are zeroed.
        """
        size = sum(map(math.prod, self._shapes()))
        weights = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        embeddings, *_, b_out, w_mixture, factors = self._layers(weights)
        embeddings[zero_init_ids], b_out[:], factors[:] = 0, np.log(class_priors), 0
        w_mixture *= _BLENDING_GAIN
        return weights

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each class, given its row of input IDs in ``contexts``."""
        return self.predict(weights, contexts, classes)[0]

    def predict(
        self, weights: np.ndarray, contexts: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the class log-probabilities and each context's mixture weights, which sum to 1."""
        layers = self._layers(weights)
        log_probs = np.empty(len(classes))
        mixtures = np.empty((len(classes), self.n_traits), weights.dtype)
        for start in range(0, len(classes), _EXAMPLES_PER_BATCH):
            batch = slice(start, start + _EXAMPLES_PER_BATCH)
            *_, logits, mixtures[batch] = _forward(layers, contexts[batch])
            target_logits = logits[classes[batch], np.arange(logits.shape[1])]
            log_probs[batch] = target_logits - np.log(np.exp(logits, out=logits).sum(0))
        return log_probs, mixtures

    def affinities(self, weights: np.ndarray, input_ids: np.ndarray) -> np.ndarray:
        """Return each word's positive affinity to each latent factor, given its input IDs."""
        return np.exp(_embedding_lookup(self._layers(weights)[-1], input_ids))

    def gradient(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        classes: np.ndarray,
        candidates: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood.

        ``candidates`` holds the input IDs of each masked word and a negative sample from its class.
        If given, the loss includes a contrastive term for picking the masked word out of the two.
        """
        layers = embeddings, w_hidden, _, w_out, _, w_mixture, factors = self._layers(
            weights
        )
        inputs, hidden, logits, mixtures = _forward(layers, contexts)
        d_logits = np.exp(logits, out=logits)
        d_logits /= d_logits.sum(0) * len(classes)
        d_logits[classes, np.arange(len(classes))] -= 1 / len(classes)

        d_mixture_logits = np.zeros_like(mixtures)
        d_factors = np.zeros_like(factors)
        if candidates is not None:
            scores = np.exp(_embedding_lookup(factors, candidates)) * mixtures[:, None]
            d_log_scores = scores / (scores.sum((1, 2), keepdims=True) * len(classes))
            d_log_scores[:, 0] -= scores[:, 0] / (
                scores[:, 0].sum(1, keepdims=True) * len(classes)
            )
            d_mixture_logits = d_log_scores.sum(1)
            d_factors = _embedding_gradient(factors, candidates, d_log_scores)

        d_hidden = (d_logits.T @ w_out + d_mixture_logits @ w_mixture) * (hidden > 0)
        layer_grads = (
            _embedding_gradient(
                embeddings, np.atleast_3d(contexts), d_hidden @ w_hidden.T
            ),
            inputs.T @ d_hidden,
            d_hidden.sum(0),
            d_logits @ hidden,
            d_logits.sum(1),
            d_mixture_logits.T @ hidden,
            d_factors,
        )
        return np.concatenate(
            [grad.ravel() for grad in layer_grads], dtype=weights.dtype
        )

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.n_inputs, self.embedding_size),
            (2 * self.reach * self.embedding_size, self.hidden_size),
            (self.hidden_size,),
            (self.n_classes, self.hidden_size),
            (self.n_classes,),
            (self.n_traits, self.hidden_size),
            (self.n_inputs, self.n_traits),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        parts = np.split(weights, np.cumsum([*map(math.prod, self._shapes())]))
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes())]


def _embedding_lookup(table: np.ndarray, input_ids: np.ndarray) -> np.ndarray:
    """Look up and sum the embeddings for the IDs along the last axis of ``input_ids``."""
    total = table.take(input_ids[..., 0], axis=0)
    for i in range(1, input_ids.shape[-1]):
        total += table.take(input_ids[..., i], axis=0)
    return total


def _embedding_gradient(
    table: np.ndarray, input_ids: np.ndarray, d_output: np.ndarray
) -> np.ndarray:
    """Backpropagate the gradient of the ``_embedding_lookup`` output to the embedding table."""
    columns = d_output.reshape(-1, table.shape[1]).T.astype(np.float64, order="C")
    flat_ids = input_ids.reshape(-1, input_ids.shape[-1]).T.ravel().astype(np.intp)
    tiled = np.tile(columns, input_ids.shape[-1])
    return np.array(
        [np.bincount(flat_ids, row, len(table)) for row in tiled], table.dtype
    ).T


def _forward(layers: list[np.ndarray], contexts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Run the forward pass, returning inputs, hidden activations, logits and mixture weights.

    Logits have shape ``(n_classes, n_examples)`` and are shifted so each example's maximum is 0.
    """
    embeddings, w_hidden, b_hidden, w_out, b_out, w_mixture, _ = layers
    inputs = _embedding_lookup(embeddings, np.atleast_3d(contexts)).reshape(
        len(contexts), -1
    )
    hidden = np.maximum(inputs @ w_hidden + b_hidden, 0)
    logits = w_out @ hidden.T
    logits += b_out[:, None]
    logits -= logits.max(0)
    mixtures = w_mixture @ hidden.T
    mixtures = np.exp(mixtures - mixtures.max(0))
    return inputs, hidden, logits, (mixtures / mixtures.sum(0)).T
