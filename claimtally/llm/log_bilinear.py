"""A log-bilinear model of symbol sequences, trained by noise-contrastive estimation (Mnih and Teh, 2012)."""

from dataclasses import dataclass, replace

import numpy as np

# Scores are normalised in batches of rows that fit in the CPU cache.
_SCORING_BATCH_SIZE = 256

# The minibatch size is this fraction of the symbols seen so far: fast updates early, stable ones later.
_STEP_SHARE = 1 / 256
_SMALLEST_STEP = 128
_LARGEST_STEP = 4096


@dataclass(frozen=True)
class LogBilinear:
    """Predicts an embedding from the context embeddings and scores each symbol by dot product with it.

    `parameters` is one flat array so that replicas trained in parallel can be averaged. `noise` is the
    frequency of each symbol. It also acts as a bias, so an untrained model starts as the unigram model.
    """

    noise: np.ndarray
    context: int
    width: int
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, noise: np.ndarray, context: int, width: int, seed: int
    ) -> "LogBilinear":
        embeddings = np.random.default_rng(seed).normal(0, 0.05, 2 * len(noise) * width)
        parameters = np.concatenate(
            [embeddings, np.ones(context * width), np.zeros(len(noise))]
        )
        return cls(noise, context, width, parameters.astype(np.float32))

    def with_parameters(self, parameters: np.ndarray) -> "LogBilinear":
        return replace(self, parameters=np.array(parameters, np.float32))

    def log10_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's log10 probability given its column of `contexts`, using a full softmax."""
        input_emb, output_emb, weights, bias = self._parts(self.parameters)
        # Treat the bias as the weight of a constant last feature, so one matmul gives all base-2 logits.
        output_emb = np.vstack([output_emb.T, bias + np.log(self.noise)])
        output_emb = (output_emb / np.log(2)).astype(np.float32, order="C")
        predicted = np.ones((len(targets), self.width + 1), np.float32)
        ones = np.ones(len(bias), np.float32)
        target_logits, log_norms = np.empty((2, len(targets)))
        with np.errstate(over="ignore", divide="ignore"):
            for start in range(0, len(targets), _SCORING_BATCH_SIZE):
                batch = slice(start, start + _SCORING_BATCH_SIZE)
                context_emb = input_emb.take(contexts[:, batch], axis=0)
                predicted[batch, :-1] = np.einsum("cnw,cw->nw", context_emb, weights)
                logits = predicted[batch] @ output_emb
                target_logits[batch] = logits[np.arange(len(logits)), targets[batch]]
                log_norms[batch] = np.log2(np.exp2(logits, out=logits) @ ones)
        # Training keeps each normaliser near one. Fall back to log-sum-exp on overflow or underflow.
        is_unstable = ~(np.abs(log_norms) < 100)
        log_norms[is_unstable] = np.logaddexp2.reduce(
            predicted[is_unstable] @ output_emb, axis=1
        )
        return (target_logits - log_norms) * np.log10(2)

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, negatives: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the NCE log-likelihood for `targets` against `negatives` drawn from `noise`."""
        input_emb, output_emb, weights, bias = self._parts(self.parameters)
        context_emb = input_emb.take(contexts, axis=0)
        target_emb = output_emb.take(targets, axis=0)
        negative_emb = output_emb[negatives]
        predicted = np.einsum("cnw,cw->nw", context_emb, weights)
        log_k = np.float32(np.log(len(negatives)))
        pos_error = _sigmoid(
            log_k - np.einsum("nw,nw->n", predicted, target_emb) - bias[targets]
        )
        neg_error = _sigmoid(predicted @ negative_emb.T + (bias[negatives] - log_k))
        grad_predicted = pos_error[:, None] * target_emb - neg_error @ negative_emb

        gradient = np.zeros_like(self.parameters)
        grad_input, grad_output, grad_weights, grad_bias = self._parts(gradient)
        for context_symbols, weight in zip(contexts, weights):
            grad_input += self._summed(context_symbols, grad_predicted) * weight
        grad_output += self._summed(targets, pos_error[:, None] * predicted)
        grad_output -= self._summed(negatives, neg_error.T @ predicted)
        grad_weights += np.einsum("cnw,nw->cw", context_emb, grad_predicted)
        grad_bias += np.bincount(targets, pos_error, len(bias)) - np.bincount(
            negatives, neg_error.sum(axis=0), len(bias)
        )
        return gradient

    def _parts(self, flat: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of the input and output embeddings, diagonal weights per context position, and biases."""
        n_symbols = len(self.noise)
        return (
            *np.split(
                flat[:-n_symbols].reshape(-1, self.width), [n_symbols, 2 * n_symbols]
            ),
            flat[-n_symbols:],
        )

    def _summed(self, symbols: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Sum the vectors by symbol (scatter-add)."""
        flat_indices = np.arange(len(self.noise) * self.width).reshape(-1, self.width)
        sums = np.zeros(flat_indices.shape, np.float32)
        np.add.at(
            sums.ravel(), flat_indices.take(symbols, axis=0).ravel(), vectors.ravel()
        )
        return sums


class Trainer:
    """Trains a copy of a model with AdaGrad. Negative samples are shared within each minibatch."""

    def __init__(
        self,
        model: LogBilinear,
        n_negatives: int,
        learning_rate: float,
        seed: list[int],
    ) -> None:
        self.model = model.with_parameters(model.parameters)
        self.seen = 0
        self._decoys = n_negatives
        self._learning_rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._squares = np.ones_like(model.parameters)

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        parameters = self.model.parameters
        order = self._random.permutation(len(targets))
        while len(order):
            batch_size = min(
                max(int(self.seen * _STEP_SHARE), _SMALLEST_STEP), _LARGEST_STEP
            )
            batch = order[:batch_size]
            order = order[batch_size:]
            # Stratified sampling covers the frequent symbols in every minibatch, reducing gradient variance.
            quantiles = (
                np.arange(self._decoys) + self._random.random(self._decoys)
            ) / self._decoys
            negatives = np.searchsorted(np.cumsum(self.model.noise)[:-1], quantiles)
            gradient = self.model.gradient(
                contexts.take(batch, axis=1), targets[batch], negatives
            )
            self._squares += gradient**2
            parameters += self._learning_rate * gradient / np.sqrt(self._squares)
            self.seen += len(batch)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function in place."""
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values
