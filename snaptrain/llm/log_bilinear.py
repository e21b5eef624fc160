"""A log-bilinear language model over symbol ids, trained by noise-contrastive estimation (NCE).

The embeddings of the preceding symbols are multiplied by position-specific matrices and summed into
a predicted vector. A symbol's unnormalised probability is its prior times the exponential of the
dot product of its embedding with that vector (Mnih and Teh, 2012). The softmax is class-factored:
symbols are grouped by frequency, and the model predicts a class and then a symbol within it. Both
steps are normalised exactly, at a fraction of the cost of a softmax over all symbols (Baltescu and
Blunsom, 2015).
"""

from math import isqrt, log

import numpy as np

# Marks the end of a text, and pads the context before its start.
END_SYMBOL = 0

_NOISE_SAMPLES = 8
_GROUP_TOKENS = 32
_GROUPS_PER_STEP = 128
_LEARNING_RATE = 0.1
_TOKENS_PER_MATMUL = 1024
_MAX_LOGIT = 30


class LogBilinear:
    """A log-bilinear model initialised to the symbol probabilities `prior`, which must be positive.

    Everything that training updates is stored in `state`, so copies of a model can be averaged.
    """

    def __init__(self, prior: np.ndarray, context: int, dimensions: int, seed: int):
        self.prior = prior
        self.context = context
        self.dimensions = dimensions
        sqrt_prior = np.sqrt(prior)
        bins = (
            (np.cumsum(sqrt_prior) - sqrt_prior) / sqrt_prior.sum() * isqrt(len(prior))
        ).astype(int)
        _, starts, classes = np.unique(bins, return_index=True, return_inverse=True)
        self._class_of = classes.astype(np.int16)
        self._class_starts = np.append(starts, len(prior))
        self._class_prior = np.add.reduceat(prior, starts)
        self._prior_before = np.cumsum(prior) - prior

        # Weight row layout: target, class and context embeddings, then position matrices.
        self._first_class = len(prior)
        self._first_context = self._first_class + len(starts)
        self._first_position = self._first_context + len(prior)
        self._n_rows = self._first_position + context * dimensions
        self.state = np.zeros(self._n_rows * (dimensions + 1), np.float32)
        context_embeddings = np.random.default_rng(seed).normal(
            0, 0.1, (len(prior), dimensions)
        )
        position_matrices = [np.eye(dimensions) / lag for lag in range(1, context + 1)]
        self._weights[self._first_context :] = np.vstack(
            [context_embeddings, *position_matrices]
        )

    @property
    def _weights(self) -> np.ndarray:
        return self.state[self._n_rows :].reshape(self._n_rows, self.dimensions)

    @property
    def _squared_gradients(self) -> np.ndarray:
        return self.state[: self._n_rows]

    def histories(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's context window within its own text, most recent symbol first.

        `symbols` must be a concatenation of complete texts.
        """
        histories = np.full((len(symbols), self.context), END_SYMBOL, np.int32)
        histories[1:, 0] = symbols[:-1]
        for lag in range(1, self.context):
            histories[1:, lag] = np.where(
                symbols[:-1] == END_SYMBOL, END_SYMBOL, histories[:-1, lag - 1]
            )
        return histories

    def log10_probabilities(
        self, symbols: np.ndarray, histories: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's log10 probability given its history, normalised over all symbols."""
        classes = self._class_of[symbols]
        order = np.argsort(classes, kind="stable")
        _, predicted = self._predict(histories[order])
        symbols, classes = symbols[order], classes[order]
        probs = self._choose(predicted, self._first_class, self._class_prior, classes)
        bounds = np.searchsorted(classes, np.arange(len(self._class_starts)))
        for class_id, (start, end) in enumerate(
            zip(self._class_starts, self._class_starts[1:])
        ):
            rows = slice(bounds[class_id], bounds[class_id + 1])
            prior = self.prior[start:end]
            if len(prior) > 1:
                probs[rows] *= self._choose(
                    predicted[rows], start, prior, symbols[rows] - start
                )
        log_probs = np.empty(len(symbols))
        log_probs[order] = np.log10(probs)
        return log_probs

    def _predict(self, histories: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        context = self._weights.take(self._first_context + histories.ravel(), axis=0)
        context = context.reshape(len(histories), -1)
        predicted = context @ self._weights[self._first_position :]
        # Adding this constant makes the first component of a target's embedding act as its bias.
        predicted[:, 0] += 1
        return context, predicted

    def _choose(
        self,
        predicted: np.ndarray,
        first_row: int,
        prior: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Return each label's softmax probability over the targets starting at `first_row`."""
        target_embeddings = np.ascontiguousarray(
            self._weights[first_row : first_row + len(prior)].T
        )
        probs = prior[labels]
        prior = prior.astype(np.float32)
        for start in range(0, len(labels), _TOKENS_PER_MATMUL):
            batch = slice(start, start + _TOKENS_PER_MATMUL)
            scores = predicted[batch] @ target_embeddings
            np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
            probs[batch] *= scores[np.arange(len(scores)), labels[batch]] / (
                scores @ prior
            )
        return probs

    def train(
        self, symbols: np.ndarray, histories: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one epoch on the given tokens.

        Tokens of the same class form groups that share noise samples, so NCE reduces to matrix
        products. Groups are assigned to steps round-robin, so each minibatch sees all classes.
        """
        shuffled = rng.permutation(len(symbols))
        classes = self._class_of[symbols[shuffled]]
        class_sizes = np.bincount(classes)
        padding = -class_sizes % _GROUP_TOKENS
        padded_indices = np.full(len(symbols) + padding.sum(), -1)
        positions = np.arange(len(symbols)) + np.repeat(
            np.cumsum(padding) - padding, class_sizes
        )
        padded_indices[positions] = shuffled[np.argsort(classes, kind="stable")]
        groups = padded_indices.reshape(-1, _GROUP_TOKENS)
        n_steps = -(-len(groups) // _GROUPS_PER_STEP)
        for step in rng.permutation(n_steps):
            indices = groups[step::n_steps]
            self._step(symbols[indices], histories[indices.ravel()], indices >= 0, rng)

    def _contrasts(self, classes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return each group's weight rows: true class, noise classes and in-class noise symbols."""
        class_draws, symbol_draws = rng.random((2, len(classes), _NOISE_SAMPLES))
        symbol_draws *= self._class_prior[classes]
        symbol_draws += self._prior_before[self._class_starts[classes]]
        global_noise, in_class_noise = (
            np.searchsorted(self._prior_before, [class_draws, symbol_draws], "right")
            - 1
        )
        class_rows = (
            np.hstack([classes, self._class_of[global_noise]]).astype(int)
            + self._first_class
        )
        return np.hstack([class_rows, in_class_noise])

    def _step(
        self,
        targets: np.ndarray,
        histories: np.ndarray,
        token_mask: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Take one gradient ascent step on the NCE log-likelihood of the true class and symbol."""
        context, predicted = self._predict(histories)
        predicted = predicted.reshape(*targets.shape, -1)
        shared_rows = self._contrasts(self._class_of[targets[:, :1]], rng)
        shared_embeddings = self._weights.take(shared_rows, axis=0)
        target_embeddings = self._weights.take(targets, axis=0)

        shared_error = -_nce_data_probability(predicted @ shared_embeddings.mT)
        shared_error[..., 0] += 1
        shared_error[~token_mask] = 0
        target_error = token_mask * (
            1
            - _nce_data_probability(
                np.einsum("gtd,gtd->gt", predicted, target_embeddings)
            )
        )
        target_error = target_error[..., None]
        predicted_grad = (
            shared_error @ shared_embeddings + target_error * target_embeddings
        ).reshape(-1, self.dimensions)
        self._climb(
            (shared_rows, shared_error.mT @ predicted),
            (targets, target_error * predicted),
            (
                self._first_context + histories,
                predicted_grad @ self._weights[self._first_position :].T,
            ),
            (np.arange(self._first_position, self._n_rows), context.T @ predicted_grad),
        )

    def _climb(self, *gradients: tuple[np.ndarray, np.ndarray]) -> None:
        """Apply a row-wise AdaGrad update from (row indices, gradients) pairs."""
        is_active = np.zeros(self._n_rows, bool)
        for rows, _ in gradients:
            is_active[rows] = True
        active_rows = np.flatnonzero(is_active)
        row_offsets = np.empty(self._n_rows, np.intp)
        row_offsets[active_rows] = np.arange(len(active_rows)) * self.dimensions
        grad_sums = np.zeros((len(active_rows), self.dimensions), np.float32)
        for rows, values in gradients:
            flat_indices = row_offsets[rows.reshape(-1, 1)] + np.arange(self.dimensions)
            np.add.at(grad_sums.ravel(), flat_indices.ravel(), values.ravel())
        self._squared_gradients[active_rows] += (
            np.einsum("rd,rd->r", grad_sums, grad_sums) / self.dimensions
        )
        grad_sums *= (
            _LEARNING_RATE / np.sqrt(self._squared_gradients[active_rows] + 0.1)
        )[:, None]
        self._weights[active_rows] = self._weights.take(active_rows, axis=0) + grad_sums


def _nce_data_probability(logits: np.ndarray) -> np.ndarray:
    """Return the probability that a target comes from the data rather than the noise distribution.

    Noise is sampled from the prior, so the prior term cancels out.
    """
    return 0.5 + 0.5 * np.tanh(0.5 * (logits - log(_NOISE_SAMPLES)))
