"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

Sequences are processed in batches: ``offsets`` marks the sequence boundaries in the rows of ``features``.
"""

from dataclasses import dataclass

import numpy as np

from paysieve.llm.fitting import minimise_with_adam


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary linear-chain CRF.

    ``features @ weights`` is the emission score for label 1 at each position, and ``transitions[a, b]`` is the
    transition score from label a to label b.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def _messages(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the emission scores, forward messages and backward messages, all as log odds of label 1."""
        emissions = features @ self.weights
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
        )

        def propagate(
            starts: np.ndarray, step: int, transitions: np.ndarray
        ) -> np.ndarray:
            messages = np.zeros(len(emissions))
            positions = starts[longest_first]
            for num_active in active_counts:
                positions = positions[:num_active]
                log_scores = np.logaddexp(
                    transitions[0],
                    (messages[positions] + emissions[positions])[:, None]
                    + transitions[1],
                )
                positions = positions + step
                messages[positions] = log_scores[:, 1] - log_scores[:, 0]
            return messages

        return (
            emissions,
            propagate(offsets[:-1], 1, self.transitions),
            propagate(offsets[1:] - 1, -1, self.transitions.T),
        )

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position."""
        return _sigmoid(sum(self._messages(features, offsets)))

    def loss_gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the negative log-likelihood gradients: expected minus observed feature and transition counts."""
        emissions, forward, backward = self._messages(features, offsets)
        next_positions = np.delete(np.arange(len(emissions) + 1), offsets)
        left = (emissions + forward)[next_positions - 1]
        right = (emissions + backward)[next_positions]
        joint = np.stack(
            [np.zeros(len(next_positions)), right, left, left + right]
        ) + self.transitions.reshape(4, 1)
        joint = np.exp(joint - joint.max(axis=0))
        expected = (joint / joint.sum(axis=0)).sum(axis=1)
        observed = np.bincount(
            2 * labels[next_positions - 1] + labels[next_positions], minlength=4
        )
        return [
            (_sigmoid(emissions + forward + backward) - labels) @ features,
            (expected - observed).reshape(2, 2),
        ]


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    steps: int,
) -> LinearChainCRF:
    """Fit a CRF to 0/1 ``labels`` by maximum likelihood with L2 regularisation.

    The regularisation term is ``penalty`` times half the sum of the squared parameters.
    """
    model = LinearChainCRF(np.zeros(features.shape[1]), np.zeros((2, 2)))
    parameters = [model.weights, model.transitions]

    def compute_gradients() -> list[np.ndarray]:
        grads_and_params = zip(
            model.loss_gradients(features, offsets, labels), parameters, strict=True
        )
        return [
            gradient + penalty * parameter for gradient, parameter in grads_and_params
        ]

    minimise_with_adam(parameters, compute_gradients, steps, rate=0.2)
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
