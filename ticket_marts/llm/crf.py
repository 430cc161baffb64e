"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Labels are -1 and +1. A label sequence scores half of `label * (features @ weights)` per position,
plus `coupling * label * next label` per adjacent pair. With two labels, each forward-backward
message is a single log-odds value, so each step is vectorized across chains.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ticket_marts.llm.blocks import lengths_to_offsets


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF. Chains are passed as one stacked feature matrix plus their lengths."""

    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        is_positive: np.ndarray,
        l2_penalty: float = 0.03,
        coupling_penalty: float = 0.005,
        num_iterations: int = 150,
    ) -> ChainCrf:
        """Maximize the L2-regularized conditional likelihood with resilient propagation (Rprop).

        `coupling_penalty` applies per position. Labels assigned at chain level are constant along
        the chain, so the model would otherwise learn that a chain cannot have mixed labels.
        """
        labels = np.where(is_positive, 1.0, -1.0)
        has_next = np.ones(len(labels), bool)
        has_next[lengths_to_offsets(lengths)[1:][lengths > 0] - 1] = False
        left = np.flatnonzero(has_next)
        observed = (labels[left] * labels[left + 1]).sum()

        def compute_gradient(model: ChainCrf) -> np.ndarray:
            unary, forward, backward = model._messages(features, lengths)
            residuals = (labels - np.tanh((unary + forward + backward) / 2)) / 2
            agreement = np.tanh((unary + forward)[left] / 2) * np.tanh(
                (unary + backward)[left + 1] / 2
            )
            tanh_coupling = np.tanh(model.coupling)
            expected = (
                (tanh_coupling + agreement) / (1 + tanh_coupling * agreement)
            ).sum()
            coupling_grad = (
                observed - expected - coupling_penalty * len(labels) * model.coupling
            )
            return np.append(
                residuals @ features - l2_penalty * model.weights, coupling_grad
            )

        params = np.zeros(features.shape[1] + 1)
        step_sizes = np.full(len(params), 0.1)
        prev_signs = np.zeros(len(params))
        for _ in range(num_iterations):
            signs = np.sign(compute_gradient(cls(params[:-1], params[-1])))
            sign_changed = signs * prev_signs < 0
            step_sizes = np.minimum(
                step_sizes
                * np.select([sign_changed, signs * prev_signs > 0], [0.5, 1.2], 1),
                1.0,
            )
            prev_signs = np.where(sign_changed, 0, signs)
            params = params + prev_signs * step_sizes
        return cls(params[:-1], float(params[-1]))

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label +1 at each position, given its whole chain."""
        return (1 + np.tanh(sum(self._messages(features, lengths)) / 2)) / 2

    def _messages(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each position's unary score and forward and backward messages, as log-odds."""
        unary = features @ self.weights
        forward = np.zeros(len(unary))
        backward = np.zeros(len(unary))
        offsets = lengths_to_offsets(lengths)
        longest_first = np.argsort(-lengths, kind="stable")
        first_idx = offsets[longest_first]
        last_idx = offsets[longest_first + 1] - 1
        steps = np.arange(1, lengths.max(initial=0))
        tanh_coupling = np.tanh(self.coupling)

        def propagate(log_odds: np.ndarray) -> np.ndarray:
            return 2 * np.arctanh(tanh_coupling * np.tanh(log_odds / 2))

        for step, num_active in zip(
            steps, np.searchsorted(-lengths[longest_first], -steps)
        ):
            idx = first_idx[:num_active] + step
            forward[idx] = propagate(unary[idx - 1] + forward[idx - 1])
            idx = last_idx[:num_active] - step
            backward[idx] = propagate(unary[idx + 1] + backward[idx + 1])
        return unary, forward, backward
