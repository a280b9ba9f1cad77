"""A maximum-entropy model for next-symbol prediction, with feature hashing and a class-factored softmax.

The `width ** 2` symbols are grouped into `width` classes of consecutive symbols, and
P(symbol | history) = P(class | history) * P(symbol | class, history). Each factor is a softmax over `width`
logits: a prior plus one row of a shared weight table per feature, indexed by the feature's hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillbook.llm.arrays import combine_hashes, concat_ranges

# Context lags for each feature: a bigram, a trigram and a skip-bigram.
FEATURES = ((1,), (1, 2), (2,))

_BATCH_SIZE = 4096
# A row's learning rate is 1 / sqrt(uses + _STEP_DAMPING), so rare features take larger steps and common ones converge.
_STEP_DAMPING = 64
_LOGIT_LIMIT = 60


@dataclass
class MaxEnt:
    """Maximum-entropy model with fixed prior logits. `uses` counts the updates to each row of `weights`."""

    class_prior: np.ndarray
    member_prior: np.ndarray
    weights: np.ndarray
    uses: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray, rows: int) -> MaxEnt:
        """Create a unigram model with zero weights and priors from `masses`, a square class-by-symbol matrix."""
        class_masses = masses.sum(axis=1, keepdims=True)
        priors = np.log(class_masses.T / masses.sum()), np.log(masses / class_masses)
        weights = np.zeros((rows, len(masses)), np.float32)
        return cls(
            *(prior.astype(np.float32) for prior in priors),
            weights,
            np.zeros(rows, np.int64),
        )

    def log10_probabilities(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each symbol in the concatenated sequences, given its history."""
        log_probs = np.zeros(len(symbols))
        for batch, _, target_idx, exp_logits, normaliser in self._predictions(
            symbols, lengths
        ):
            log_probs[batch] += np.log10(
                exp_logits.take(target_idx), dtype=np.float64
            ) - np.log10(normaliser)
        return log_probs

    def learn(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Run one epoch of minibatch gradient ascent on the sequences' log-likelihood."""
        # NumPy's scatter-add is fastest on long rows, and on pairs of weights viewed as complex numbers.
        weight_pairs = self.weights.view(np.complex64)
        columns = np.arange(weight_pairs.shape[1])[:, None]
        for _, rows, target_idx, exp_logits, normaliser in self._predictions(
            symbols, lengths
        ):
            # The gradient is the one-hot target minus the probabilities, which equals scaled_grad / -normaliser.
            exp_logits.ravel()[target_idx] -= normaliser
            scaled_grad = exp_logits.view(np.complex64).T.copy()
            old_uses = self.uses.take(rows)
            np.add.at(self.uses, rows.ravel(), 1)
            new_uses = self.uses.take(rows)
            # Limit a feature's update to 1 per weight, however often the feature occurs in the batch.
            damping = np.maximum(
                np.sqrt(new_uses + _STEP_DAMPING, dtype=np.float32),
                new_uses - old_uses,
                dtype=np.float32,
            )
            for offsets, steps in zip(
                rows * len(columns), (-1 / normaliser / damping).astype(np.complex64)
            ):
                np.add.at(
                    weight_pairs.ravel(),
                    (offsets + columns).ravel(),
                    (scaled_grad * steps).ravel(),
                )

    def _predictions(self, symbols: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Yield (batch slice, feature rows, flat target indices, exp(logits), normaliser) per batch and factor."""
        n_rows, width = self.weights.shape
        features = _hash_features(symbols, lengths)
        ones = np.ones(width, np.float32)
        for start in range(0, len(symbols), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            classes, members = np.divmod(symbols[batch], width)
            factors = (0, self.class_prior, classes), (
                classes + 1,
                self.member_prior.take(classes, axis=0),
                members,
            )
            for offset, prior, targets in factors:
                rows = (features[:, batch] + offset) & (n_rows - 1)
                logits = self.weights.take(rows[0], axis=0)
                logits += prior
                for feature_rows in rows[1:]:
                    logits += self.weights.take(feature_rows, axis=0)
                exp_logits = np.exp(
                    logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits
                )
                yield batch, rows, np.arange(
                    len(exp_logits)
                ) * width + targets, exp_logits, exp_logits @ ones


def _hash_features(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one context hash per feature and symbol. Contexts do not cross sequence boundaries."""
    positions = concat_ranges(0, lengths)

    def shift_symbols(lag: int) -> np.ndarray:
        return np.where(positions >= lag, np.roll(symbols, lag) + 1, 0).astype(
            np.uint64
        )

    hashes = [
        combine_hashes(*map(shift_symbols, lags), np.uint64(salt))
        for salt, lags in enumerate(FEATURES, start=1)
    ]
    return np.array(hashes).view(np.int64)
