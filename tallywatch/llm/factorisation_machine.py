"""A second-order factorisation machine (Rendle, 2010) for binary classification."""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

from tallywatch.llm import arrays
from tallywatch.llm.quality_features import SparseFeatures

_BATCH_ROWS = 32
_INITIAL_SCALE = 0.01
_INITIAL_SQUARED_GRADIENTS = 0.05


@dataclass(frozen=True)
class FactorisationMachine:
    """A binary classifier with a bias, linear weights and pairwise feature interactions.

    Each row of ``parameters`` holds one feature's linear weight followed by its latent factors.
    The interaction weight of two features is the dot product of their factors. For each factor,
    the sum over all pairs is (squared sum - sum of squares) / 2, so scoring takes linear time.
    """

    bias: float
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseFeatures,
        labels: np.ndarray,
        n_features: int,
        rank: int = 4,
        n_steps: int = 1000,
        learning_rate: float = 0.15,
        l2_penalty: float = 0.002,
        seed: int = 0,
    ) -> FactorisationMachine:
        """Minimise the logistic loss with AdaGrad. With no training data, the model predicts 0.5."""
        if not len(labels):
            return cls(0.0, np.zeros((n_features, 1 + rank), np.float32))
        rng = np.random.default_rng(seed)
        parameters = rng.normal(0, _INITIAL_SCALE, (n_features, 1 + rank)).astype(
            np.float32
        )
        model = cls(
            float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), parameters
        )
        squared_grad_sums = np.full_like(parameters, _INITIAL_SQUARED_GRADIENTS)
        for _ in range(n_steps):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            feature_ids, gradient = model._gradient(
                features.take(batch_indices), labels[batch_indices]
            )
            gradient += l2_penalty * parameters[feature_ids]
            squared_grad_sums[feature_ids] += gradient**2
            parameters[feature_ids] -= (
                learning_rate * gradient / np.sqrt(squared_grad_sums[feature_ids])
            )
        return model

    def margins(self, features: SparseFeatures) -> np.ndarray:
        """Return the log-odds of class 1 for each row."""
        return self._forward(features)[0]

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return _sigmoid(self.margins(features))

    def to_bytes(self) -> bytes:
        """Serialise the model in NumPy's ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(buffer, bias=self.bias, parameters=self.parameters)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> FactorisationMachine:
        """Deserialise a model written by :meth:`to_bytes`."""
        archive = np.load(io.BytesIO(data))
        return cls(float(archive["bias"]), archive["parameters"])

    def _forward(
        self, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the margins, the per-entry terms (parameters * value) and their per-row sums."""
        terms = np.multiply(
            self.parameters.take(features.indexes, axis=0).T, features.values, order="C"
        )
        sums = np.add.reduceat(terms, features.bounds[:-1], axis=1, dtype=np.float64)
        sum_squares = np.add.reduceat(
            terms[1:] ** 2, features.bounds[:-1], axis=1, dtype=np.float64
        )
        return (
            self.bias + sums[0] + (sums[1:] ** 2 - sum_squares).sum(axis=0) / 2,
            terms,
            sums,
        )

    def _gradient(
        self, features: SparseFeatures, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's active feature ids and the loss gradient for their parameters."""
        margins, terms, sums = self._forward(features)
        row_indices = arrays.run_indices(features.bounds)
        entry_grads = sums[:, row_indices] - terms
        entry_grads[0] = 1
        entry_grads *= (_sigmoid(margins) - labels)[row_indices] * features.values
        feature_ids, inverse = np.unique(features.indexes, return_inverse=True)
        return feature_ids, np.column_stack(
            [np.bincount(inverse, grad) for grad in entry_grads]
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
