"""Linear support vector machines (SVMs) on sparse vectors, with one-versus-one multiclass voting."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# The indices and values of a vector's non-zero components.
SparseVector = tuple[np.ndarray, np.ndarray]

# Maps a margin to a confidence: 0.5 on the decision boundary and 0.98 at the training margin of 1.
_LOGISTIC_SLOPE = 4.0


def fit_svm(
    examples: Sequence[SparseVector],
    labels: Sequence[int],
    num_features: int,
    cost: float = 1.0,
    tolerance: float = 0.01,
) -> np.ndarray:
    """Return the weights that minimize |w|^2 / 2 + cost * sum(max(0, 1 - label * w.x)^2), for labels of +1 or -1.

    Solved by dual coordinate descent (Hsieh et al., 2008), which converges linearly on this loss.
    """
    weights = np.zeros(num_features)
    alphas = np.zeros(len(examples))
    ridge = 0.5 / cost
    hessian_diagonal = [float(values @ values) + ridge for _, values in examples]
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > tolerance:
        max_violation = 0.0
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            gradient = (
                labels[i] * (weights.take(indices) @ values) - 1 + ridge * alphas[i]
            )
            if gradient < 0 or alphas[i] > 0:
                max_violation = max(max_violation, abs(gradient))
                step = max(-gradient / hessian_diagonal[i], -alphas[i])
                alphas[i] += step
                weights[indices] += step * labels[i] * values
    return weights


@dataclass(frozen=True)
class OneVersusOne:
    """One binary SVM per pair of classes, each stored as a column of `weights` in `itertools.combinations` order."""

    classes: tuple[str, ...]
    weights: np.ndarray

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return np.triu_indices(len(self.classes), 1)

    def vote(self, vector: SparseVector) -> tuple[str, float]:
        """Return the class with the most votes and a confidence from its minimum margin, which also breaks ties."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        indices, values = vector
        margins = np.zeros((len(self.classes), len(self.classes)))
        margins[self._pairs] = values @ self.weights.take(indices, axis=0)
        margins = margins - margins.T
        np.fill_diagonal(margins, np.inf)
        min_margins = margins.min(axis=1)
        best_index = np.lexsort((min_margins, (margins > 0).sum(axis=1)))[-1]
        return self.classes[best_index], 0.5 + 0.5 * float(
            np.tanh(_LOGISTIC_SLOPE / 2 * min_margins[best_index])
        )
