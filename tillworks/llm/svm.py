"""Linear support vector machines on sparse vectors, with one-versus-one multiclass voting."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# The (indices, values) of a vector's non-zero entries. Indices must be unique.
SparseFeatures = tuple[np.ndarray, np.ndarray]


def fit_svm(
    examples: Sequence[SparseFeatures],
    labels: Sequence[int],
    dimension: int,
    cost: float = 10.0,
    tolerance: float = 0.02,
) -> np.ndarray:
    """Return the weights that minimize the regularized squared hinge loss for examples labelled +1 or -1.

    Uses dual coordinate descent (Hsieh et al., 2008), iterating until no projected gradient exceeds ``tolerance``.
    """
    weights = np.zeros(dimension)
    duals = np.zeros(len(examples))
    ridge = 1 / (2 * cost)
    hessian_diagonal = [float(values @ values) + ridge for _, values in examples]
    rng = np.random.default_rng(0)
    max_gradient = np.inf
    while max_gradient > tolerance:
        max_gradient = 0.0
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            gradient = labels[i] * (weights[indices] @ values) - 1 + ridge * duals[i]
            if step := max(-gradient / hessian_diagonal[i], -duals[i]):
                max_gradient = max(max_gradient, abs(gradient))
                duals[i] += step
                weights[indices] += step * labels[i] * values
    return weights.astype(np.float32)


@dataclass(frozen=True)
class OneVersusOne:
    """A classifier with one weight row per class pair, in ``combinations`` order. Positive margins favour the first."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: SparseFeatures) -> tuple[str, float]:
        """Return the class with the most pairwise votes and its probability against the closest competing class.

        Ties are broken by the largest minimum margin, then by class order. Under the squared hinge loss, a margin
        estimates 2p - 1, where p is the class probability (Zhang, 2004).
        """
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        indices, values = features
        margins = {label: [] for label in self.classes}
        pairwise_margins = (self.weights.take(indices, axis=1) @ values).tolist()
        for (first, second), margin in zip(
            combinations(self.classes, 2), pairwise_margins, strict=True
        ):
            margins[first].append(margin)
            margins[second].append(-margin)
        predicted = max(
            margins,
            key=lambda label: (
                sum(margin > 0 for margin in margins[label]),
                min(margins[label]),
            ),
        )
        return predicted, min(max((1 + min(margins[predicted])) / 2, 0.0), 1.0)
