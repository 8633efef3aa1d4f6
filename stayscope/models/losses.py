"""Loss functions for the three boosted model families.

A loss computes per-row statistics from the label and current margin. With A and B the sums of the
first two statistics over a node, trees choose the splits that maximise the gain in A^2 / (B + l2).
Each leaf's margin update is computed from the sums over that leaf.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Upper bound on exponents, so that exp() does not overflow a double.
MAX_EXPONENT = 700.0


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-margin, MAX_EXPONENT)))


class Loss:
    """Base class for losses. Both children of a split must have B >= ``least_child_weight``."""

    l2 = 0.0
    least_child_weight = 1.0

    def start(self, n_retained: int, n_churned: int) -> float:
        """Return the initial margin of every row, before the first tree."""
        return 0.0

    def statistics(
        self, label: np.ndarray, margin: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        raise NotImplementedError

    def steps(self, sums: np.ndarray) -> np.ndarray:
        """Compute each leaf's margin update from sums of shape (statistics, leaves)."""
        raise NotImplementedError

    def after(self, sums: np.ndarray, steps: np.ndarray, n_rows: int) -> Loss:
        """Return the loss to use for the next tree."""
        return self

    def leaf_factor(self, n_trees: int) -> float:
        """Return the factor that converts the summed steps of ``n_trees`` trees to log-odds."""
        return 1.0


class LogLoss(Loss):
    """Gradient boosting (Friedman, 2001): least-squares splits on residuals, Newton leaf steps."""

    def start(self, n_retained, n_churned):
        return float(np.log(n_churned / n_retained))

    def statistics(self, label, margin):
        p = sigmoid(margin)
        return label - p, np.ones(len(p)), p * (1 - p)

    def steps(self, sums):
        residual, _, hessian = sums
        return np.divide(
            residual, hessian, out=np.zeros(len(residual)), where=hessian > 0
        )


@dataclass(frozen=True)
class RegularisedLogLoss(Loss):
    """Second-order boosting (Chen and Guestrin, 2016), with a class weight for churners."""

    churner_weight: float
    l2 = 1.0

    def statistics(self, label, margin):
        p = sigmoid(margin)
        weight = 1 + label * (self.churner_weight - 1)
        return weight * (label - p), weight * p * (1 - p)

    def steps(self, sums):
        return sums[0] / (sums[1] + self.l2)


@dataclass(frozen=True)
class ExponentialLoss(Loss):
    """Real AdaBoost (Friedman, Hastie and Tibshirani, 2000).

    A is the weight of churners and B is the total weight, so the best split minimises Gini
    impurity. ``log_scale`` renormalises the sample weights to a mean of 1.
    """

    log_scale: float = 0.0
    least_child_weight = 1e-6

    def statistics(self, label, margin):
        weight = np.exp(self.log_scale + np.where(label, -margin, margin))
        return weight * label, weight

    def steps(self, sums):
        eps = np.finfo(float).eps
        p = np.divide(
            sums[0], sums[1], out=np.full(sums.shape[1], 0.5), where=sums[1] > 0
        )
        p = p.clip(eps, 1 - eps)
        return np.log(p / (1 - p)) / 2

    def after(self, sums, steps, n_rows):
        total_weight = np.sum(
            sums[0] * np.exp(-steps) + (sums[1] - sums[0]) * np.exp(steps)
        )
        return ExponentialLoss(self.log_scale + float(np.log(n_rows / total_weight)))

    def leaf_factor(self, n_trees):
        return 2 / n_trees
