"""Poisson and Gamma distribution families, both with a log link: mean = exposure x exp(score).

For both, the gradient of the log-likelihood with respect to the score is "actual minus expected".
A fit is at its optimum when the two balance within every level or leaf.
"""

import math

import numpy as np

# Hessian multiplier that damps Poisson leaf updates, the usual guard against rare, extreme rates.
_POISSON_DAMPING = math.exp(0.7)


class Poisson:
    """Poisson family for claim counts."""

    @staticmethod
    def actual_and_expected(
        outcome: np.ndarray, mean: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return outcome, mean

    @staticmethod
    def curvature(outcome: np.ndarray, mean: np.ndarray) -> np.ndarray:
        """Return the second derivative of the negative log-likelihood with respect to the score."""
        return mean

    @staticmethod
    def leaf_curvature(actual: np.ndarray, expected: np.ndarray) -> np.ndarray:
        """Return the damped Hessian of a tree node from its aggregated sums."""
        return _POISSON_DAMPING * expected

    @staticmethod
    def deviance(outcome: np.ndarray, mean: np.ndarray) -> float:
        positive_indices = np.flatnonzero(outcome > 0)
        counts = outcome[positive_indices]
        return max(
            2
            * float(
                counts @ np.log(counts / mean[positive_indices])
                - counts.sum()
                + mean.sum()
            ),
            0.0,
        )

    @staticmethod
    def outcome_term(outcome: np.ndarray) -> float:
        """Return the log-likelihood term that depends only on the outcome."""
        counts, frequencies = np.unique(outcome[outcome > 0], return_counts=True)
        return float(
            frequencies
            @ np.array([y * math.log(y) - y - math.lgamma(y + 1) for y in counts])
        )

    @staticmethod
    def dispersion(pearson: float, degrees_of_freedom: int) -> float:
        return 1.0

    @staticmethod
    def log_likelihood(
        deviance: float, outcome_term: float, dispersion: float, n_rows: int
    ) -> float:
        return outcome_term - deviance / 2


class Gamma:
    """Gamma family for claim costs."""

    @staticmethod
    def actual_and_expected(
        outcome: np.ndarray, mean: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return outcome / mean, np.ones_like(mean)

    @staticmethod
    def curvature(outcome: np.ndarray, mean: np.ndarray) -> np.ndarray:
        return outcome / mean

    @staticmethod
    def leaf_curvature(actual: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return actual

    @staticmethod
    def deviance(outcome: np.ndarray, mean: np.ndarray) -> float:
        ratio = outcome / mean
        return max(2 * float((ratio - 1 - np.log(ratio)).sum()), 0.0)

    @staticmethod
    def outcome_term(outcome: np.ndarray) -> float:
        return -float(np.log(outcome).sum())

    @staticmethod
    def dispersion(pearson: float, degrees_of_freedom: int) -> float | None:
        """Return the Pearson dispersion estimate, or None without residual error or degrees of freedom."""
        return (
            pearson / degrees_of_freedom
            if degrees_of_freedom > 0 and pearson > 0
            else None
        )

    @staticmethod
    def log_likelihood(
        deviance: float, outcome_term: float, dispersion: float, n_rows: int
    ) -> float:
        shape = 1 / dispersion
        return (
            outcome_term
            - shape * deviance / 2
            + n_rows * (shape * math.log(shape) - shape - math.lgamma(shape))
        )


Family = type[Poisson] | type[Gamma]
