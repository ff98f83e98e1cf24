"""Vectorized Dirichlet distribution functions for the topic model."""

import numpy as np

# Series coefficients of ``exp(digamma(y + 1/2)) / y`` in ``1 / y**2``, highest power first.
_SERIES = (-5509121 / 1393459200, 10313 / 2903040, -37 / 5760, 1 / 24, 1)


def _evaluate_polynomial(
    x: np.ndarray, first: float, second: float, *rest: float
) -> np.ndarray:
    """Apply Horner's rule in place, as an allocation per term would cost more than the math."""
    result = x * first
    result += second
    for coefficient in rest:
        result *= x
        result += coefficient
    return result


def _digamma_parts(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``exp(digamma(x + 6))`` and the recurrence correction ``-1/x - ... - 1/(x + 5)``."""
    product = x + 5
    product *= x
    correction = _evaluate_polynomial(product, 3, 20, 24)
    correction *= _evaluate_polynomial(x, -2, -5)
    product *= _evaluate_polynomial(product, 1, 10, 24)
    correction /= product
    shifted = x + 5.5
    shifted *= _evaluate_polynomial(1 / np.square(shifted, out=product), *_SERIES)
    return shifted, correction


def digamma(x: np.ndarray) -> np.ndarray:
    shifted, correction = _digamma_parts(x)
    return np.log(shifted) + correction


def exp_digamma(x: np.ndarray) -> np.ndarray:
    shifted, correction = _digamma_parts(x)
    shifted *= np.exp(correction, out=correction)
    return shifted


def trigamma(x: np.ndarray) -> np.ndarray:
    return (np.add.outer(x, np.arange(1000.0)) ** -2).sum(-1) + 1 / (x + 999.5)


def expected_log(concentration: np.ndarray) -> np.ndarray:
    """Return the expected log of each component, for a single distribution or one per row."""
    return digamma(concentration) - digamma(concentration.sum(-1, keepdims=True))


def newton_step(concentration: np.ndarray, mean_log: np.ndarray) -> np.ndarray:
    """Return a Newton step towards the concentration whose :func:`expected_log` is ``mean_log``."""
    gradient = mean_log - expected_log(concentration)
    curvature = trigamma(concentration)
    rank_one_term = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / trigamma(concentration.sum())
    )
    return (gradient - rank_one_term) / curvature
