"""Maximum-likelihood Gumbel and logistic fits for calibrating raw scores into probabilities."""

from __future__ import annotations

import numpy as np

_DECAYS = np.geomspace(0.02, 20, 600)


def fit_gumbel(
    sizes: np.ndarray, maxima: np.ndarray, floor: float
) -> tuple[float, float]:
    """Estimate `rate` and `decay` in `P(maximum <= s) = exp(-rate * size * exp(-decay * s))`.

    Maxima below `floor` are left-censored. A pseudo-observation at `floor + 1` keeps the fit defined when all
    maxima are censored. The decay is found by a fine grid search, and the rate is derived from it.
    """
    excess = np.append(maxima - floor, 1.0)
    sizes, uncensored = np.append(sizes, 1.0), excess[excess >= 0]
    exposure = (
        np.array([sizes @ np.exp(-decay * np.maximum(excess, 0)) for decay in _DECAYS])
        + 1
    )
    best_idx = np.argmax(
        len(uncensored) * np.log(_DECAYS / exposure) - _DECAYS * uncensored.sum()
    )
    return float(
        len(uncensored) / exposure[best_idx] * np.exp(_DECAYS[best_idx] * floor)
    ), float(_DECAYS[best_idx])


def fit_logistic(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression and return the intercept and non-negative slope of the log-odds of label 1.

    Labels are smoothed as in Platt (1999), so the slope stays finite when the classes are perfectly separable.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    features = np.column_stack([np.ones(len(scores)), scores])

    def log_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (np.logaddexp(0, log_odds) - targets * log_odds).mean()

    weights = intercept_only = np.array(
        [np.log(targets.mean() / (1 - targets.mean())), 0.0]
    )
    while True:
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        newton_step = np.linalg.lstsq(
            features.T * (probs * (1 - probs)) @ features,
            features.T @ (targets - probs),
        )[0]
        next_weights = min(
            (weights + newton_step / 2**halvings for halvings in range(12)),
            key=log_loss,
        )
        if log_loss(next_weights) > log_loss(weights) - 1e-12:
            return tuple((weights if weights[1] > 0 else intercept_only).tolist())
        weights = next_weights
