"""Positive-unlabelled (PU) learning of a linear classifier.

Unlabelled rows are a mixture of positives, whose fraction is the class prior, and negatives. The
negative risk can therefore be estimated as the risk on unlabelled rows minus the prior times the
risk on positives. A flexible model can drive this estimate below zero by overfitting the positives;
the non-negative estimator takes a gradient ascent step on it whenever that happens (Kiryo, Niu,
du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator", 2017).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Minimum log-likelihood ratio against the base rate for a feature to be selected.
_MIN_EVIDENCE = 8.0

_LEARNING_RATE = 0.05


class TrainingSample(NamedTuple):
    """A binary feature matrix in COO format, with positive and unlabelled example counts per row."""

    rows: np.ndarray
    features: np.ndarray
    positives: np.ndarray
    unlabelled: np.ndarray


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def rank_features(
    positive_counts: np.ndarray,
    row_counts: np.ndarray,
    totals: tuple[int, int],
    prior: float,
) -> np.ndarray:
    """Return the indices of features that predict positives, by descending log-likelihood ratio.

    `row_counts` is the number of rows containing each feature, and `positive_counts` is how many of
    those are labelled positive. `totals` is (labelled positives, rows) for the whole table.
    """
    base_rate = totals[0] / (totals[1] + 1)
    positive_rate = positive_counts / row_counts
    llr = positive_counts * np.log(positive_rate / base_rate)
    llr += (row_counts - positive_counts) * np.log(
        np.maximum(1 - positive_rate, 1e-12) / (1 - base_rate)
    )
    precision = prior * positive_rate / base_rate
    order = np.argsort(-llr, kind="stable")
    return order[(llr[order] >= _MIN_EVIDENCE) & (precision[order] >= 0.5)]


def fit_non_negative(
    sample: TrainingSample,
    prior: float,
    num_features: int,
    l2_penalty: float = 0.03,
    num_steps: int = 300,
) -> np.ndarray:
    """Fit with full-batch Adam on the sigmoid loss, and return the feature weights, then the bias.

    Features only indicate the positive class, so their weights are clipped at zero. `l2_penalty` is
    measured in misclassified positives, so its effect shrinks as the number of examples grows.
    """
    weight_per_positive = prior / max(sample.positives.sum(), 1)
    pos_weights = weight_per_positive * sample.positives
    neg_weights = sample.unlabelled / max(sample.unlabelled.sum(), 1) - pos_weights
    params = np.r_[np.zeros(num_features), np.log(prior / (1 - prior))]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, num_steps + 1):
        weighted_sums = np.bincount(
            sample.rows, params[sample.features], len(pos_weights)
        )
        scores = sigmoid(weighted_sums + params[-1])
        loss_weights = (
            neg_weights - pos_weights if neg_weights @ scores >= 0 else -neg_weights
        )
        margin_grads = loss_weights * scores * (1 - scores)
        gradient = np.r_[
            np.bincount(sample.features, margin_grads[sample.rows], num_features),
            margin_grads.sum(),
        ]
        gradient += l2_penalty * weight_per_positive * params

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-15
        params -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
        params[:-1] = np.maximum(params[:-1], 0)
    return params
