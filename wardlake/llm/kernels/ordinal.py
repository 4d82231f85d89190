"""Cumulative-link regression: P(grade > g) = sigmoid(weights . features - thresholds[g])."""

from dataclasses import dataclass, replace

import numpy as np

from wardlake.llm.kernels.batches import lengths_to_offsets
from wardlake.llm.kernels.lbfgs import minimize

# Weak L2 regularisation keeps the thresholds finite when a grade has no training examples.
_THRESHOLD_PENALTY = 1e-3
# Feature selection cutoffs: minimum row count, and explained variance as a multiple of chance.
_LEAST_ROWS, _CHANCE_MARGIN = 3, 3
_MIN_SPREAD = 0.05
# A feature has contrast 1 if it is this many times more frequent in one grade than in another.
_INFORMATIVE_RATIO = 20


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix. Row `i` has the `columns` and `values` at `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        products = weights.take(self.columns)
        is_nonempty = np.diff(self.offsets) > 0
        products *= self.values
        totals = np.zeros(len(is_nonempty))
        totals[is_nonempty] = np.add.reduceat(products, self.offsets[:-1][is_nonempty])
        return totals

    def column_sums(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Return the sum of each column, weighted by `row_weights`."""
        products = np.repeat(row_weights.astype(float), np.diff(self.offsets))
        products *= self.values
        return np.bincount(self.columns, products, width)

    def narrowed(self, column_mask: np.ndarray) -> "SparseRows":
        """Select the columns in `column_mask` and reindex them from 0."""
        entry_mask = column_mask[self.columns]
        new_indices = lengths_to_offsets(column_mask)
        offsets = np.searchsorted(np.flatnonzero(entry_mask), self.offsets)
        return SparseRows(
            offsets, new_indices[self.columns[entry_mask]], self.values[entry_mask]
        )


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade >= 1), P(grade >= 2) and so on for each score."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    levels: int,
    width: int,
    penalty: float,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and increasing thresholds that maximise the L2-regularised likelihood."""
    scales = _compute_feature_relevance(features, grades, levels, width)
    is_selected = scales > 0
    features, scales, num_thresholds = (
        features.narrowed(is_selected),
        scales[is_selected],
        levels - 1,
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Softplus keeps the gaps positive, so the thresholds are strictly increasing.
        return params[num_thresholds:] * scales, np.cumsum(
            [params[0], *np.logaddexp(0, params[1:num_thresholds])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        bin_edges = np.array([-np.inf, *thresholds, np.inf])
        scores = features.times(weights)
        low = bin_edges[grades] - scores
        high = bin_edges[grades + 1] - scores
        # Avoid cancellation: sigmoid(high) - sigmoid(low) = sigmoid(high) * sigmoid(-low) * factor
        factor = np.maximum(-np.expm1(low - high), 1e-300)
        loss = (np.logaddexp(0, -high) + np.logaddexp(0, low) - np.log(factor)).sum()
        grad_low = _sigmoid(low) + (1 - factor) / factor
        grad_high = -_sigmoid(-high) - (1 - factor) / factor
        grad_thresholds = np.bincount(grades, grad_low, levels)[1:]
        grad_thresholds = grad_thresholds + np.bincount(grades, grad_high, levels)[:-1]
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [
            1,
            *_sigmoid(params[1:num_thresholds]),
        ]
        grad_weights = features.column_sums(-grad_low - grad_high, len(scales)) * scales
        grad_penalty = params * np.repeat(
            [_THRESHOLD_PENALTY, penalty], [num_thresholds, len(scales)]
        )
        return (
            loss + (grad_penalty * params).sum() / 2,
            np.concatenate([grad_gaps, grad_weights]) + grad_penalty,
        )

    fitted_params = minimize(
        objective, np.zeros(num_thresholds + len(scales)), iterations
    )
    weights = np.zeros(width)
    weights[is_selected], thresholds = unpack_params(fitted_params)
    return weights, thresholds


def _compute_feature_relevance(
    features: SparseRows, grades: np.ndarray, levels: int, width: int
) -> np.ndarray:
    """Score features by above-chance correlation with the grades, per unit of standard deviation.

    The score is the prior scale of the feature's weight. With far more words than ratings, a
    uniform penalty would spread the weight of a few informative words over thousands of noisy ones.
    The log ratio of a feature's rates (Wang and Manning, 2012) favours those absent from a grade.
    """
    num_rows = len(grades)
    grade_counts = np.bincount(grades, minlength=levels)
    has_min_support = np.bincount(features.columns, minlength=width) >= _LEAST_ROWS
    sums, sum_squares = (
        np.array(
            [
                moment.column_sums(grades == g, width)[has_min_support]
                for g in np.unique(grades)
            ]
        )
        for moment in (
            features,
            replace(features, values=np.square(features.values, dtype=float)),
        )
    )
    grade_counts = grade_counts[grade_counts > 0, None]
    mean_correction = np.square(sums.sum(axis=0)) / num_rows
    ss_between = (np.square(sums) / grade_counts).sum(axis=0) - mean_correction
    ss_total = sum_squares.sum(axis=0) - mean_correction
    explained_ratio = np.divide(
        ss_between, ss_total, out=np.zeros_like(ss_total), where=ss_total > 1e-9
    )
    chance_threshold = (
        _CHANCE_MARGIN * (levels - 1) / (num_rows + _CHANCE_MARGIN * levels)
    )
    smoothed_std = np.sqrt(np.maximum(ss_total, 0) / num_rows) + _MIN_SPREAD
    rates = sum_squares / grade_counts + 1 / num_rows
    contrast = np.log(rates.max(axis=0) / rates.min(axis=0)) / np.log(
        _INFORMATIVE_RATIO
    )
    scales = np.zeros(width)
    scales[has_min_support] = (
        contrast
        * np.sqrt(np.maximum(explained_ratio - chance_threshold, 0))
        / smoothed_std
    )
    return scales


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
