"""Linear-chain conditional random field (CRF) for BIO tagging.

Each token is a vector of feature indices. Every sequence has an implicit OUTSIDE tag at both ends.
"""

from dataclasses import dataclass

import numpy as np

from wardlake.llm.kernels.batches import Lockstep, Texts
from wardlake.llm.kernels.lbfgs import minimize

OUTSIDE, BEGIN, INSIDE = range(3)
_NUM_TAGS = 3


@dataclass(frozen=True)
class Crf:
    """CRF with `weights[tag, feature]` and `transitions[tag, next_tag]`. OUTSIDE weights are 0."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute emission scores, replacing the leading feature axis with a tag axis."""
        scores = np.zeros((_NUM_TAGS, *features.shape[1:]))
        for feature in features:
            for tag in (BEGIN, INSIDE):
                scores[tag] += self.weights[tag].take(feature)
        return scores

    def viterbi(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Decode the highest-scoring tags for the sequences delimited by `offsets`."""
        is_candidate = self._may_be_tagged(emissions)
        spans = Texts(is_candidate, offsets).runs(is_candidate)
        layout = Lockstep.of(spans.starts, spans.ends - spans.starts)
        best_scores = np.full((_NUM_TAGS, len(layout.lanes)), -np.inf)
        best_scores[OUTSIDE] = 0
        backpointers = np.empty((_NUM_TAGS, len(layout.items)), np.int8)
        for step in layout.steps:
            num_active = step.stop - step.start
            path_scores = (
                best_scores[:, None, :num_active] + self.transitions[:, :, None]
            )
            backpointers[:, step] = path_scores.argmax(axis=0)
            best_scores[:, :num_active] = (
                path_scores.max(axis=0) + emissions[:, layout.items[step]]
            )

        tags = np.full(emissions.shape[1], OUTSIDE, np.int8)
        current_tags = (best_scores + self.transitions[:, [OUTSIDE]]).argmax(axis=0)
        for step in reversed(layout.steps):
            active_tags = current_tags[: step.stop - step.start]
            tags[layout.items[step]] = active_tags
            active_tags[:] = backpointers[active_tags, np.arange(step.start, step.stop)]
        return tags

    def _may_be_tagged(self, emissions: np.ndarray) -> np.ndarray:
        """Return a pruning mask where False means the token is OUTSIDE on every optimal path.

        A tagged span on an optimal path scores at least as high as OUTSIDE tags would. A token can
        be pruned if every span containing it scores lower, even with best-case transitions.
        """
        transition_gains = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        gains = (
            emissions[BEGIN:] + transition_gains[:, BEGIN:].max(axis=0)[:, None]
        ).max(axis=0)
        cumulative_gains = np.concatenate([[0], np.cumsum(gains)])
        prefix_min = np.minimum.accumulate(cumulative_gains)[:-1]
        suffix_max = np.maximum.accumulate(cumulative_gains[::-1])[::-1][1:]
        return suffix_max - prefix_min + transition_gains[BEGIN:, OUTSIDE].max() > -1e-6

    def expectations(
        self, emissions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run the forward-backward algorithm on `emissions[tag, step, sequence]`.

        Return the summed log partition function, the marginal tag probabilities at each position,
        and the expected transition counts.
        """
        max_emissions = emissions.max(axis=0)
        max_transition = self.transitions.max()
        emission_factors = np.exp(emissions - max_emissions)
        transition_factors = np.exp(self.transitions - max_transition)
        forward = np.empty_like(emission_factors)
        scales = np.empty_like(max_emissions)
        for step in range(len(max_emissions)):
            unscaled = emission_factors[:, step] * (
                transition_factors.T @ forward[:, step - 1] if step else 1
            )
            scales[step] = unscaled.sum(axis=0)
            forward[:, step] = unscaled / scales[step]
        backward = np.ones_like(emission_factors[:, 0])
        pair_sums = np.zeros_like(transition_factors)
        for step in range(len(max_emissions) - 1, 0, -1):
            weighted_backward = backward * emission_factors[:, step] / scales[step]
            pair_sums += forward[:, step - 1] @ weighted_backward.T
            backward = transition_factors @ weighted_backward
            forward[:, step - 1] *= backward
        log_partition = (
            np.log(scales).sum()
            + max_emissions.sum()
            + max_transition * max_emissions[1:].size
        )
        return log_partition, forward, pair_sums * transition_factors


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    num_features: int,
    penalty: float,
    iterations: int,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised likelihood of `tags[step, sequence]`.

    `features[:, step, sequence]` is negative at positions whose tag is fixed rather than predicted:
    padding and the tokens adjacent to an excerpt.
    """
    is_fixed = features[0] < 0
    used_features, feature_indices = np.unique(features, return_inverse=True)
    one_hot_tags = np.arange(_NUM_TAGS)[:, None, None] == tags
    fixed_emissions = np.where(one_hot_tags, 0.0, -np.inf)
    observed_transitions = np.bincount(
        (tags[:-1] * _NUM_TAGS + tags[1:]).ravel(), minlength=_NUM_TAGS**2
    )

    def unpack_params(params: np.ndarray) -> Crf:
        weights = np.concatenate([np.zeros(len(used_features)), params[_NUM_TAGS**2 :]])
        return Crf(
            weights.reshape(_NUM_TAGS, len(used_features)),
            params[: _NUM_TAGS**2].reshape(_NUM_TAGS, _NUM_TAGS),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_params(params)
        emissions = np.where(
            is_fixed, fixed_emissions, model.emissions(feature_indices)
        )
        log_partition, marginals, expected_transitions = model.expectations(emissions)
        loss = (
            log_partition
            - emissions[one_hot_tags].sum()
            - observed_transitions @ model.transitions.ravel()
        )
        grad_weights = [
            sum(
                np.bincount(row.ravel(), residual.ravel(), len(used_features))
                for row in feature_indices
            )
            for residual in (marginals - one_hot_tags)[BEGIN:]
        ]
        gradient = np.concatenate(
            [expected_transitions.ravel() - observed_transitions, *grad_weights]
        )
        return loss + penalty / 2 * np.square(params).sum(), gradient + penalty * params

    fitted = unpack_params(
        minimize(objective, np.zeros(_NUM_TAGS**2 + 2 * len(used_features)), iterations)
    )
    weights = np.zeros((_NUM_TAGS, num_features), np.float32)
    weights[:, used_features[used_features >= 0]] = fitted.weights[
        :, used_features >= 0
    ]
    return Crf(weights, fitted.transitions)
