"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) tagging.

Each token has one feature per feature template, given as a row index into the emission weights. Every sequence is
implicitly padded with an ``OUTSIDE`` token at both ends.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from cellcast.llm.arrays import lengths_to_offsets, segment_positions
from cellcast.llm.learning import Weights, optimise_adam, minibatches

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_TRAINING_STEPS, _BATCH_CHAINS = 300, 96


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with an emission weight per feature and tag, and a transition weight per pair of tags."""

    emission: np.ndarray
    transition: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        lengths: np.ndarray,
        num_features: int,
        rng: np.random.Generator,
    ) -> "ChainCrf":
        """Fit by maximum likelihood on sequences of the given ``lengths``. Feature ids must be below ``num_features``."""
        used_features, compact_ids = np.unique(features, return_inverse=True)
        model = cls(
            np.zeros((len(used_features), len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
        )
        starts, lengths = (
            lengths_to_offsets(lengths)[:-1][lengths > 0],
            lengths[lengths > 0],
        )

        def compute_batch_gradient(batch: np.ndarray) -> Weights:
            token_indices = np.repeat(
                starts[batch], lengths[batch]
            ) + segment_positions(lengths[batch])
            return model.gradient(
                compact_ids[:, token_indices], tags[token_indices], lengths[batch]
            )

        optimise_adam(
            vars(model),
            compute_batch_gradient,
            minibatches(len(lengths), _BATCH_CHAINS, _TRAINING_STEPS, rng),
            0.03,
            0.1,
        )
        emission = np.zeros((num_features, len(TAGS)), np.float32)
        emission[used_features] = model.emission
        return cls(emission, model.transition)

    def scores(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return the emission score of each tag at each token, summed over the feature templates."""
        return sum(self.emission.take(template, axis=0) for template in features)

    def gradient(
        self, features: np.ndarray, tags: np.ndarray, lengths: np.ndarray
    ) -> Weights:
        """Compute the negative log-likelihood gradient: expected counts from forward-backward minus observed counts."""
        scores = self.scores(features)
        exp_transition = np.exp(self.transition)
        # Pad sequences to equal length with tokens fixed to OUTSIDE. They add equally to expected and observed counts.
        token_mask = (np.arange(lengths.max() + 2) > 0) & (
            np.arange(lengths.max() + 2) <= lengths[:, None]
        )
        observed = np.tile(np.eye(len(TAGS))[OUTSIDE], (*token_mask.shape, 1))
        exp_emission = observed.copy()
        forward = observed.copy()
        backward = observed.copy()
        observed[token_mask], exp_emission[token_mask] = np.eye(len(TAGS))[
            tags
        ], np.exp(scores - scores.max(axis=1, keepdims=True))
        for step in range(1, token_mask.shape[1]):
            forward[:, step] = _normalise_rows(
                forward[:, step - 1] @ exp_transition * exp_emission[:, step]
            )
            backward[:, -1 - step] = _normalise_rows(
                backward[:, -step] @ exp_transition.T * exp_emission[:, -1 - step]
            )

        alpha = forward[:, :-1].reshape(-1, len(TAGS))
        beta = backward[:, 1:].reshape(-1, len(TAGS))
        beta = beta / (alpha @ exp_transition * beta).sum(axis=1, keepdims=True)
        errors = (alpha @ exp_transition * beta)[token_mask[:, 1:].ravel()] - observed[
            token_mask
        ]
        observed_transitions = observed[:, :-1].reshape(-1, len(TAGS)).T @ observed[
            :, 1:
        ].reshape(-1, len(TAGS))
        emission_grads = [
            np.bincount(
                features.ravel(), np.tile(tag_errors, len(features)), len(self.emission)
            )
            for tag_errors in errors.T
        ]
        return {
            "emission": np.column_stack(emission_grads),
            "transition": alpha.T @ beta * exp_transition - observed_transitions,
        }

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most probable tags for sequences of the given ``lengths``, using Viterbi decoding.

        If a token's ``OUTSIDE`` score leads by more than any transitions could offset, every optimal path tags it
        ``OUTSIDE``. Such tokens split the sequences into short segments, which are decoded as a batch without changing
        the result.
        """
        max_incoming_gain = (self.transition - self.transition[:, [OUTSIDE]]).max(
            axis=0
        )
        max_gain = max_incoming_gain + (self.transition - self.transition[OUTSIDE]).max(
            axis=1
        )
        entity_upper_bounds = np.maximum(
            scores[:, BEGIN] + max_gain[BEGIN], scores[:, INSIDE] + max_gain[INSIDE]
        )
        candidate_tokens = np.flatnonzero(entity_upper_bounds > scores[:, OUTSIDE])
        sequence_ids = np.searchsorted(
            np.cumsum(lengths), candidate_tokens, side="right"
        )
        starts = np.flatnonzero(
            np.diff(candidate_tokens + sequence_ids, prepend=-2) > 1
        )
        tags = np.full(len(scores), OUTSIDE, np.int8)
        tags[candidate_tokens] = self._viterbi(
            scores[candidate_tokens],
            starts,
            np.diff(starts, append=len(candidate_tokens)),
        )
        return tags

    def _viterbi(
        self, scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        best_scores = scores + self.transition[OUTSIDE]
        backpointers = np.zeros(scores.shape, np.int8)
        last_positions = starts + lengths - 1
        positions_by_step = []
        for step in range(1, lengths.max(initial=0)):
            starts = starts[lengths > step]
            lengths = lengths[lengths > step]
            positions = starts + step
            path_scores = best_scores[positions - 1, :, None] + self.transition
            best_scores[positions], backpointers[positions] = path_scores.max(
                axis=1
            ) + scores[positions], path_scores.argmax(axis=1)
            positions_by_step.append(positions)
        tags = np.zeros(len(scores), np.int8)
        tags[last_positions] = (
            best_scores[last_positions] + self.transition[:, OUTSIDE]
        ).argmax(axis=1)
        for positions in reversed(positions_by_step):
            tags[positions - 1] = backpointers[positions, tags[positions]]
        return tags


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
