"""A linear-chain conditional random field (CRF) for begin/inside/outside (BIO) tagging.

Each token is a column of feature ids. Only score differences between tags matter, so features have
weights for ``BEGIN`` and ``INSIDE`` while ``OUTSIDE`` scores zero. Every sequence has implicit
``OUTSIDE`` start and end states. Sequences are concatenated, and each timestep is vectorized across
all of them.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from siltwind.llm.batches import sizes_to_offsets, places

OUTSIDE, BEGIN, INSIDE = range(3)
CHAINS_PER_STEP = 256


class Tagger(NamedTuple):
    """CRF parameters: a features-by-2 weight matrix and a 3-by-3 matrix of transition scores."""

    weights: np.ndarray
    transitions: np.ndarray


def emission_scores(weights: np.ndarray, features: Iterable[np.ndarray]) -> np.ndarray:
    """Compute the tokens-by-tags score matrix from one array of feature ids per template."""
    return np.pad(
        sum(weights.take(feature_ids, axis=0) for feature_ids in features),
        ((0, 0), (1, 0)),
    )


def viterbi(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring tags for each sequence.

    If a token's emission scores favour ``OUTSIDE`` by more than any two transitions can offset, it
    is ``OUTSIDE`` on the best path. Such tokens split a long sequence into short, independent
    segments.
    """
    two_step_scores = transitions[:, :, None] + transitions[None, :, :]
    max_gain = (two_step_scores - two_step_scores[:, [OUTSIDE], :]).max(axis=(0, 2))
    is_ambiguous = (emissions[:, BEGIN] >= -max_gain[BEGIN]) | (
        emissions[:, INSIDE] >= -max_gain[INSIDE]
    )
    tokens = np.flatnonzero(is_ambiguous)
    segment_starts = np.flatnonzero(
        (np.diff(tokens, prepend=-2) > 1) | np.isin(tokens, offsets)
    )
    tags = np.full(len(emissions), OUTSIDE, np.int8)
    tags[tokens] = _best_paths(
        emissions[tokens], np.append(segment_starts, len(tokens)), transitions
    )
    return tags


def marginals(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag probabilities and expected transition counts with forward-backward."""
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    prev_idx, next_idx = _neighbours(offsets)
    forward, backward = np.zeros((2, len(exp_emissions) + 1, 3))
    forward[-1, OUTSIDE] = backward[-1, OUTSIDE] = 1
    timesteps = _indices_by_timestep(offsets)
    for idx in timesteps:
        forward[idx] = _normalize_rows(
            forward[prev_idx[idx]] @ exp_transitions * exp_emissions[idx]
        )
    for idx in reversed(timesteps):
        backward[idx] = _normalize_rows(
            backward[next_idx[idx]] @ exp_transitions.T * exp_emissions[idx]
        )
    pair_probs = forward[prev_idx, :, None] * exp_transitions * backward[:-1, None, :]
    pair_probs /= pair_probs.sum(axis=(1, 2), keepdims=True)
    tag_probs = pair_probs.sum(axis=1)
    transition_counts = pair_probs.sum(axis=0)
    transition_counts[:, OUTSIDE] += tag_probs[next_idx < 0].sum(axis=0)
    return tag_probs, transition_counts


def fit(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    epochs: int = 5,
    learning_rate: float = 0.4,
    seed: int = 0,
) -> Tagger:
    """Maximize the likelihood of ``tags`` given templates-by-tokens ``features``, using AdaGrad."""
    is_used = np.bincount(features.ravel(), minlength=n_features) > 0
    features = (np.cumsum(is_used, dtype=np.int32) - 1)[features]
    model = Tagger(np.zeros((is_used.sum(), 2)), np.zeros((3, 3)))
    accumulators = [np.ones_like(param) for param in model]
    rng = np.random.default_rng(seed)
    lengths = np.diff(offsets)
    for _ in range(epochs):
        order = rng.permutation(np.flatnonzero(lengths))
        for batch in np.array_split(order, len(order) // CHAINS_PER_STEP + 1):
            batch_offsets = sizes_to_offsets(lengths[batch])
            tokens = np.repeat(offsets[batch], lengths[batch]) + places(batch_offsets)
            grads = _compute_gradient(
                model, features[:, tokens], tags[tokens], batch_offsets
            )
            for param, grad, accumulator in zip(model, grads, accumulators):
                accumulator += grad**2
                param += learning_rate * grad / np.sqrt(accumulator)
    weights = np.zeros((n_features, 2), np.float32)
    weights[is_used] = model.weights
    return Tagger(weights, model.transitions)


def _compute_gradient(
    model: Tagger, features: np.ndarray, tags: np.ndarray, offsets: np.ndarray
) -> Tagger:
    """Compute the log-likelihood gradient: observed minus expected counts for each parameter."""
    emissions = emission_scores(model.weights, features)
    tag_probs, expected = marginals(emissions, offsets, model.transitions)
    errors = (
        np.tile((tags == tag) - tag_probs[:, tag], len(features))
        for tag in (BEGIN, INSIDE)
    )
    weight_grads = [
        np.bincount(features.ravel(), error, len(model.weights)) for error in errors
    ]
    prev_idx, next_idx = _neighbours(offsets)
    observed = np.zeros((3, 3))
    np.add.at(observed, (np.append(tags, OUTSIDE)[prev_idx], tags), 1)
    np.add.at(observed, (tags[next_idx < 0], OUTSIDE), 1)
    return Tagger(np.column_stack(weight_grads), observed - expected)


def _best_paths(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    prev_idx, next_idx = _neighbours(offsets)
    scores = np.full((len(emissions) + 1, 3), -np.inf)
    scores[-1, OUTSIDE] = 0
    timesteps = _indices_by_timestep(offsets)
    for idx in timesteps:
        scores[idx] = (scores[prev_idx[idx], :, None] + transitions).max(
            axis=1
        ) + emissions[idx]
    tags = np.full(len(emissions) + 1, OUTSIDE)
    for idx in reversed(timesteps):
        tags[idx] = (scores[idx] + transitions.T[tags[next_idx[idx]]]).argmax(axis=1)
    return tags[:-1]


def _indices_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Group token indices by their position within the sequence."""
    positions = places(offsets)
    return np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
    )


def _neighbours(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and next index for each token, with -1 at sequence boundaries."""
    tokens = np.arange(offsets[-1])
    is_first = places(offsets) == 0
    return np.where(is_first, -1, tokens - 1), np.where(
        np.roll(is_first, -1), -1, tokens + 1
    )


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
