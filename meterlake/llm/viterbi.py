"""Batched Viterbi decoding with a constant penalty for each label change."""

from __future__ import annotations

import numpy as np

LANE_STEPS = 128


def viterbi_decode(scores: np.ndarray, bounds: np.ndarray, penalty: int) -> np.ndarray:
    """Return the per-position labels that maximise the sum of `scores[label, position]` minus the penalties.

    Scores are integers. Sequence `i` covers positions `bounds[i]` (inclusive) to `bounds[i + 1]` (exclusive).
    Ties prefer fewer label changes when backtracking from the end, then the lower label.
    """
    num_positions = scores.shape[1]
    if not num_positions:
        return np.zeros(0, np.int64)
    is_nonempty = bounds[:-1] < bounds[1:]
    is_sequence_start = np.zeros(num_positions, bool)
    is_sequence_start[bounds[:-1][is_nonempty]] = True

    states = _forward_pass(
        scores, np.where(is_sequence_start, 0, -penalty).astype(scores.dtype)
    )
    is_span_start = is_sequence_start | (np.roll(states, 1, axis=1) < -penalty)
    span_start = np.maximum.accumulate(
        is_span_start * np.arange(num_positions, dtype=np.int32), axis=1
    )

    label_at_start = np.full(num_positions, -1)
    last = bounds[1:][is_nonempty] - 1
    while len(last):
        label = states[:, last].argmax(axis=0)
        first = span_start[label, last]
        label_at_start[first] = label
        last = first[~is_sequence_start[first]] - 1
    starts = np.flatnonzero(label_at_start >= 0)
    return np.repeat(label_at_start[starts], np.diff(starts, append=num_positions))


def _forward_pass(scores: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
    """Return the best path score for each label and position, relative to the best score at that position.

    Positions are split into lanes that are processed together as vectors. A lane is recomputed whenever its
    input state from the previous lane changes. Paths converge quickly regardless of their initial state, so
    two passes usually give the exact result.
    """
    num_labels, num_positions = scores.shape
    padding = -num_positions % LANE_STEPS
    scores = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(num_labels, -1, LANE_STEPS)
        .transpose(2, 0, 1)
        .copy()
    )
    lower_bounds = np.pad(lower_bounds, (0, padding)).reshape(-1, LANE_STEPS).T.copy()
    states = np.empty_like(scores)
    input_states = np.zeros_like(scores[0])
    stale_lanes = np.arange(scores.shape[2])
    while len(stale_lanes):
        state = input_states[:, stale_lanes]
        lane_scores = scores.take(stale_lanes, axis=2)
        for step_scores, lower_bound in zip(
            lane_scores, lower_bounds.take(stale_lanes, axis=1), strict=True
        ):
            step_scores += np.maximum(state, lower_bound)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        states[:, :, stale_lanes] = lane_scores
        new_input_states = np.maximum(np.roll(states[-1], 1, axis=1), lower_bounds[0])
        stale_lanes = np.flatnonzero((new_input_states != input_states).any(axis=0))
        input_states = new_input_states
    return states.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_positions]
