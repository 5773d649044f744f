"""Vectorised Viterbi decoding of many sequences with a constant label transition penalty."""

import numpy as np

_LANE_LENGTH = 128


def decode_spans(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and labels of the spans on each sequence's best path, in order.

    ``scores`` is an integer matrix with a row per item and a column per label; ``bounds`` delimits
    the sequences. On a tie the path avoids switching labels and takes the lowest best label.
    """
    is_boundary = np.zeros(len(scores) + 1, bool)
    is_boundary[bounds] = True
    deficits = _compute_score_deficits(scores, is_boundary[:-1], penalty)

    is_span_start = np.ones(deficits.shape, bool)
    is_span_start[:, 1:] = (deficits[:, :-1] < -penalty) | is_boundary[1:-1]
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(len(scores), dtype=np.int32), axis=1
    )

    spans = [np.empty((3, 0), np.int64)]
    ends = np.unique(bounds)[1:]
    while len(ends):
        labels = deficits[:, ends - 1].argmax(axis=0)
        starts = backpointers[labels, ends - 1]
        spans.append(np.stack([starts, ends, labels]))
        ends = starts[~is_boundary[starts]]
    spans = np.concatenate(spans, axis=1)
    return tuple(spans[:, np.argsort(spans[0])])


def _compute_score_deficits(
    scores: np.ndarray, is_boundary: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the best path score ending at each label and item, relative to that item's maximum.

    The recurrence is sequential, so items are split into lanes that are processed in parallel, each
    from a guessed initial state. A lane is recomputed whenever the previous lane's final state
    differs from that guess. Switching labels caps any deficit at the penalty, so lanes soon become
    independent of their initial state and converge in a few passes.
    """
    num_items, num_labels = scores.shape
    padding = -num_items % _LANE_LENGTH
    lane_scores = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(-1, _LANE_LENGTH, num_labels)
        .transpose(1, 2, 0)
    )
    floors = np.pad(np.where(is_boundary, 0, -penalty), (0, padding)).astype(
        scores.dtype
    )
    floors = floors.reshape(-1, _LANE_LENGTH).T
    result = np.empty(lane_scores.shape, scores.dtype)
    initial_states = np.zeros(lane_scores.shape[1:], scores.dtype)
    active_lanes = np.arange(lane_scores.shape[2])
    while len(active_lanes):
        state = initial_states[:, active_lanes]
        states = lane_scores.take(active_lanes, axis=2)
        for next_state, floor in zip(
            states, floors.take(active_lanes, axis=1), strict=True
        ):
            next_state += np.maximum(state, floor)
            next_state -= next_state.max(axis=0)
            state = next_state
        result[:, :, active_lanes] = states
        final_states = result[-1, :, :-1]
        active_lanes = (
            np.flatnonzero((final_states != initial_states[:, 1:]).any(axis=0)) + 1
        )
        initial_states[:, 1:] = final_states
    return result.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_items]
