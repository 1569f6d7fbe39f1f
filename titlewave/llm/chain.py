"""Exact best paths through long chains of states, computed in blocks (Viterbi).

All chains of a batch lie end to end. The chain is cut into equal blocks that
advance together, one position per step; the blocks are then joined by the best
score between each pair of entry and exit states. The result equals the plain
recursion, but the number of array operations depends on the block width alone.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: step(scores before by state, whether a chain begins here, trace) -> (best scores after, state each came from)
Step = Callable[[np.ndarray, np.ndarray, bool], tuple[np.ndarray, np.ndarray | None]]


def switch_cost(cost: float) -> Step:
    """Staying in a state is free and any switch costs the same."""

    def step(before: np.ndarray, begins: np.ndarray, trace: bool) -> tuple[np.ndarray, np.ndarray | None]:
        moved = before.max(0) - np.where(begins, np.float32(0), np.float32(cost))
        after = np.maximum(before, moved)
        if not trace:
            return after, None
        top = before.argmax(0)
        return after, np.where(before >= moved, np.arange(len(before))[:, None], top)

    return step


def transitions(matrix: np.ndarray) -> Step:
    """``matrix[i, j]`` is the score of moving from state i to state j."""
    moves = matrix.astype(np.float32)

    def step(before: np.ndarray, begins: np.ndarray, trace: bool) -> tuple[np.ndarray, np.ndarray | None]:
        counts = np.where(begins, np.float32(0), np.float32(1))
        options = [np.stack([row + counts * move for row, move in zip(before, column)]) for column in moves.T]
        after = np.stack([option.max(0) for option in options])
        return after, np.stack([option.argmax(0) for option in options]) if trace else None

    return step


def best_path(scores: np.ndarray, begins: np.ndarray, step: Step, width: int = 128) -> np.ndarray:
    """The state at each position on the best path.

    ``scores`` holds one row per position and one column per state; ``begins``
    marks the first position of each chain, where no move is scored.
    """
    n, k = scores.shape
    if not n:
        return np.empty(0, np.int64)
    width = max(1, min(width, round(n**0.5)))
    blocks = -(-n // width)
    pad = blocks * width - n
    # (position in block, state, block): every operation runs along the blocks
    scores = np.concatenate([scores, np.zeros((pad, k))]).astype(np.float32).reshape(blocks, width, k)
    scores = np.ascontiguousarray(scores.transpose(1, 2, 0))
    begins = np.ascontiguousarray(np.concatenate([begins, np.ones(pad, bool)]).reshape(blocks, width).T)

    reach = np.full((k, k, blocks), -1e30, np.float32)  # (exit state, entry state, block)
    reach[range(k), range(k)] = 0
    for i in range(width):
        reach = step(reach, begins[i], False)[0] + scores[i][:, None]

    entry = np.zeros((blocks, k), np.float32)
    now = entry[0]
    for b, across in enumerate(reach.transpose(2, 0, 1).copy()):
        entry[b] = now
        now = (across + now).max(1)
        now = now - now.max()

    origins = np.empty((width, k, blocks), np.uint8 if k < 256 else np.uint32)
    before = np.ascontiguousarray(entry.T)
    for i in range(width):
        before, origins[i] = step(before, begins[i], True)
        before = before + scores[i]

    every = np.arange(blocks)
    came = np.tile(np.arange(k)[:, None], (1, blocks))
    for i in reversed(range(width)):
        came = origins[i][came, every]
    exits, state = [0] * blocks, int(before[:, -1].argmax())
    links = came.T.tolist()
    for b in reversed(range(blocks)):
        exits[b] = state
        state = links[b][state]

    path = np.empty((width, blocks), np.int64)
    at = np.array(exits)
    for i in reversed(range(width)):
        path[i] = at
        at = origins[i][at, every].astype(np.int64)
    return path.T.reshape(-1)[:n]
