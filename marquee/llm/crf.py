"""A two-state linear-chain conditional random field over many token sequences at once.

All sequences lie end to end in one chain; the step into a sequence's first token forgets
everything before it. The chain is cut into equal blocks, and numpy takes the same step in all
blocks together: first for each block's product of step matrices, then for the exact messages.
"""

from __future__ import annotations

import numpy as np

_STEPS = 256


class Chain:
    """Transition weights `[from, to]` and start weights of the states 0 and 1 (logarithms).
    State 1 also gets each token's own weight."""

    def __init__(self) -> None:
        self.moves = np.array([[0.0, -2.0], [-1.0, 0.0]])
        self.start = np.array([0.0, -2.0])

    def _steps(self, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Step matrices as [from 0 to 0, 0 to 1, 1 to 0, 1 to 1] by token."""
        own = np.exp(np.clip(weights, -30, 30))
        moves, start = np.exp(self.moves), np.exp(self.start)
        out = np.empty((4, len(weights)))
        for i in (0, 1):
            for j in (0, 1):
                out[2 * i + j] = np.where(first, start[j], moves[i, j])
        out[1::2] *= own
        return out

    def messages(self, weights: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Step matrices, and forward and backward messages as [state, token]; the two states
        of a message sum to one."""
        n = len(weights)
        steps = self._steps(weights, first)
        blocks = -(-n // _STEPS)
        padded = np.zeros((4, blocks * _STEPS))
        padded[0::3] = 1.0
        padded[:, :n] = steps
        cut = padded.reshape(4, blocks, _STEPS).swapaxes(1, 2)
        forward = _scan(np.ascontiguousarray(cut)).swapaxes(1, 2).reshape(2, -1)[:, :n]
        back = _scan(np.ascontiguousarray(cut[[0, 2, 1, 3], ::-1, ::-1]))
        back = back[:, ::-1, ::-1].swapaxes(1, 2).reshape(2, -1)
        # What leaves a step backwards is the message at the token before it.
        backward = np.full((2, n), 0.5)
        backward[:, :-1] = back[:, 1:n]
        return steps, forward, backward

    def marginals(self, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of state 1 at each token."""
        _, forward, backward = self.messages(weights, first)
        both = forward * backward
        return both[1] / both.sum(axis=0)

    def expected_moves(self, weights: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Marginals, expected transitions [from, to] and expected start states."""
        steps, forward, backward = self.messages(weights, first)
        both = forward * backward
        marginal = both / both.sum(axis=0)
        pairs = steps[:, 1:]
        for i in (0, 1):
            for j in (0, 1):
                pairs[2 * i + j] *= forward[i, :-1]
                pairs[2 * i + j] *= backward[j, 1:]
        inside = ~first[1:] / pairs.sum(axis=0)
        return marginal[1], (pairs @ inside).reshape(2, 2), marginal[:, first].sum(axis=1)


def _scan(cut: np.ndarray) -> np.ndarray:
    """Messages [state, step, block] after every step; `cut` is [matrix entry, step, block]."""
    _, steps, blocks = cut.shape
    a, b, c, d = np.ones(blocks), np.zeros(blocks), np.zeros(blocks), np.ones(blocks)
    for t in range(steps):
        p, q, r, s = cut[:, t]
        a, b, c, d = a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s
        scale = 1 / (a + b + c + d)
        a, b, c, d = a * scale, b * scale, c * scale, d * scale
    entry = np.full((2, blocks), 0.5)
    for k, (p, q, r, s) in enumerate(zip(a[:-1].tolist(), b.tolist(), c.tolist(), d.tolist()), 1):
        x, y = entry[:, k - 1].tolist()
        x, y = x * p + y * r, x * q + y * s
        entry[:, k] = x / (x + y), y / (x + y)
    out = np.empty((2, steps, blocks))
    x, y = entry
    for t in range(steps):
        p, q, r, s = cut[:, t]
        x, y = x * p + y * r, x * q + y * s
        scale = 1 / (x + y)
        x, y = x * scale, y * scale
        out[0, t], out[1, t] = x, y
    return out
