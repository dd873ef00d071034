"""A character tagger: a bidirectional LSTM with CRF transitions, in numpy.

All steps work on many windows of text at once, one character of each per step. Where an LSTM commonly
has tanh, x / (1 + |x|) stands here: numpy computes it several times faster, and it learns as well. Tag 0 is plain text;
the others mark what a character is part of. A tag may begin after plain text and end in it, but does
not change into another one.
"""

from __future__ import annotations

import numpy as np

#: Characters: ASCII codes, one symbol for all others, and one for places after the end of a text.
OTHER, PAD, SYMBOLS = 128, 129, 130
FORBIDDEN = np.float32(-1e4)


def _squash(x: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Between -1 and 1; its slope is (1 - |result|)**2."""
    below = np.abs(x)
    below += 1
    return np.divide(x, below, out=out)


class Tagger:
    """Parameters by name; `step` is 1 for the direction from left to right and -1 for the other."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 0):
        pick = np.random.default_rng(seed)
        self.tags, self.hidden = tags, hidden
        self.weights = {"bias": np.zeros(tags), "change": np.zeros((tags, tags))}
        for step in (1, -1):
            self.weights[f"symbols{step}"] = pick.normal(0, 0.5, (4, SYMBOLS, hidden))
            self.weights[f"recur{step}"] = pick.normal(0, 1 / np.sqrt(hidden), (4, hidden, hidden))
            self.weights[f"out{step}"] = pick.normal(0, 0.3, (hidden, tags))
            self.weights[f"symbols{step}"][1] += 1  # remember at first
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        kinds = np.arange(tags)
        self.allowed = (kinds[:, None] == kinds) | (kinds[:, None] == 0) | (kinds == 0)

    def _changes(self) -> np.ndarray:
        return np.where(self.allowed, self.weights["change"], FORBIDDEN)

    def scores(self, windows: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Score of each tag, by character place, window and tag; `windows` has a row per place.

        Places after the end are plain text and leave no trace, so any number of them gives the same.
        """
        length, count = windows.shape
        h = self.hidden
        out = np.empty((length, count, self.tags), np.float32)
        out[:] = self.weights["bias"]
        for step in (1, -1):
            symbols, recur, last = (self.weights[f"{n}{step}"] for n in ("symbols", "recur", "out"))
            state = np.zeros((count, h), np.float32)
            memory = np.zeros((count, h), np.float32)
            kept = []
            for t in range(length)[::step]:
                gates = symbols.take(windows[t], 1)  # in, keep, out, and what comes in
                gates += state @ recur
                _squash(gates, gates)
                gates[:3] *= 0.5
                gates[:3] += 0.5
                before = memory
                memory = gates[1] * before
                memory += gates[0] * gates[3]
                squashed = _squash(memory)
                if trace is not None:
                    kept.append((t, gates, before, squashed, state))
                state = gates[2] * squashed
                out[t] += state @ last
                after = windows[t] == PAD
                if after.any():
                    state[after] = memory[after] = 0
                    out[t, after] = FORBIDDEN
                    out[t, after, 0] = 0
            if trace is not None:
                trace[step] = kept
        return out

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best sequence of tags of each window (Viterbi), by place and window."""
        scores, change = self.scores(windows), self._changes()
        length, count = windows.shape
        came_in = np.zeros((length, self.tags - 1, count), bool)
        came_from = np.zeros((length, count), np.uint8)
        best = np.ascontiguousarray(scores[0].T)
        stay, enter = np.diag(change)[1:, None], change[0, 1:, None]
        for t in range(1, length):
            inside, fresh = best[1:] + stay, best[0] + enter
            came_in[t] = fresh > inside
            leave = best + change[:, :1]
            came_from[t] = leave.argmax(0)
            best = np.vstack([leave.max(0)[None], np.maximum(inside, fresh)])
            best += scores[t].T
        tags = np.zeros((length, count), np.uint8)
        tags[-1] = best.argmax(0)
        every = np.arange(count)
        for t in range(length - 1, 0, -1):
            now = tags[t]
            fresh = came_in[t][np.maximum(now, 1) - 1, every]
            tags[t - 1] = np.where(now == 0, came_from[t], np.where(fresh, 0, now))
        return tags

    def loss(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the tags per window, and its gradient by parameter."""
        trace: dict[int, list] = {}
        scores, change = self.scores(windows, trace), self._changes()
        length, count = windows.shape
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + change, 1)
        for t in range(length - 2, -1, -1):
            back[t] = _log_sum((back[t + 1] + scores[t + 1])[:, None, :] + change, 2)
        total = _log_sum(ahead[-1], 1)
        places, every = np.arange(length)[:, None], np.arange(count)
        wanted = scores[places, every, tags].sum(0) + change[tags[:-1], tags[1:]].sum(0)
        slope = np.exp(ahead + back - total[:, None])
        slope[places, every, tags] -= 1
        slope /= count
        pairs = ahead[:-1, :, :, None] + change + (back + scores)[1:, :, None, :] - total[:, None, None]
        grown = np.exp(pairs).sum((0, 1))
        np.add.at(grown, (tags[:-1], tags[1:]), -1)
        gradient = {"bias": slope.sum((0, 1)), "change": np.where(self.allowed, grown / count, 0)}
        for step, kept in trace.items():
            self._back_through(step, kept, windows, slope, gradient)
        return float((total - wanted).mean()), gradient

    def _back_through(self, step: int, kept: list, windows: np.ndarray, slope: np.ndarray, gradient: dict) -> None:
        """Add one direction's gradients, from its last step to its first."""
        recur, last = self.weights[f"recur{step}"], self.weights[f"out{step}"]
        found = {n: np.zeros_like(self.weights[f"{n}{step}"]) for n in ("symbols", "recur", "out")}
        d_state = d_memory = np.zeros((windows.shape[1], self.hidden), np.float32)
        for t, gates, before, squashed, state in reversed(kept):
            i, f, o, g = gates
            after = windows[t] == PAD
            if after.any():
                d_state, d_memory = (np.where(after[:, None], 0, d) for d in (d_state, d_memory))
            found["out"] += (o * squashed).T @ slope[t]
            d_state = d_state + slope[t] @ last.T
            d_memory = d_memory + d_state * o * (1 - np.abs(squashed)) ** 2
            d_gates = np.stack([d_memory * g, d_memory * before, d_state * squashed, d_memory * i])
            d_gates[:3] *= 0.5 * (1 - np.abs(2 * gates[:3] - 1)) ** 2
            d_gates[3] *= (1 - np.abs(g)) ** 2
            found["recur"] += state.T @ d_gates
            np.add.at(found["symbols"], (slice(None), windows[t]), d_gates)
            d_state = (d_gates @ recur.transpose(0, 2, 1)).sum(0)
            d_memory = d_memory * f
        gradient.update({f"{n}{step}": v for n, v in found.items()})

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int, batch: int = 96, rate: float = 0.02) -> None:
        """Adam on random batches; `windows` and `tags` have a row per place."""
        pick = np.random.default_rng(1)
        mean, spread = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for n in range(1, steps + 1 if windows.shape[1] else 1):
            some = pick.integers(0, windows.shape[1], batch)
            _, gradient = self.loss(windows[:, some], tags[:, some])
            size = np.sqrt(sum(float((g**2).sum()) for g in gradient.values()))
            now = rate * min(1.0, 2 * (1 - n / (steps + 1)))
            for name, g in gradient.items():
                g = g * min(1.0, 5 / max(size, 1e-9))
                mean[name] = 0.9 * mean[name] + 0.1 * g
                spread[name] = 0.99 * spread[name] + 0.01 * g**2
                step = mean[name] / (1 - 0.9**n) / (np.sqrt(spread[name] / (1 - 0.99**n)) + 1e-8)
                self.weights[name] = (self.weights[name] - now * step).astype(np.float32)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)
