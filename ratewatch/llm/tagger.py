"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

WINDOW = 64
HIDDEN = 16
# Characters are read by code up to 127; all others share one code for letters and one for the rest.
CODES = 130


def character_codes(text: str) -> np.ndarray:
    """Input codes of a text's characters, one per code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(points < 128, points, 128 + (points >= 0x2000)).astype(np.int16)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Tagger:
    """Tags windows of characters; 0 is the tag for text outside any span."""

    def __init__(self, tags: int, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        h = HIDDEN
        self.tags = tags
        self.weights = {
            **{f"in{d}": rng.normal(0, 0.3, (CODES, 4 * h)) for d in (0, 1)},
            **{f"back{d}": rng.normal(0, 1 / np.sqrt(h), (h, 4 * h)) for d in (0, 1)},
            "out": rng.normal(0, 0.3, (2 * h, tags)), "bias": np.zeros(tags), "next": np.zeros((tags, tags))}
        for d in (0, 1):
            self.weights[f"in{d}"][:, h:2 * h] += 1  # forget gates start open
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, codes: np.ndarray, d: int, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction, by position, window and unit."""
        n, length = codes.shape
        inputs, back = self.weights[f"in{d}"], self.weights[f"back{d}"]
        h, c = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
        states = np.empty((length, n, HIDDEN), np.float32)
        for t in range(length) if d == 0 else reversed(range(length)):
            gates = inputs[codes[:, t]] + h @ back
            sig, new = _sigmoid(gates[:, :3 * HIDDEN]), np.tanh(gates[:, 3 * HIDDEN:])
            i, f, o = sig[:, :HIDDEN], sig[:, HIDDEN:2 * HIDDEN], sig[:, 2 * HIDDEN:]
            old, before = c, h
            c = f * c + i * new
            tanh = np.tanh(c)
            h = states[t] = o * tanh
            if keep is not None:
                keep.append((t, i, f, o, new, old, tanh, before))
        return states

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Score of every tag, by position, window and tag."""
        states = np.concatenate([self._read(codes, 0), self._read(codes, 1)], axis=2)
        return states @ self.weights["out"] + self.weights["bias"]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window under the CRF."""
        scores, follow = self.scores(codes), self.weights["next"]
        best, choices = scores[0], []
        for score in scores[1:]:
            paths = best[:, :, None] + follow
            choices.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + score
        tags = [best.argmax(axis=1)]
        for choice in reversed(choices):
            tags.append(np.take_along_axis(choice, tags[-1][:, None], axis=1)[:, 0])
        return np.stack(tags[::-1], axis=1)

    def _crf_gradient(self, scores: np.ndarray, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the negative log-likelihood for the scores and the transitions."""
        length, n, tags = scores.shape
        follow = np.exp(self.weights["next"])
        emit = np.exp(scores - scores.max(axis=2, keepdims=True))
        forward, backward = np.empty_like(emit), np.empty_like(emit)
        forward[0] = emit[0] / emit[0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            a = (forward[t - 1] @ follow) * emit[t]
            forward[t] = a / a.sum(axis=1, keepdims=True)
        backward[-1] = 1
        for t in range(length - 2, -1, -1):
            b = (backward[t + 1] * emit[t + 1]) @ follow.T
            backward[t] = b / b.sum(axis=1, keepdims=True)
        share = forward * backward
        share /= share.sum(axis=2, keepdims=True)
        pairs = forward[:-1, :, :, None] * follow * (emit[1:] * backward[1:])[:, :, None, :]
        pairs = (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
        share[np.arange(length)[:, None], np.arange(n), gold.T] -= 1
        np.subtract.at(pairs, (gold[:, :-1].ravel(), gold[:, 1:].ravel()), 1)
        return share / n, pairs / n

    def gradient(self, codes: np.ndarray, gold: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss over windows with known tags."""
        kept: tuple[list, list] = ([], [])
        states = np.concatenate([self._read(codes, d, kept[d]) for d in (0, 1)], axis=2)
        score, follow = self._crf_gradient(states @ self.weights["out"] + self.weights["bias"], gold)
        made = {"out": np.einsum("tnh,tnk->hk", states, score), "bias": score.sum(axis=(0, 1)), "next": follow}
        above = score @ self.weights["out"].T
        for d in (0, 1):
            back = self.weights[f"back{d}"]
            own_in, own_back = np.zeros_like(self.weights[f"in{d}"]), np.zeros_like(back)
            dh, dc = np.zeros((len(codes), HIDDEN), np.float32), np.zeros((len(codes), HIDDEN), np.float32)
            for t, i, f, o, new, old, tanh, before in reversed(kept[d]):
                dh = dh + above[t, :, d * HIDDEN:(d + 1) * HIDDEN]
                dc = dc + dh * o * (1 - tanh ** 2)
                gates = np.concatenate([dc * new * i * (1 - i), dc * old * f * (1 - f), dh * tanh * o * (1 - o),
                                        dc * i * (1 - new ** 2)], axis=1)
                np.add.at(own_in, codes[:, t], gates)
                own_back += before.T @ gates
                dh, dc = gates @ back.T, dc * f
            made[f"in{d}"], made[f"back{d}"] = own_in, own_back
        return made

    def fit(self, codes: np.ndarray, gold: np.ndarray, steps: int, batch: int = 64, rate: float = 0.02) -> None:
        """Train with Adam on random batches of labelled windows."""
        rng = np.random.default_rng(5)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            own = rng.integers(0, len(codes), batch)
            slow = rate * min(1, 2 * (1 - step / (steps + 1)))
            for name, grad in self.gradient(codes[own], gold[own]).items():
                grad = np.clip(grad, -1, 1)
                mean[name] = 0.9 * mean[name] + 0.1 * grad
                square[name] = 0.99 * square[name] + 0.01 * grad ** 2
                self.weights[name] -= slow * (mean[name] / (1 - 0.9 ** step)
                                              / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
