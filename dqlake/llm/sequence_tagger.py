"""A small character tagger in numpy: bidirectional LSTM with a CRF over its tags."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Characters below 128 are inputs of their own; the others share one, and padding has one.
OTHER, PADDING, INPUTS = 128, 129, 130
UNITS = 8


def inputs_of(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.minimum(codes, OTHER).astype(np.uint8)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class SequenceTagger:
    """Tag 0 stands for plain text. Arrays hold features first, then windows, so that each feature is contiguous."""

    def __init__(self, tags: int, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        self.weights = {"moves": np.zeros((tags, tags)), "out": draw.normal(0, 0.3, (tags, 2 * UNITS)), "bias": np.zeros(tags)}
        for way in ("ahead", "back"):
            self.weights[f"{way}_letters"] = draw.normal(0, 0.5, (INPUTS, UNITS))
            self.weights[f"{way}_letters"][:, 0] = 1  # serves as the bias
            self.weights[f"{way}_gates"] = draw.normal(0, 0.3, (4 * UNITS, 2 * UNITS))
            self.weights[f"{way}_gates"][UNITS : 2 * UNITS, UNITS] += 1  # remember at first
        self.weights["bias"][0] = 2.0
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _states(self, x: np.ndarray, way: str, keep: list | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Each step and its hidden state in one direction. Gates lie in the order in, forget, out, candidate."""
        letters, half = self.weights[f"{way}_letters"], np.float32(0.5)
        gates = self.weights[f"{way}_gates"].copy()
        gates[: 3 * UNITS] *= half  # a sigmoid is a tanh of half its input
        given = np.zeros((2 * UNITS, x.shape[1]), dtype=np.float32)
        h, c = given[:UNITS], np.zeros((UNITS, x.shape[1]), dtype=np.float32)
        z = np.empty((4 * UNITS, x.shape[1]), dtype=np.float32)
        for t in range(len(x)) if way == "ahead" else reversed(range(len(x))):
            given[UNITS:] = letters.take(x[t], axis=0).T
            before = (given.copy(), c.copy()) if keep is not None else ()
            np.tanh(np.matmul(gates, given, out=z), out=z)
            z[: 3 * UNITS] *= half
            z[: 3 * UNITS] += half
            c *= z[UNITS : 2 * UNITS]
            c += z[:UNITS] * z[3 * UNITS :]
            np.tanh(c, out=h)
            if keep is not None:
                keep.append((t, *before, z.copy(), h.copy()))
            h *= z[2 * UNITS : 3 * UNITS]
            yield t, h

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Scores by tag, time and window."""
        out = self.weights["out"]
        found = np.empty((len(out), *x.shape), dtype=np.float32)
        for t, h in self._states(x, "ahead"):
            found[:, t] = out[:, :UNITS] @ h
        for t, h in self._states(x, "back"):
            found[:, t] += out[:, UNITS:] @ h
        found += self.weights["bias"][:, None, None]
        return found

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log likelihood of the tags ``y``."""
        w, steps, many = self.weights, len(x), x.shape[1]
        kept: dict[str, list] = {"ahead": [], "back": []}
        both = np.empty((steps, 2 * UNITS, many), dtype=np.float32)
        for k, way in enumerate(kept):
            for t, h in self._states(x, way, kept[way]):
                both[t, k * UNITS : (k + 1) * UNITS] = h
        given = (w["out"] @ both).transpose(0, 2, 1) + w["bias"]
        ahead, back = np.empty_like(given), np.zeros_like(given)
        ahead[0] = given[0]
        for t in range(1, steps):
            ahead[t] = given[t] + _log_sum(ahead[t - 1][:, :, None] + w["moves"], 1)
        for t in reversed(range(steps - 1)):
            back[t] = _log_sum(w["moves"] + (given[t + 1] + back[t + 1])[:, None, :], 2)
        whole = _log_sum(ahead[-1], 1)
        error = np.exp(ahead + back - whole[None, :, None])
        pair = ahead[:-1, :, :, None] + w["moves"] + (given[1:] + back[1:])[:, :, None, :] - whole[None, :, None, None]
        moves = np.exp(pair).sum(axis=(0, 1))
        np.subtract.at(moves, (y[:-1].ravel(), y[1:].ravel()), 1)
        np.subtract.at(error, (np.arange(steps)[:, None], np.arange(many)[None, :], y), 1)
        slopes = {"moves": moves, "out": np.einsum("tbk,thb->kh", error, both, optimize=True), "bias": error.sum(axis=(0, 1))}
        for k, way in enumerate(kept):
            arriving = w["out"][:, k * UNITS : (k + 1) * UNITS].T @ error.transpose(0, 2, 1)
            letters, gates = np.zeros_like(w[f"{way}_letters"]), np.zeros_like(w[f"{way}_gates"])
            dh, dc = np.zeros((UNITS, many), np.float32), np.zeros((UNITS, many), np.float32)
            for t, entered, c, z, bent in reversed(kept[way]):
                i, f, o, candidate = z[:UNITS], z[UNITS : 2 * UNITS], z[2 * UNITS : 3 * UNITS], z[3 * UNITS :]
                dh = dh + arriving[t]
                dc = dc + dh * o * (1 - bent**2)
                dz = np.concatenate([dc * candidate * i * (1 - i), dc * c * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - candidate**2)])
                gates += dz @ entered.T
                into = w[f"{way}_gates"].T @ dz
                np.add.at(letters, x[t], into[UNITS:].T)
                dh, dc = into[:UNITS], dc * f
            slopes[f"{way}_letters"], slopes[f"{way}_gates"] = letters, gates
        return {name: slope / many for name, slope in slopes.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int, batch: int = 64, rate: float = 0.02, seed: int = 7) -> None:
        """Adam over random batches of labelled windows."""
        draw = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for n in range(1, steps + 1):
            at = draw.integers(0, x.shape[1], batch)
            now = rate * min(1.0, 2 * (1 - (n - 1) / steps))
            for k, slope in self._gradients(x[:, at], y[:, at]).items():
                slope = np.clip(slope, -5, 5).astype(np.float32)
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                self.weights[k] -= np.float32(now) * first[k] / (1 - 0.9**n) / (np.sqrt(second[k] / (1 - 0.99**n)) + 1e-8)

    def decode(self, given: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The windows that may hold a tag other than 0, and the best tags of each.

        A window is left out only where no tag can outweigh plain text at any place, whatever the moves add.
        """
        moves = self.weights["moves"]
        lift = 2 * max(0.0, float(moves.max() - moves[0, 0]))
        some = np.flatnonzero((given[1:].max(axis=0) - given[0]).max(axis=0) + lift > 0)
        given = np.ascontiguousarray(given[:, :, some].transpose(1, 2, 0))
        best, origin = given[0], np.zeros(given.shape, dtype=np.int8)
        for t in range(1, len(given)):
            reach = best[:, :, None] + moves
            origin[t] = reach.argmax(axis=1)
            best = reach.max(axis=1) + given[t]
        tags = np.zeros(given.shape[:2], dtype=np.int8)
        tags[-1] = best.argmax(axis=1)
        for t in reversed(range(1, len(given))):
            tags[t - 1] = np.take_along_axis(origin[t], tags[t][:, None].astype(np.int64), axis=1)[:, 0]
        return some, tags
