"""A small character tagger in numpy: a bidirectional LSTM under a CRF layer.

Characters are code points below 127; all others share one symbol, and 0 pads
short texts.  Arrays run over places first and texts second, so that one step
of the LSTM handles the same place of many texts at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SYMBOLS = 128


def symbols(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), SYMBOLS - 1).astype(np.uint8)


def lstm(inputs: np.ndarray, weights: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Outputs, cells and gates of every place.  Sigmoids are taken as tanh of half the argument."""
    steps, size, width = *ids.shape, weights.shape[0]
    half = np.repeat(np.array([0.5, 0.5, 0.5, 1], np.float32), width)
    ids = ids.astype(np.intp)
    inputs, weights = inputs * half, weights * half
    h = c = np.zeros((size, width), np.float32)
    outputs, cells, gates = (np.empty((steps, size, n * width), np.float32) for n in (1, 1, 4))
    for t in range(steps):
        z = np.tanh(inputs.take(ids[t], axis=0) + h @ weights, out=gates[t])
        z[:, : 3 * width] = z[:, : 3 * width] * 0.5 + 0.5
        c = z[:, width : 2 * width] * c + z[:, :width] * z[:, 3 * width :]
        h = z[:, 2 * width : 3 * width] * np.tanh(c)
        outputs[t], cells[t] = h, c
    return outputs, cells, gates


def lstm_gradients(weights: np.ndarray, ids: np.ndarray, state: tuple[np.ndarray, ...], slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and of the weights, from those of the outputs (``slopes``)."""
    outputs, cells, gates = state
    steps, size, width = outputs.shape
    dz = np.empty_like(gates)
    dh = dc = np.zeros((size, width), np.float32)
    for t in range(steps - 1, -1, -1):
        i, f, o, g = (gates[t][:, k * width : (k + 1) * width] for k in range(4))
        before = cells[t - 1] if t else np.zeros_like(dc)
        dh = dh + slopes[t]
        bent = np.tanh(cells[t])
        dc = dc + dh * o * (1 - bent**2)
        dz[t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        dh, dc = dz[t] @ weights.T, dc * f
    chosen = np.zeros((steps * size, SYMBOLS), np.float32)
    chosen[np.arange(steps * size), ids.reshape(-1)] = 1
    return chosen.T @ dz.reshape(steps * size, -1), outputs[:-1].reshape(-1, width).T @ dz[1:].reshape(-1, 4 * width)


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def lstm_scores(inputs: np.ndarray, weights: np.ndarray, ids: np.ndarray, out: np.ndarray, scores: np.ndarray, back: bool = False) -> None:
    """Add the outputs of an LSTM, times ``out``, to the scores of each place (places, tags, texts); keeps no states."""
    size, width = ids.shape[1], weights.shape[0]
    half = np.repeat(np.array([0.5, 0.5, 0.5, 1], np.float32), width)
    inputs, weights, out = inputs * half, (weights * half), np.ascontiguousarray(out.T)
    h, c, z, mixed = (np.zeros((size, n * width), np.float32) for n in (1, 1, 4, 4))
    for t in range(len(ids) - 1, -1, -1) if back else range(len(ids)):
        np.take(inputs, ids[t], axis=0, out=z, mode="clip")
        z += np.matmul(h, weights, out=mixed)
        np.tanh(z, out=z)
        gates = z[:, : 3 * width]
        gates *= 0.5
        gates += 0.5
        c *= z[:, width : 2 * width]
        c += z[:, :width] * z[:, 3 * width :]
        np.multiply(np.tanh(c), z[:, 2 * width : 3 * width], out=h)
        scores[t] += out @ h.T


class Tagger:
    """Tags each character of a text; train with ``fit``."""

    def __init__(self, tags: int, width: int = 10, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0] if shape[0] < SYMBOLS else 4)).astype(np.float32)
        self.tags = tags
        self.weights = {
            "in forward": draw(SYMBOLS, 4 * width), "forward": draw(width, 4 * width),
            "in backward": draw(SYMBOLS, 4 * width), "backward": draw(width, 4 * width),
            "out": draw(2 * width, tags), "bias": np.zeros(tags, np.float32), "moves": np.zeros((tags, tags), np.float32),
        }

    def scores(self, ids: np.ndarray) -> tuple[np.ndarray, tuple, tuple]:
        """Score of each tag at each place, with the states of both directions."""
        w = self.weights
        ahead = lstm(w["in forward"], w["forward"], ids)
        back = lstm(w["in backward"], w["backward"], ids[::-1])
        width = ahead[0].shape[2]
        return ahead[0] @ w["out"][:width] + back[0][::-1] @ w["out"][width:] + w["bias"], ahead, back

    def gradients(self, ids: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss (negative log-likelihood of the tags) and the gradient of every weight."""
        w = self.weights
        scores, ahead, back = self.scores(ids)
        steps, size, _ = scores.shape
        left, right = np.empty_like(scores), np.zeros_like(scores)
        left[0] = scores[0]
        for t in range(1, steps):
            left[t] = scores[t] + log_sum(left[t - 1][:, :, None] + w["moves"], 1)
        for t in range(steps - 2, -1, -1):
            right[t] = log_sum(w["moves"] + (scores[t + 1] + right[t + 1])[:, None, :], 2)
        total = log_sum(left[-1], 1)
        known = np.eye(self.tags, dtype=np.float32)[tags]
        d = (np.exp(left + right - total[None, :, None]) - known) / size
        pairs = np.exp(left[:-1, :, :, None] + w["moves"] + (scores[1:] + right[1:])[:, :, None, :] - total[None, :, None, None])
        seen = np.einsum("tbi,tbj->ij", known[:-1], known[1:])
        loss = (total.sum() - (scores * known).sum() - (seen * w["moves"]).sum()) / size
        width = ahead[0].shape[2]
        found = {"bias": d.sum(axis=(0, 1)), "moves": (pairs.sum(axis=(0, 1)) - seen) / size}
        flat = d.reshape(-1, self.tags)
        found["out"] = np.concatenate([ahead[0].reshape(-1, width).T @ flat, back[0][::-1].reshape(-1, width).T @ flat])
        found["in forward"], found["forward"] = lstm_gradients(w["forward"], ids, ahead, d @ w["out"][:width].T)
        found["in backward"], found["backward"] = lstm_gradients(w["backward"], ids[::-1], back, (d @ w["out"][width:].T)[::-1])
        return float(loss), found

    def fit(self, texts: Sequence[np.ndarray], tags: Sequence[np.ndarray], epochs: int = 12, batch: int = 64, rate: float = 0.02, seed: int = 0) -> float:
        """Train on texts (as ``symbols``) and the tag of each character; returns the last epoch's mean loss."""
        steps = max(map(len, texts))
        ids, known = np.zeros((2, steps, len(texts)), np.uint8)
        for k, (text, tag) in enumerate(zip(texts, tags)):
            ids[: len(text), k], known[: len(text), k] = text, tag
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        done, updates = 0.0, epochs * -(-len(texts) // batch)
        step = 0
        for _ in range(epochs):
            losses = []
            order = rng.permutation(len(texts))
            for at in range(0, len(texts), batch):
                some = order[at : at + batch]
                loss, found = self.gradients(ids[:, some], known[:, some])
                losses.append(loss)
                step += 1
                size = np.sqrt(sum((g**2).sum() for g in found.values()))
                for k, g in found.items():
                    g = g / max(1.0, size / 5)
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g**2 - square[k])
                    slowed = rate * (1 - step / (updates + 1))
                    self.weights[k] = (self.weights[k] - slowed * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
            done = float(np.mean(losses))
        return done

    def best_tags(self, ids: np.ndarray) -> np.ndarray:
        """The likeliest sequence of tags of every text (Viterbi)."""
        w, moves = self.weights, self.weights["moves"]
        places = ids.astype(np.intp)
        scores = np.empty((len(ids), self.tags, ids.shape[1]), np.float32)
        scores[:] = w["bias"][:, None]
        width = len(w["forward"])
        lstm_scores(w["in forward"], w["forward"], places, w["out"][:width], scores)
        lstm_scores(w["in backward"], w["backward"], places, w["out"][width:], scores, back=True)
        for t in range(1, len(scores)):  # from here on, the best score of any path to each tag
            scores[t] += (scores[t - 1][:, None] + moves[:, :, None]).max(axis=0)
        tags = np.empty(ids.shape, np.uint8)
        tags[-1] = scores[-1].argmax(axis=0)
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = (scores[t - 1] + moves[:, tags[t]]).argmax(axis=0)
        return tags

    def tag_texts(self, ids: np.ndarray, ends: np.ndarray, signs: np.ndarray, window: int = 256, margin: int = 32, together: int = 1024) -> np.ndarray:
        """Tags of whole texts of any length; text k ends before ``ends[k]`` in ``ids``.

        ``signs`` marks the characters without which nothing can be found: a
        window that holds none of them needs no decoding and gets tag 0.

        Texts are cut into windows that overlap by ``2 * margin``.  Where two
        of them cover a character, the one that sees more text on both sides
        decides, so tags run on across windows.
        """
        tags = np.zeros(len(ids), np.uint8)
        begins = np.append(0, ends[:-1])
        length = ends - begins
        step = window - 2 * margin
        count = np.where(length > 0, 1 + np.maximum(0, -(-(length - window) // step)), 0)
        text = np.repeat(np.arange(len(ends)), count)
        number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        first, last = number == 0, number == count[text] - 1
        # The last window ends where its text does.
        start = np.where(last, np.maximum(ends[text] - window, begins[text]), begins[text] + number * step)
        until = np.where(last, ends[text], start + window - margin)
        since = np.where(first, start, np.append(0, until[:-1]))
        padded = np.append(ids, np.zeros(window, np.uint8))
        before = np.append(0, np.cumsum(signs))
        some = before[np.minimum(start + window, ends[text])] > before[start]
        start, since, until, text = start[some], since[some], until[some], text[some]
        for at in range(0, len(text), together):
            some = slice(at, at + together)
            places = start[some] + np.arange(window)[:, None]
            inside = places < ends[text[some]]
            found = self.best_tags(np.where(inside, padded[places], 0).astype(np.uint8))
            own = (places >= since[some]) & (places < until[some])
            tags[places[own]] = found[own]
        return tags
