"""A character tagger in numpy: bidirectional LSTM with CRF transitions.

Texts are tagged whole, in overlapping windows of fixed length.  Each window
tags the characters in its middle, so every tag is decided with context on both
sides and no two windows decide the same character.  Neighbouring middles are
then joined, so a span may lie across any number of windows.
"""

from __future__ import annotations

import numpy as np

WINDOW, STRIDE = 240, 192
MARGIN = (WINDOW - STRIDE) // 2
HIDDEN, TRAITS = 12, 8
#: Windows tagged at once, few enough to stay in a processor's cache.
WINDOWS_AT_ONCE = 1024
#: Characters the model tells apart: ASCII ones, with all digits alike and no capital letters; other ones; padding.
_CODES = np.arange(130, dtype=np.uint8)
_CODES[ord("0") : ord("9") + 1] = ord("0")
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
OTHER, PADDING = 128, 129


def char_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return _CODES[np.minimum(points, OTHER)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class CharTagger:
    """Weights by name: ``traits`` of each character, ``in_*``, ``back_*`` and ``bias_*`` of both directions, ``out``, ``out_bias`` and ``move``."""

    def __init__(self, tags: int, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.weights = {"out": draw.normal(0, 0.3, (2 * HIDDEN, tags)), "out_bias": np.zeros(tags), "move": np.zeros((tags, tags))}
        self.weights["traits"] = draw.normal(0, 1, (len(_CODES), TRAITS))
        for way in ("right", "left"):
            self.weights[f"in_{way}"] = draw.normal(0, 0.3, (TRAITS, 4 * HIDDEN))
            self.weights[f"back_{way}"] = draw.normal(0, 0.25, (HIDDEN, 4 * HIDDEN))
            self.weights[f"bias_{way}"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)

    def _read(self, codes: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction over ``codes`` (steps, windows), and what the gradient needs."""
        given = self.weights["traits"][codes] @ self.weights[f"in_{way}"] + self.weights[f"bias_{way}"]
        hidden = cell = np.zeros((codes.shape[1], HIDDEN))
        states, kept = np.empty((*codes.shape, HIDDEN)), []
        for step in range(len(codes)):
            gates = given[step] + hidden @ self.weights[f"back_{way}"]
            opened = _sigmoid(gates[:, : 3 * HIDDEN])
            enter, forget, leave = (opened[:, i * HIDDEN : (i + 1) * HIDDEN] for i in range(3))
            new = np.tanh(gates[:, 3 * HIDDEN :])
            before, cell = cell, forget * cell + enter * new
            shown = np.tanh(cell)
            kept.append((enter, forget, leave, new, before, shown, hidden))
            states[step] = hidden = leave * shown
        return states, kept

    def _learn(self, codes: np.ndarray, way: str, kept: list, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction, from those of its hidden states."""
        back = self.weights[f"back_{way}"]
        slopes = {f"back_{way}": np.zeros_like(back), "traits": np.zeros_like(self.weights["traits"])}
        to_hidden = to_cell = np.zeros((codes.shape[1], HIDDEN))
        all_gates = np.empty((*codes.shape, 4 * HIDDEN))
        for step in range(len(codes) - 1, -1, -1):
            enter, forget, leave, new, before, shown, hidden = kept[step]
            to_hidden = to_hidden + wanted[step]
            to_cell = to_cell + to_hidden * leave * (1 - shown**2)
            gates = np.concatenate(
                [
                    to_cell * new * enter * (1 - enter),
                    to_cell * before * forget * (1 - forget),
                    to_hidden * shown * leave * (1 - leave),
                    to_cell * enter * (1 - new**2),
                ],
                axis=1,
            )
            slopes[f"back_{way}"] += hidden.T @ gates
            all_gates[step] = gates
            to_hidden, to_cell = gates @ back.T, to_cell * forget
        slopes[f"in_{way}"] = np.tensordot(self.weights["traits"][codes], all_gates, axes=([0, 1], [0, 1]))
        np.add.at(slopes["traits"], codes.ravel(), (all_gates @ self.weights[f"in_{way}"].T).reshape(-1, TRAITS))
        slopes[f"bias_{way}"] = all_gates.sum(axis=(0, 1))
        return slopes

    def _scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        right, kept_right = self._read(codes, "right")
        left, kept_left = self._read(codes[::-1], "left")
        both = np.concatenate([right, left[::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["out_bias"], both, kept_right, kept_left

    def _slopes(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Loss and gradients of one batch (steps, windows): the tags' negative log likelihood under the CRF."""
        scores, both, kept_right, kept_left = self._scores(codes)
        move, steps = self.weights["move"], len(codes)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for step in range(1, steps):
            ahead[step] = scores[step] + _log_sum(ahead[step - 1][:, :, None] + move, 1)
        for step in range(steps - 2, -1, -1):
            behind[step] = _log_sum(move + (scores[step + 1] + behind[step + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        share = np.exp(ahead + behind - total[:, None])
        pairs = ahead[:-1, :, :, None] + move + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]
        to_move = np.exp(pairs).sum(axis=(0, 1))
        np.subtract.at(to_move, (tags[:-1].ravel(), tags[1:].ravel()), 1.0)
        true = np.take_along_axis(scores, tags[:, :, None], 2).sum() + move[tags[:-1], tags[1:]].sum()
        np.put_along_axis(share, tags[:, :, None], np.take_along_axis(share, tags[:, :, None], 2) - 1.0, 2)
        to_states = share @ self.weights["out"].T
        right = self._learn(codes, "right", kept_right, to_states[:, :, :HIDDEN])
        left = self._learn(codes[::-1], "left", kept_left, to_states[::-1, :, HIDDEN:])
        slopes = {
            "out": np.tensordot(both, share, axes=([0, 1], [0, 1])),
            "out_bias": share.sum(axis=(0, 1)),
            "move": to_move,
            **right,
            **left,
            "traits": right["traits"] + left["traits"],
        }
        return float(total.sum() - true) / codes.shape[1], {name: x / codes.shape[1] for name, x in slopes.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, epochs: int = 16, batch: int = 100, rate: float = 0.03) -> float:
        """Train on windows (windows, steps) and their tags with Adam; returns the last epoch's mean loss."""
        first = {name: np.zeros_like(x) for name, x in self.weights.items()}
        second = {name: np.zeros_like(x) for name, x in self.weights.items()}
        draw, count, loss = np.random.default_rng(1), 0, 0.0
        for epoch in range(epochs):
            losses = []
            order = draw.permutation(len(codes))
            for start in range(0, len(order), batch):
                chosen = order[start : start + batch]
                value, slopes = self._slopes(codes[chosen].T.astype(np.int64), tags[chosen].T.astype(np.int64))
                losses.append(value)
                count += 1
                for name, slope in slopes.items():
                    slope = np.clip(slope, -5, 5)
                    first[name] = 0.9 * first[name] + 0.1 * slope
                    second[name] = 0.99 * second[name] + 0.01 * slope**2
                    step = first[name] / (1 - 0.9**count) / (np.sqrt(second[name] / (1 - 0.99**count)) + 1e-8)
                    self.weights[name] -= rate * (1 - epoch / epochs) * step
            loss = float(np.mean(losses))
        return loss

    def _quick_scores(self, codes: np.ndarray) -> np.ndarray:
        """The scores of ``_scores`` as (steps, tags, windows), in single precision and without what only training needs."""
        steps, count = codes.shape
        scores = np.empty((steps, len(self.weights["out_bias"]), count), dtype=np.float32)
        scores[:] = self.weights["out_bias"][:, None]
        # Rows of a step's input: the character's traits, a one for the bias, the hidden state.
        known = np.empty((steps, TRAITS + 1 + HIDDEN, count), dtype=np.float32)
        known[:, :TRAITS] = self.weights["traits"].astype(np.float32)[codes].transpose(0, 2, 1)
        known[:, TRAITS] = 1
        # sigmoid(x) = tanh(x / 2) / 2 + 1 / 2, so one call opens all gates.
        halves, half = np.repeat([0.5, 0.5, 0.5, 1.0], HIDDEN), np.float32(0.5)
        for part, (way, order) in enumerate({"right": range(steps), "left": range(steps - 1, -1, -1)}.items()):
            rows = [self.weights[f"in_{way}"], self.weights[f"bias_{way}"][None], self.weights[f"back_{way}"]]
            weights = np.ascontiguousarray((np.concatenate(rows) * halves).T, dtype=np.float32)
            out = np.ascontiguousarray(self.weights["out"][part * HIDDEN : (part + 1) * HIDDEN].T, dtype=np.float32)
            hidden, cell = np.zeros((2, HIDDEN, count), dtype=np.float32)
            for step in order:
                known[step, TRAITS + 1 :] = hidden
                gates = weights @ known[step]
                np.tanh(gates, out=gates)
                opened, new = gates[: 3 * HIDDEN], gates[3 * HIDDEN :]
                opened *= half
                opened += half
                cell *= opened[HIDDEN : 2 * HIDDEN]
                new *= opened[:HIDDEN]
                cell += new
                np.tanh(cell, out=hidden)
                hidden *= opened[2 * HIDDEN :]
                scores[step] += out @ hidden
        return scores

    def tag(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window (windows, steps), by the Viterbi recursion."""
        best = self._quick_scores(codes.T)
        move = self.weights["move"].astype(np.float32)
        tags = np.zeros((len(best), len(codes)), dtype=np.int8)
        # A stretch of n other tags has at most n + 1 moves, so where tag 0 always leads by more than two moves can
        # win back, it is the likeliest throughout.
        lead = (best[:, 0] - best[:, 1:].max(axis=1)).min(axis=0)
        unsure = np.flatnonzero(lead <= 2 * (move.max() - move[0, 0]))
        best = best[:, :, unsure]
        for step in range(1, len(best)):
            best[step] += (best[step - 1][:, None] + move[:, :, None]).max(axis=0)
        last = best[-1].argmax(axis=0)
        tags[-1, unsure] = last
        for step in range(len(best) - 1, 0, -1):
            last = (best[step - 1] + move[:, last]).argmax(axis=0)
            tags[step - 1, unsure] = last
        return tags.T

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """For each text, the runs of equal tags other than 0: tag, start and end."""
        lengths = np.array([len(text) for text in texts], dtype=np.int64)
        codes, begins = char_codes("".join(texts)), np.cumsum(lengths) - lengths
        cells = -(-lengths // STRIDE)
        owners = np.repeat(np.arange(len(texts)), cells)
        middles = (np.arange(len(owners)) - np.repeat(np.cumsum(cells) - cells, cells)) * STRIDE
        tags = np.zeros(len(codes), dtype=np.int8)
        for i in range(0, len(owners), WINDOWS_AT_ONCE):
            owner = owners[i : i + WINDOWS_AT_ONCE, None]
            places = middles[i : i + WINDOWS_AT_ONCE, None] - MARGIN + np.arange(WINDOW)
            inside = (places >= 0) & (places < lengths[owner])
            places = np.where(inside, places + begins[owner], 0)
            found = self.tag(np.where(inside, codes[places], PADDING))
            decided = inside[:, MARGIN : MARGIN + STRIDE]
            tags[places[:, MARGIN : MARGIN + STRIDE][decided]] = found[:, MARGIN : MARGIN + STRIDE][decided]
        edges = np.unique(np.concatenate([np.flatnonzero(np.diff(tags)) + 1, begins[lengths > 0]]))
        ends = np.append(edges[1:], len(tags))
        runs = np.flatnonzero(tags[edges])
        result: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for start, end in zip(edges[runs].tolist(), ends[runs].tolist(), strict=True):
            owner = int(np.searchsorted(begins, start, side="right")) - 1
            result[owner].append((int(tags[start]), start - int(begins[owner]), end - int(begins[owner])))
        return result
