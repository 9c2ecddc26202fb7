"""A small gated recurrent network over word numbers, in numpy.

The output softmax has two factors: first the class of the next word, then the
word within its class.  Words without a place in a class have a class of their
kind; what follows within it is the caller's to say.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

WINDOW = 32
#: Texts are learned in stretches of so many words; the state is carried on within each.
STRETCH = 1024
#: Outputs are computed for about so many words at once.
OUTPUTS = 16_384


def lanes(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Lane and first step of each text: texts follow each other in up to ``most`` lanes of similar length."""
    lane, begin = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    ends = np.zeros(max(1, min(most, len(lengths))), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for first in range(0, len(order), len(ends)):  # longest texts to the lanes that are shortest so far
        some = order[first:first + len(ends)]
        lane[some] = np.argsort(ends, kind="stable")[:len(some)]
        begin[some] = ends[lane[some]]
        ends[lane[some]] += lengths[some]
    return lane, begin


def _sigmoid(x: np.ndarray) -> None:
    """Overwrites ``x``."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5


def _softmax(x: np.ndarray, at: tuple[np.ndarray, np.ndarray], shares: bool) -> tuple[np.ndarray, np.ndarray]:
    """Logarithm of one share in each column, and all shares if asked for; overwrites ``x``."""
    x -= x.max(axis=0)
    asked = x[at]
    np.exp(x, out=x)
    total = x.sum(axis=0)
    if shares:
        x /= total
    return asked - np.log(total), x


class Network:
    """``words`` numbers in classes of ``per_class`` come first, then ``kinds`` numbers that are classes themselves."""

    def __init__(self, counts: np.ndarray, per_class: int, kinds: int, hidden: int = 24) -> None:
        """Biases begin as the logarithms of ``counts``, so that an untrained network knows the frequencies."""
        random = np.random.default_rng(11)
        words = len(counts) - kinds
        self.hidden, self.per_class, self.classes = hidden, per_class, words // per_class
        grouped = counts[:words].reshape(self.classes, per_class)
        normal = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        self.weights = {
            "input": normal(len(counts) + 1, 3 * hidden), "state": normal(hidden, 3 * hidden),
            "class": normal(hidden, self.classes + kinds) * 0, "word": normal(self.classes, hidden, per_class) * 0,
            "class_bias": np.log(np.append(grouped.sum(axis=1), counts[words:]) + 1).astype(np.float32),
            "word_bias": np.log(grouped + 0.1).astype(np.float32)}

    def class_of(self, numbers: np.ndarray) -> np.ndarray:
        words = self.classes * self.per_class
        return np.where(numbers < words, numbers // self.per_class, numbers - words + self.classes)

    def _output(self, states: np.ndarray, numbers: np.ndarray, gradient: dict | None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probability of each number after its state (a column); with ``gradient``, also fills it and what goes back.

        Negative numbers stand for no word: they count nothing and send nothing back.
        """
        w, kind, every = self.weights, self.class_of(numbers), states.shape
        # Numbers of 16 bits are sorted much faster than longer ones.
        order = np.argsort(kind.astype(np.int16), kind="stable")[np.count_nonzero(numbers < 0):]
        states, numbers, kind, columns = states.take(order, axis=1), numbers[order], kind[order], np.arange(len(order))
        learns = gradient is not None
        total, wrong = _softmax(w["class"].T @ states + w["class_bias"][:, None], (kind, columns), learns)
        if learns:
            wrong[kind, columns] -= 1
            gradient["class"], gradient["class_bias"] = states @ wrong.T, wrong.sum(axis=1)
            back = w["class"] @ wrong
        edges = np.searchsorted(kind, np.arange(self.classes + 1))
        for c in np.flatnonzero(np.diff(edges)):
            some = slice(edges[c], edges[c + 1])
            at = numbers[some] % self.per_class, columns[:edges[c + 1] - edges[c]]
            logs, wrong = _softmax(w["word"][c].T @ states[:, some] + w["word_bias"][c][:, None], at, learns)
            total[some] += logs
            if learns:
                wrong[at] -= 1
                gradient["word"][c], gradient["word_bias"][c] = states[:, some] @ wrong.T, wrong.sum(axis=1)
                back[:, some] += w["word"][c] @ wrong
        logs = np.zeros(every[1], total.dtype)
        logs[order] = total
        if not learns:
            return logs, None
        sent = np.zeros(every, back.dtype)
        sent[:, order] = back
        return logs, sent

    def _steps(self, before: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """States (by step, unit and lane) after each step of a window; a text's first step (number -1 before it) forgets the state.

        Also what led to them: the states before, the gates, the new values and the state's part in these.
        """
        h, (steps, many) = self.hidden, before.shape
        states, old, new, inner = (np.empty((steps, h, many), np.float32) for _ in range(4))
        gates = np.ascontiguousarray(self.weights["input"][before].transpose(0, 2, 1))
        going, turned = (before >= 0).astype(np.float32)[:, None], np.ascontiguousarray(self.weights["state"].T)
        for t in range(steps):
            np.multiply(state, going[t], out=old[t])
            sums, both = turned @ old[t], gates[t, :2 * h]
            both += sums[:2 * h]
            _sigmoid(both)
            inner[t] = sums[2 * h:]
            np.multiply(both[h:], inner[t], out=new[t])
            new[t] += gates[t, 2 * h:]
            np.tanh(new[t], out=new[t])
            state = np.subtract(old[t], new[t], out=states[t])
            state *= both[:h]
            state += new[t]
        return states, (old, gates[:, :h], gates[:, h:2 * h], new, inner)

    def _learn(self, before: np.ndarray, numbers: np.ndarray, real: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of one window by backpropagation through its steps, and the state after it."""
        states, (old, keep, reset, new, inner) = self._steps(before, state)
        (steps, h, many), by_unit = states.shape, lambda x: x.transpose(1, 0, 2).reshape(x.shape[1], -1)
        gradient = {name: np.zeros_like(x) for name, x in self.weights.items()}
        back = self._output(by_unit(states), np.where(real, numbers, -1).ravel(), gradient)[1].reshape(h, steps, many)
        # What one unit of a state's gradient means for each gate is known before going back step by step.
        factors = np.empty((steps, 3, h, many), np.float32)
        fresh = (1 - keep) * (1 - new * new)
        factors[:, 0] = keep * (1 - keep) * (old - new)
        np.multiply(fresh, reset, out=factors[:, 2])
        factors[:, 1] = factors[:, 2] * (1 - reset) * inner
        going, carried = (before >= 0).astype(np.float32)[:, None], np.zeros_like(state)
        for t in range(steps - 1, -1, -1):
            carried = carried + back[:, t]
            fresh[t] *= carried
            factors[t] *= carried
            carried *= keep[t]
            carried += self.weights["state"] @ factors[t].reshape(3 * h, many)
            carried *= going[t]
        d_gates = by_unit(factors.reshape(steps, 3 * h, many))
        gradient["state"] = by_unit(old) @ d_gates.T
        d_gates[2 * h:] = by_unit(fresh)
        places = (before % len(self.weights["input"])).ravel().astype(np.uint16)
        order = np.argsort(places, kind="stable")
        different, edges = np.unique(places[order], return_index=True)
        gradient["input"][different] = np.add.reduceat(d_gates.take(order, axis=1), edges, axis=1).T
        return {name: g / max(1, int(real.sum())) for name, g in gradient.items()}, states[-1]

    def _laid_out(self, texts: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers and the numbers before them by step and lane, and where each number of all texts in a row lies."""
        lengths = np.array([len(t) for t in texts])
        lane, begin = lanes(lengths, most)
        step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths - begin, lengths)
        place = step * (lane.max() + 1) + np.repeat(lane, lengths)
        values = np.concatenate(texts)
        numbers = np.full((step.max() + 1, lane.max() + 1), -2)
        before = numbers.copy()
        numbers.reshape(-1)[place] = values
        before.reshape(-1)[place] = np.append(-1, values[:-1])
        before[begin, lane] = -1
        return numbers, np.where(before == -2, -1, before), place

    def fit(self, groups: Iterable[list[np.ndarray]], rate: float = 0.02) -> int:
        """Learn from groups of texts (each ends with its end mark) in windows, by Adam; returns the number of words."""
        mean, square = ({name: np.zeros_like(x) for name, x in self.weights.items()} for _ in range(2))
        step = learned = 0
        for texts in groups:
            # A stretch begins with the last word of the one before, which is not learned again.
            begins = [(t, k) for t in texts for k in range(0, len(t), STRETCH)]
            if not begins:
                continue
            stretches = [t[max(k - 1, 0):k + STRETCH] for t, k in begins]
            lengths = np.array([len(x) for x in stretches])
            numbers, before, place = self._laid_out(stretches, int(np.clip(lengths.sum() // (16 * WINDOW), 4, 256)))
            numbers.reshape(-1)[place[(np.cumsum(lengths) - lengths)[[k > 0 for _, k in begins]]]] = -2
            state = np.zeros((self.hidden, numbers.shape[1]), np.float32)
            for t in range(0, len(numbers), WINDOW):
                part = slice(t, t + WINDOW)
                real = numbers[part] >= 0
                gradient, state = self._learn(before[part], numbers[part], real, state)
                step, learned = step + 1, learned + int(real.sum())
                for name, g in gradient.items():
                    mean[name] += 0.1 * (g - mean[name])
                    square[name] += 0.01 * (g * g - square[name])
                    scale = np.sqrt(square[name])
                    scale += np.float32(1e-6)
                    self.weights[name] -= np.float32(rate * (1 - 0.99**step)**0.5 / (1 - 0.9**step)) * mean[name] / scale
        return learned

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each whole text; the state goes on from window to window."""
        if not texts:
            return np.empty(0)
        numbers, before, place = self._laid_out(texts, 256)
        # Lanes that end early are last, so that they can be left out from there on.
        order = np.argsort(-(numbers >= 0).sum(axis=0), kind="stable")
        size, found = (numbers >= 0).sum(axis=0)[order], np.zeros(numbers.shape)
        state, ready = np.zeros((self.hidden, len(order)), np.float32), []
        for t in range(0, len(numbers), WINDOW):
            used = order[:np.searchsorted(-size, -t)]
            some = numbers[t:t + WINDOW, used]
            states, _ = self._steps(before[t:t + WINDOW, used], state[:, :len(used)])
            at = (t + np.arange(len(some)))[:, None] * len(order) + used
            ready.append((states.transpose(1, 0, 2).reshape(self.hidden, -1), some.ravel(), at.ravel()))
            state = states[-1]
            # Near the end of long texts few lanes are left; their outputs are computed for many steps at once.
            if sum(len(r[1]) for r in ready) > OUTPUTS or t + WINDOW >= len(numbers):
                states, values, at = (np.concatenate(part, axis=-1) for part in zip(*ready))
                found.reshape(-1)[at], ready = self._output(states, values, None)[0], []
        lengths = np.array([len(t) for t in texts])
        return np.add.reduceat(found.reshape(-1)[place], np.cumsum(lengths) - lengths)
