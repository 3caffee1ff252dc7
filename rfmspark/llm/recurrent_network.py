"""A gated recurrent network that predicts word codes, in numpy.

The output is factored: a softmax over classes, then one over the words of the
class. Only the first classes have learnt words; a code of a later class stands
for a whole class, whose words have fixed shares.

Documents run side by side in lanes, a window of steps at a time. A lane keeps
its state from window to window until its document ends, so a document is scored
as a whole however long it is. Learning goes back to the start of the window.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np

Weights = dict[str, np.ndarray]


class Room:
    """Arrays used again from window to window: to get new memory each time takes longer than the sums done in it."""

    def __init__(self) -> None:
        self.arrays: dict[str, np.ndarray] = {}

    def __call__(self, name: str, *shape: int) -> np.ndarray:
        """An array of this shape with any content, valid until the name is asked for again."""
        size = math.prod(shape)
        if name not in self.arrays or self.arrays[name].size < size:
            self.arrays[name] = np.empty(size, np.float32)
        return self.arrays[name][:size].reshape(shape)

    def rows(self, name: str, table: np.ndarray, which: np.ndarray) -> np.ndarray:
        """The rows of a table with these numbers."""
        # With any other mode, numpy would fill an array of its own first.
        return table.take(which, 0, out=self(name, *which.shape, *table.shape[1:]), mode="clip")


def start_weights(counts: np.ndarray, classes: int, class_size: int, hidden: int, seed: int = 0) -> Weights:
    """Weights that predict each code by its share of ``counts``, whatever came before.

    The first ``classes * class_size`` codes are words, each ``class_size`` of
    them a class; every further code is a class of its own. What leads to the
    gate that keeps the state, to the one that resets it and to the new value
    lies apart, so that each is worked on as one piece.
    """
    rng = np.random.default_rng(seed)
    words = classes * class_size
    by_class = counts[:words].reshape(classes, class_size) + 0.01
    totals = np.r_[by_class.sum(1), counts[words:] + 0.01]

    def drawn(rows: int, spread: float) -> np.ndarray:
        return np.ascontiguousarray(rng.normal(0, spread, (rows, 3, hidden)).transpose(1, 0, 2), np.float32)

    return {
        "input": drawn(len(counts), 0.1),
        "state": drawn(hidden, 0.5 / np.sqrt(hidden)),
        "class": np.zeros((hidden, len(totals)), np.float32),
        "class_bias": np.log(totals / totals.sum()).astype(np.float32),
        "word": np.zeros((classes, hidden, class_size), np.float32),
        "word_bias": np.log(by_class / by_class.sum(1, keepdims=True)).astype(np.float32),
    }


def _squash(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    np.negative(x, out=x)
    # Beyond this the result is as good as zero, and exp would overflow.
    np.minimum(x, np.float32(80), out=x)
    np.exp(x, out=x)
    x += np.float32(1)
    return np.reciprocal(x, out=x)


def _soft_choice(scores: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Log probability of each row's chosen column; and all columns' odds with their sum.

    States lie between -1 and 1, so the scores stay far from what overflows.
    """
    each = np.arange(len(scores))
    picked = scores[each, chosen]
    np.exp(scores, out=scores)
    # A product with ones adds up short rows faster than a sum over them.
    total = scores @ np.ones(scores.shape[1], scores.dtype)
    return picked - np.log(total), (scores, total)


def _errors(scores: tuple[np.ndarray, np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """Probabilities less one where the chosen column is, in place of the odds."""
    wrong, total = scores
    wrong /= total[:, None]
    wrong[np.arange(len(wrong)), chosen] -= 1
    return wrong


def run_states(weights: Weights, codes: np.ndarray, state: np.ndarray, room: Room | None = None) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """States after each step of ``codes`` (steps by lanes), led by ``state``; and all steps' two gates and new values, and what the latter kept of the state."""
    room = room or Room()
    (steps, lanes), hidden = codes.shape, state.shape[1]
    states, kept, led = room("states", steps + 1, lanes, hidden), room("kept", steps, lanes, hidden), room("led", 3, lanes, hidden)
    given = room("given", 3, steps, lanes, hidden)
    for table, rows in zip(weights["input"].astype(np.float32, copy=False), given, strict=True):
        table.take(codes, 0, out=rows, mode="clip")
    states[0] = state
    for step in range(steps):
        before, after, gates, new = states[step], states[step + 1], given[:2, step], given[2, step]
        np.matmul(before, weights["state"], out=led)
        kept[step] = led[2]
        gates += led[:2]
        _squash(gates)
        np.multiply(gates[1], led[2], out=after)
        new += after
        np.tanh(new, out=new)
        np.subtract(before, new, out=after)
        after *= gates[0]
        after += new
    return states, (given, kept)


def score_codes(
    weights: Weights, states: np.ndarray, codes: np.ndarray, grads: Weights | None = None, room: Room | None = None
) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each code after its state.

    With ``grads``, the gradients of the negated sum are set there, and that of the states is returned as well.
    """
    room = room or Room()
    classes, hidden, size = weights["word"].shape
    words = classes * size
    kind = np.where(codes < words, codes // size, codes - words + classes)
    # Rows are brought together by class once, so that each class is a slice.
    order = np.argsort(kind.astype(np.int16), kind="stable")
    kind, states = kind[order], room.rows("sorted", states.astype(np.float32, copy=False), order)
    bounds = np.searchsorted(kind, np.arange(classes + 1)).tolist()
    parts = [(c, slice(a, b)) for c, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if a < b]
    scores = np.matmul(states, weights["class"], out=room("classes", len(kind), weights["class"].shape[1]))
    scores += weights["class_bias"]
    logs, odds = _soft_choice(scores, kind)
    places = codes[order[: bounds[-1]]] % size
    scores = room("words", len(places), size)
    for c, part in parts:
        np.matmul(states[part], weights["word"][c], out=scores[part])
        scores[part] += weights["word_bias"][c]
    more, word_odds = _soft_choice(scores, places)
    logs[: bounds[-1]] += more
    out = np.empty_like(logs)
    out[order] = logs
    if grads is None:
        return out, None
    wrong, each = _errors(odds, kind), np.ones(len(states), np.float32)
    change = np.matmul(wrong, weights["class"].T, out=room("change", len(kind), hidden))
    grads["class"][:], grads["class_bias"][:] = (wrong.T @ states).T, each @ wrong
    grads["word"][:], grads["word_bias"][:] = 0, 0
    wrong = _errors(word_odds, places)
    for c, part in parts:
        change[part] += wrong[part] @ weights["word"][c].T
        np.matmul(states[part].T, wrong[part], out=grads["word"][c])
        np.matmul(each[part], wrong[part], out=grads["word_bias"][c])
    back = room("back", len(kind), hidden)
    back[order] = change
    return out, back


def _sum_by_code(rows: np.ndarray, codes: np.ndarray, sums: np.ndarray, room: Room) -> None:
    """Set in ``sums`` (three by codes by columns) the sums of each code's rows (three by rows by columns).

    All codes' first rows are added at once, then all second ones, and so on, the
    most frequent codes leading, so that each sum is one over whole stretches.
    """
    counts = np.bincount(codes, minlength=sums.shape[1])
    by_count = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    label, counts = np.empty(sums.shape[1], np.int16), counts[by_count]
    label[by_count] = np.arange(len(by_count))
    order = np.argsort(label[codes], kind="stable")
    turn = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
    # Short integers are sorted without comparing them.
    order = order[np.argsort(turn.astype(np.min_scalar_type(len(codes))), kind="stable")]
    dealt = room("dealt", *rows.shape)
    for some, out in zip(rows, dealt, strict=True):
        some.take(order, 0, out=out, mode="clip")
    at = len(by_count)
    total = dealt[:, :at]
    for size in np.bincount(turn)[1:].tolist():
        total[:, :size] += dealt[:, at : at + size]
        at += size
    sums[:] = 0
    sums[:, by_count] = total


def gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, used: np.ndarray, state: np.ndarray, grads: Weights | None = None, room: Room | None = None
) -> tuple[Weights, np.ndarray, float]:
    """Gradients of a window's negated log probability, set in ``grads`` if given, its last state, and the log probability."""
    grads, room = grads or {name: np.empty(w.shape, np.float32) for name, w in weights.items()}, room or Room()
    states, (given, kept) = run_states(weights, inputs, state, room)
    (steps, lanes), hidden = inputs.shape, state.shape[1]
    at = np.flatnonzero(used)
    logs, back = score_codes(weights, room.rows("used", states[1:].reshape(-1, hidden), at), targets.ravel()[at], grads, room)
    outer = room("outer", steps, lanes, hidden)
    outer[:] = 0
    outer.reshape(-1, hidden)[at] = back
    keep, reset, new = given
    # How a step's gates and new value change its state; the new value also reaches the state before, through the reset.
    to_state, to_new, others = room("to_state", *given.shape), room("to_new", *new.shape), room("others", *new.shape)
    np.multiply(new, new, out=to_new)
    np.subtract(1, to_new, out=to_new)
    np.subtract(1, keep, out=others)
    to_new *= others
    np.subtract(states[:-1], new, out=to_state[0])
    to_state[0] *= keep
    to_state[0] *= others
    np.multiply(to_new, reset, out=to_state[2])
    np.subtract(1, reset, out=others)
    np.multiply(to_state[2], kept, out=to_state[1])
    to_state[1] *= others
    back_to_state = np.ascontiguousarray(weights["state"].transpose(0, 2, 1))
    led, later = room("led", 3, lanes, hidden), np.zeros((lanes, hidden), np.float32)
    for step in range(steps - 1, -1, -1):
        change, changes = outer[step], to_state[:, step]
        change += later
        changes *= change
        np.matmul(changes, back_to_state, out=led)
        np.multiply(change, keep[step], out=later)
        for part in led:
            later += part
    np.matmul(states[:-1].reshape(-1, hidden).T, to_state.reshape(3, -1, hidden), out=grads["state"])
    np.multiply(to_new, outer, out=to_state[2])
    _sum_by_code(to_state.reshape(3, -1, hidden), inputs.ravel(), grads["input"], room)
    return grads, states[-1], float(logs.sum(dtype=np.float64))


class Lanes:
    """Documents side by side, cut into windows of ``steps`` codes."""

    def __init__(self, docs: Iterable[tuple[Any, np.ndarray]], start: int, width: int, steps: int, hidden: int) -> None:
        self.docs, self.start, self.width, self.steps = iter(docs), start, width, steps
        self.open: list[list] = []
        self.state = np.zeros((0, hidden), np.float32)

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Inputs, targets and which are used, each steps by lanes. Set ``state`` to the window's last state before the next one."""
        while True:
            going = [k for k, (_, codes, at) in enumerate(self.open) if at < len(codes)]
            self.open, self.state = [self.open[k] for k in going], self.state[going]
            while len(self.open) < self.width and (doc := next(self.docs, None)):
                self.open.append([*doc, 0])
            if not self.open:
                return
            self.state = np.concatenate([self.state, np.zeros((len(self.open) - len(going), self.state.shape[1]), np.float32)])
            codes = np.full((len(self.open), self.steps + 1), -1, np.int64)
            for lane, doc in enumerate(self.open):
                part = doc[1][max(0, doc[2] - 1) : doc[2] + self.steps]
                skip = int(not doc[2])
                codes[lane, 0] = self.start
                codes[lane, skip : skip + len(part)] = part
                doc[2] += self.steps
            codes = np.ascontiguousarray(codes.T)
            yield np.maximum(codes[:-1], 0), codes[1:], codes[1:] >= 0


def _joined(weights: Weights) -> tuple[np.ndarray, Weights]:
    """All weights in one new array, and each of them as a part of it."""
    whole = np.concatenate([w.ravel() for w in weights.values()])
    parts = np.split(whole, np.cumsum([w.size for w in weights.values()])[:-1])
    return whole, {name: part.reshape(w.shape) for (name, w), part in zip(weights.items(), parts, strict=True)}


def learn(weights: Weights, docs: Iterable[tuple[Any, np.ndarray]], start: int, width: int = 256, steps: int = 16, rate: float = 0.02) -> tuple[Weights, int]:
    """Adam over one pass of the documents' codes; returns the new weights and the number of codes."""
    values, weights = _joined(weights)
    changes, grads = _joined(weights)
    # Sums of the gradients and of their squares, in which older ones fade.
    mean, square = np.zeros_like(values), np.zeros_like(values)
    # A piece's arrays stay in the processor's cache from one line to the next.
    pieces = [tuple(x[at : at + 16384] for x in (values, changes, mean, square)) for at in range(0, len(values), 16384)]
    lanes = Lanes(docs, start, width, steps, weights["state"].shape[1])
    seen, room = 0, Room()
    for update, (inputs, targets, used) in enumerate(lanes.windows(), 1):
        _, lanes.state, _ = gradients(weights, inputs, targets, used, lanes.state, grads, room)
        n = int(used.sum())
        seen += n
        # When few lanes are left, their long documents must not take over.
        full = n / (width * steps)
        scale = np.float32(rate * full * np.sqrt(1 - 0.99**update) / (1 - 0.9**update))
        for value, change, first, second in pieces:
            change *= np.float32(1 / n)
            first *= np.float32(0.9)
            first += change
            change *= change
            second *= np.float32(0.99)
            second += change
            # The mean is a tenth of its sum, the root of the mean square a tenth of its sum's root.
            np.sqrt(second, out=change)
            change += np.float32(1e-5)
            np.divide(first, change, out=change)
            change *= scale
            value -= change
    return weights, seen


def score_documents(weights: Weights, docs: Iterable[tuple[Any, np.ndarray]], start: int, width: int = 256, steps: int = 32) -> Iterator[tuple[Any, float]]:
    """Each document's key and the natural log probability of its codes, as the documents end."""
    lanes = Lanes(docs, start, width, steps, weights["state"].shape[1])
    totals: dict[int, float] = {}
    room = Room()
    for inputs, targets, used in lanes.windows():
        states, _ = run_states(weights, inputs, lanes.state, room)
        logs = np.zeros(inputs.shape)
        at = np.flatnonzero(used)
        logs.ravel()[at] = score_codes(weights, room.rows("used", states[1:].reshape(-1, states.shape[2]), at), targets.ravel()[at], room=room)[0]
        lanes.state = states[-1]
        for doc, log in zip(lanes.open, logs.sum(0).tolist(), strict=True):
            total = totals.pop(id(doc), 0.0) + log
            if doc[2] >= len(doc[1]):
                yield doc[0], total
            else:
                totals[id(doc)] = total
