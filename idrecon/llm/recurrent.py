"""A gated recurrent network over word symbols, in numpy: training and scoring.

Symbols below ``WORDS`` are frequent words, the others stand for rare words with a common kind of ending. The output
is factored into classes: first the class of the next symbol, then, for frequent words, the word among the
``CLASS_WORDS`` of its class.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

WORDS = 1024
CLASS_WORDS = 32
WORD_CLASSES = WORDS // CLASS_WORDS
ENDINGS = 32
CLASSES = WORD_CLASSES + ENDINGS
STATES = 16


# A task has one core. Products up to this many steps are left to it by the linear algebra library; larger ones would be
# spread over threads that wait for each other.
SMALL_PRODUCT = 1 << 17


def _product(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``rows @ weights``, a few rows at a time."""
    few = SMALL_PRODUCT // weights.size
    if len(rows) <= few:
        return rows @ weights
    found = np.empty((len(rows), weights.shape[1]), np.float32)
    for start in range(0, len(rows), few):
        np.matmul(rows[start : start + few], weights, out=found[start : start + few])
    return found


def _slope(states: np.ndarray, error: np.ndarray) -> np.ndarray:
    """``states.T @ error``, a few rows at a time."""
    few = SMALL_PRODUCT // (states.shape[1] * error.shape[1])
    total = states[:few].T @ error[:few]
    for start in range(few, len(states), few):
        total += states[start : start + few].T @ error[start : start + few]
    return total


def symbol_class(symbols: np.ndarray) -> np.ndarray:
    return np.where(symbols < WORDS, symbols // CLASS_WORDS, symbols - WORDS + WORD_CLASSES)


def lanes(texts: Sequence[np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
    """Lay texts one after another into at most ``count`` lanes of similar length, the longest lane first.

    Returns (steps, lanes) arrays: the symbols, -1 after a lane's end, and which text each belongs to.
    """
    free = [(0, lane) for lane in range(max(1, min(count, len(texts))))]
    own: list[list[int]] = [[] for _ in free]
    for text in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        used, lane = heapq.heappop(free)
        own[lane].append(text)
        heapq.heappush(free, (used + len(texts[text]), lane))
    order = sorted(free, reverse=True)
    symbols = np.full((order[0][0], len(order)), -1, np.int32)
    owner = np.zeros_like(symbols)
    for place, (used, lane) in enumerate(order):
        if used:
            symbols[:used, place] = np.concatenate([texts[i] for i in own[lane]])
            owner[:used, place] = np.repeat(own[lane], [len(texts[i]) for i in own[lane]])
    return symbols, owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=-1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=-1, keepdims=True))


def _softmax(logits: np.ndarray) -> np.ndarray:
    shares = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shares / shares.sum(axis=-1, keepdims=True)


@dataclass
class Network:
    """Weights: ``inputs`` gives each symbol's part in the update gate, the reset gate and the new state."""

    inputs: np.ndarray
    state: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    words: np.ndarray
    word_bias: np.ndarray

    @staticmethod
    def fresh(seed: int = 7) -> Network:
        random = np.random.default_rng(seed)
        small = lambda *shape: random.normal(0, 0.2, shape).astype(np.float32)
        return Network(small(WORDS + ENDINGS, 3 * STATES), small(STATES, 3 * STATES), small(STATES, CLASSES),
                       np.zeros(CLASSES, np.float32), small(WORD_CLASSES, STATES, CLASS_WORDS),
                       np.zeros((WORD_CLASSES, CLASS_WORDS), np.float32))

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([value.ravel() for value in vars(self).values()])

    def with_weights(self, flat: np.ndarray) -> Network:
        """A network of the same shape with the weights of such a row."""
        sizes = [value.size for value in vars(self).values()]
        parts = np.split(flat.astype(np.float32), np.cumsum(sizes)[:-1])
        return Network(*(part.reshape(value.shape) for part, value in zip(parts, vars(self).values(), strict=True)))

    def step(self, before: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after the symbols, and the gates that led to it."""
        given, carried = self.inputs[symbols], _product(before, self.state)
        gates = _sigmoid(given[:, : 2 * STATES] + carried[:, : 2 * STATES])
        update, reset = gates[:, :STATES], gates[:, STATES:]
        new = np.tanh(given[:, 2 * STATES :] + reset * carried[:, 2 * STATES :])
        return new + update * (before - new), update, reset, new, carried[:, 2 * STATES :]

    def by_class(self, symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The positions of frequent words, class by class."""
        classes = np.where(symbols < WORDS, symbols // CLASS_WORDS, WORD_CLASSES)
        order = np.argsort(classes, kind="stable")
        ends = np.searchsorted(classes[order], np.arange(WORD_CLASSES + 1))
        for number in range(WORD_CLASSES):
            if ends[number] < ends[number + 1]:
                yield number, order[ends[number] : ends[number + 1]]

    def log_probabilities(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Natural log probability of each symbol, given the state before it."""
        found = _log_softmax(_product(states, self.classes) + self.class_bias)[np.arange(symbols.size), symbol_class(symbols)]
        for number, at in self.by_class(symbols):
            among = _log_softmax(_product(states[at], self.words[number]) + self.word_bias[number])
            found[at] += among[np.arange(at.size), symbols[at] % CLASS_WORDS]
        return found


def score(network: Network, texts: Sequence[np.ndarray], count: int = 512, window: int = 64) -> np.ndarray:
    """Log probability of each whole text. A text's state starts at zero and is carried from window to window."""
    total = np.zeros(len(texts))
    if not len(texts):
        return total
    symbols, owner = lanes(texts, count)
    state = np.zeros((symbols.shape[1], STATES), np.float32)
    previous = np.full(symbols.shape[1], -1)
    for start in range(0, len(symbols), window):
        now, whose = symbols[start : start + window], owner[start : start + window]
        active = int((now[0] >= 0).sum())  # lanes end in order, the last first
        now, whose, state = now[:, :active], whose[:, :active], state[:active]
        begins = whose != np.concatenate([previous[None, :active], whose[:-1]])
        states = np.empty((*now.shape, STATES), np.float32)
        for i in range(len(now)):
            if begins[i].any():
                state = state * ~begins[i][:, None]
            states[i] = state
            state = network.step(state, np.maximum(now[i], 0))[0]
        previous = whose[-1]
        real = now >= 0
        found = network.log_probabilities(states[real], now[real])
        total += np.bincount(whose[real], found, len(texts))
    return total


def train(texts: Sequence[np.ndarray], start: Network, epochs: int = 2, count: int = 64, window: int = 16,
          rate: float = 0.01) -> Network:
    """Truncated backpropagation: gradients run back to the start of a window, the state is carried on. Training goes
    on from the weights of ``start``, which stays as it is."""
    network = start.with_weights(start.flat())
    if not len(texts):
        return network
    symbols, owner = lanes(texts, count)
    weights = vars(network)
    first = {name: np.zeros_like(value) for name, value in weights.items()}
    second = {name: np.zeros_like(value) for name, value in weights.items()}
    steps, done = epochs * -(-len(symbols) // window), 0
    for _ in range(epochs):
        state, previous = np.zeros((symbols.shape[1], STATES), np.float32), np.full(symbols.shape[1], -1)
        for start in range(0, len(symbols), window):
            now, whose = symbols[start : start + window], owner[start : start + window]
            keep = whose == np.concatenate([previous[None], whose[:-1]])
            trace, states = [], np.empty((*now.shape, STATES), np.float32)
            for i in range(len(now)):
                before = state * keep[i][:, None]
                states[i] = before
                state, *gates = network.step(before, np.maximum(now[i], 0))
                trace.append(gates)
            previous = whose[-1]
            real = now >= 0
            back = np.zeros_like(states)
            slopes, back[real] = _output_slopes(network, states[real], now[real])
            slopes |= _state_slopes(network, now, states, keep, trace, back)
            done += 1
            pace = rate * (1 - (done - 1) / steps) ** 0.5
            for name, value in weights.items():
                slope = np.clip(slopes[name], -1, 1)
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.005 * (slope * slope - second[name])
                value -= pace * (first[name] / (1 - 0.9**done)) / (np.sqrt(second[name] / (1 - 0.995**done)) + 1e-6)
    return network


def _output_slopes(network: Network, states: np.ndarray, symbols: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradients of the mean loss: of the output weights, and of each state."""
    size = symbols.size
    error = _softmax(_product(states, network.classes) + network.class_bias)
    error[np.arange(size), symbol_class(symbols)] -= 1
    error /= size
    back = _product(error, network.classes.T)
    slopes = {"classes": _slope(states, error), "class_bias": error.sum(axis=0),
              "words": np.zeros_like(network.words), "word_bias": np.zeros_like(network.word_bias)}
    for number, at in network.by_class(symbols):
        error = _softmax(_product(states[at], network.words[number]) + network.word_bias[number])
        error[np.arange(at.size), symbols[at] % CLASS_WORDS] -= 1
        error /= size
        slopes["words"][number] = _slope(states[at], error)
        slopes["word_bias"][number] = error.sum(axis=0)
        back[at] += _product(error, network.words[number].T)
    return slopes, back


def _state_slopes(network: Network, symbols: np.ndarray, states: np.ndarray, keep: np.ndarray, trace: list,
                  back: np.ndarray) -> dict:
    """Gradients of the recurrent weights, from the last step of a window to its first."""
    inputs, carried_slope = np.zeros_like(network.inputs), np.zeros_like(network.state)
    later = np.zeros_like(states[0])
    by_symbol = np.empty((*symbols.shape, 3 * STATES), np.float32)
    for i in reversed(range(len(symbols))):
        update, reset, new, carried = trace[i]
        before = states[i]
        new_slope = later * (1 - update) * (1 - new * new)
        update_slope = later * (before - new) * update * (1 - update)
        reset_slope = new_slope * carried * reset * (1 - reset)
        given = np.concatenate([update_slope, reset_slope, new_slope], axis=1) * (symbols[i] >= 0)[:, None]
        by_symbol[i] = given
        given[:, 2 * STATES :] *= reset
        carried_slope += _slope(before, given)
        later = (later * update + _product(given, network.state.T) + back[i]) * keep[i][:, None]
    order = np.argsort(symbols, axis=None, kind="stable")
    found, first = np.unique(symbols.ravel()[order], return_index=True)
    sums = np.add.reduceat(by_symbol.reshape(-1, 3 * STATES)[order], first)
    inputs[found[found >= 0]] = sums[found >= 0]
    return {"inputs": inputs, "state": carried_slope}
