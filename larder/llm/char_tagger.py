"""A character-level bidirectional LSTM with a conditional random field on top, in numpy.

Tags are 0 for plain text and, for span kind k, 1 + 2k for a span's first character and 2 + 2k for the
others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 96
STRIDE = 48
HIDDEN = 16
PADDING = 0
FORBIDDEN = -1e4

_MARKS = " \t\n@.+-_()%:;,/=\"'[]{}<>|#&*$!?"
_CODES = np.full(129, 6, np.uint8)
_CODES[[*range(97, 123)]], _CODES[[*range(65, 91)]], _CODES[[*range(48, 58)]], _CODES[128] = 1, 2, 3, 4
for _i, _mark in enumerate(_MARKS):
    _CODES[ord(_mark)] = 7 + _i
CODE_COUNT = 7 + len(_MARKS)


def character_codes(text: str) -> np.ndarray:
    """One small number per code point: lower case, upper case, digit, each common mark, not ASCII, other."""
    return _CODES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x, axis):
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


def _run_lstm(codes, inputs, recurrent, keep=False):
    """Hidden states (time, window, unit) of windows of codes (window, time); with ``keep`` also what learning needs."""
    count, length = codes.shape
    hidden, cell = np.zeros((count, HIDDEN), np.float32), np.zeros((count, HIDDEN), np.float32)
    states, kept = np.empty((length, count, HIDDEN), np.float32), []
    for t in range(length):
        total = inputs[codes[:, t]] + hidden @ recurrent
        gates, new = _sigmoid(total[:, :3 * HIDDEN]), np.tanh(total[:, 3 * HIDDEN:])
        into, stay, out = np.split(gates, 3, axis=1)
        if keep:
            kept.append((hidden, cell, into, stay, out, new))
        cell = stay * cell + into * new
        hidden = states[t] = out * np.tanh(cell)
    return states, kept


def _lstm_gradient(codes, recurrent, kept, upstream):
    inputs_slope, recurrent_slope = np.zeros((CODE_COUNT, 4 * HIDDEN), np.float32), np.zeros_like(recurrent)
    hidden_slope = cell_slope = 0
    for t in reversed(range(len(kept))):
        hidden, before, into, stay, out, new = kept[t]
        hidden_slope = hidden_slope + upstream[t]
        squashed = np.tanh(stay * before + into * new)
        cell_slope = cell_slope + hidden_slope * out * (1 - squashed ** 2)
        total = np.concatenate([cell_slope * new * into * (1 - into), cell_slope * before * stay * (1 - stay),
                                hidden_slope * squashed * out * (1 - out), cell_slope * into * (1 - new ** 2)], axis=1)
        np.add.at(inputs_slope, codes[:, t], total)
        recurrent_slope += hidden.T @ total
        hidden_slope, cell_slope = total @ recurrent.T, cell_slope * stay
    return inputs_slope, recurrent_slope


@dataclass
class CharTagger:
    """``weights``: inputs and recurrent weights forwards and backwards, output weights, output bias, tag transitions."""

    kinds: tuple[str, ...]
    weights: list[np.ndarray]

    def scores(self, codes: np.ndarray, keep: bool = False):
        """Tag scores (time, window, tag)."""
        forward = _run_lstm(codes, *self.weights[0:2], keep)
        backward = _run_lstm(codes[:, ::-1], *self.weights[2:4], keep)
        states = np.concatenate([forward[0], backward[0][::-1]], axis=2)
        return states @ self.weights[4] + self.weights[5], states, forward[1], backward[1]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi)."""
        scores = self.scores(codes)[0]
        best, back = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            options = best[:, :, None] + self.weights[6]
            back[t] = options.argmax(axis=1)
            best = np.take_along_axis(options, back[t][:, None].astype(np.int64), 1)[:, 0] + scores[t]
        tags = np.empty(codes.shape, np.int8)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = np.take_along_axis(back[t], tags[:, t, None], 1)[:, 0]
        return tags


def _allowed(tags: int) -> np.ndarray:
    """A span goes on only after its own kind."""
    before, after = np.arange(tags)[:, None], np.arange(tags)[None, :]
    goes_on = (after > 0) & (after % 2 == 0)
    return ~goes_on | (before == after) | (before == after - 1)


def train_tagger(codes: np.ndarray, tags: np.ndarray, kinds: tuple[str, ...], steps: int = 220, batch: int = 48,
                 rate: float = 0.02, seed: int = 3) -> CharTagger:
    """Fit to windows of character codes and their tags (both window by time) with Adam."""
    random = np.random.default_rng(seed)
    count = 1 + 2 * len(kinds)
    shapes = [(CODE_COUNT, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN)] * 2 + [(2 * HIDDEN, count), (count,), (count, count)]
    tagger = CharTagger(kinds, [random.normal(0, 0.2, shape).astype(np.float32) for shape in shapes])
    allowed = _allowed(count)
    tagger.weights[6][~allowed] = FORBIDDEN
    first, second = [np.zeros(s, np.float32) for s in shapes], [np.zeros(s, np.float32) for s in shapes]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(codes), batch)
        slopes = _slopes(tagger, codes[rows], tags[rows].T)
        slopes[6] *= allowed
        now = rate * (1 - step / (steps + 1))
        for weight, slope, m, v in zip(tagger.weights, slopes, first, second, strict=True):
            slope = slope / batch
            m += 0.1 * (slope - m)
            v += 0.01 * (slope ** 2 - v)
            weight -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return tagger


def _slopes(tagger: CharTagger, codes: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
    """Gradient of the negative log-likelihood of ``tags`` (time, window)."""
    scores, states, forward, backward = tagger.scores(codes, keep=True)
    moves = tagger.weights[6]
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, len(scores)):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
    for t in range(len(scores) - 2, -1, -1):
        behind[t] = _log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    chance = np.exp(ahead + behind - total[None, :, None])
    np.put_along_axis(chance, tags[:, :, None], np.take_along_axis(chance, tags[:, :, None], 2) - 1, 2)
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores + behind)[1:, :, None, :] - total[None, :, None, None])
    moves_slope = pairs.sum(axis=(0, 1))
    np.add.at(moves_slope, (tags[:-1], tags[1:]), -1)
    upstream = chance @ tagger.weights[4].T
    codes_back = codes[:, ::-1]
    return [*_lstm_gradient(codes, tagger.weights[1], forward, upstream[:, :, :HIDDEN]),
            *_lstm_gradient(codes_back, tagger.weights[3], backward, upstream[::-1, :, HIDDEN:]),
            np.einsum("tnh,tnk->hk", states, chance), chance.sum(axis=(0, 1)), moves_slope]


def window_starts(length: int, wanted: np.ndarray) -> np.ndarray:
    """Starts of the overlapping windows over a text that hold one of the ``wanted`` positions."""
    slots = np.unique(np.concatenate([wanted // STRIDE, wanted // STRIDE - 1]))
    return slots[(slots >= 0) | (length <= STRIDE)].clip(0) * STRIDE


def cut_windows(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    padded = np.pad(codes, (0, WINDOW), constant_values=PADDING)
    return padded[starts[:, None] + np.arange(WINDOW)]


def join_windows(length: int, starts: np.ndarray, tags: np.ndarray, kinds: tuple[str, ...]) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of a text: each character's tag comes from the window in which it is most central."""
    places = (starts[:, None] + np.arange(WINDOW)).ravel()
    distance = np.tile(np.abs(np.arange(WINDOW) - (WINDOW - 1) / 2), len(starts))
    order = np.lexsort((distance, places))
    places, chosen = places[order], tags.ravel()[order]
    once = np.concatenate([[True], places[1:] != places[:-1]]) & (places < length)
    places, chosen = places[once], chosen[once]
    inside = chosen > 0
    kind = (chosen - 1) // 2
    joined = np.concatenate([[False], (places[1:] == places[:-1] + 1) & inside[:-1] & (kind[1:] == kind[:-1])
                             & (chosen[1:] % 2 == 0)])
    begins = np.flatnonzero(inside & ~joined)
    ends = np.flatnonzero(inside & ~np.append(joined[1:], False))
    return [(int(places[a]), int(places[b]) + 1, kinds[kind[a]]) for a, b in zip(begins, ends, strict=True)]
