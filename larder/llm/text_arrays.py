"""Array arithmetic on the UTF-8 bytes of Arrow text columns.

Tasks that look at every word of a text work on slices of a column: the texts
of some rows as one byte array, each followed by a space, so that words never
run from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
WORD_SHINGLE_SEED = 20_240_817

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


@dataclass
class TextSlice:
    """Rows ``first`` to ``first + len(starts)`` of a column; text i is ``data[starts[i]:ends[i]]``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of about ``slice_bytes``; a longer text is a slice of its own.

    Null texts count as empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        own = offsets[first:last + 1] - offsets[first]
        joined = np.insert(data[offsets[first]:offsets[last]], own[1:], 0x20)
        shift = np.arange(last - first)
        yield TextSlice(first, joined, own[:-1] + shift, own[1:] + shift)
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly over all 64-bit values (one to one)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(kind: str, length: int) -> np.ndarray:
    if len(_powers[kind]) < length:
        factors = np.full(length, _BASE if kind == "up" else _BASE_INVERSE, np.uint64)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors)
    return _powers[kind][:length]


def _byte_values(lower_ascii: bool) -> np.ndarray:
    codes = np.arange(256)
    if lower_ascii:
        codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    return mix(codes.astype(np.uint64) + np.uint64(WORD_SHINGLE_SEED))


_VALUES = {True: _byte_values(True), False: _byte_values(False)}


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end; words are what white space (0x20, 0x09-0x0D) leaves."""
    edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False, append=False))
    return edges[::2], edges[1::2]


def word_hashes(part: TextSlice, lower_ascii: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and for each text where its words begin (one more entry at the end).

    With ``lower_ascii`` A-Z count as a-z.
    """
    begins, ends = word_edges(part.data)
    sums = np.zeros(len(part.data) + 1, np.uint64)
    np.cumsum(_VALUES[lower_ascii][part.data] * _power_table("up", len(part.data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * _power_table("down", len(part.data) + 1)[begins])
    return hashes, np.append(np.searchsorted(begins, part.starts), len(begins))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words of one text; of the whole text where it has fewer words."""
    size = min(size, len(words))
    if not size:
        return words
    total = words[:len(words) - size + 1].copy()
    for step in range(1, size):
        total = mix(total) + words[step:len(words) - size + 1 + step]
    return mix(total + np.uint64(size))
