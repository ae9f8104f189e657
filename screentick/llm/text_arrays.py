"""Whole batches of text as numpy arrays: words, word hashes and window hashes.

A batch of texts is one run of UTF-8 bytes, so words can be found and hashed
for all texts at once, without a Python string per word. Work is cut into
slices of about half a megabyte (always at text borders), which bounds the memory of
the temporary arrays; only a single longer text makes a longer slice. Hashing cuts
such a text into stretches, so the tables a process keeps don't grow with it.

A word is a run of bytes other than space and the controls 0x09 to 0x0D.
Hashes are 64-bit polynomials of random byte values, the same in every process.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000
# Bytes or words that are hashed at once.
STRETCH = 1 << 20

# The C library's call that returns freed memory, where it has one.
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: np.uint64):
        self._base = base
        self._inverse = np.uint64(pow(int(base), -1, 1 << 64))
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, size: int) -> None:
        if len(self.up) < size:
            size = 1 << (size - 1).bit_length()
            self.up, self.down = (
                np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base)], dtype=np.uint64)
                for base in (self._base, self._inverse)
            )


_BYTE_POWERS = _Powers(_MULTIPLIER)
_WORD_POWERS = _Powers(_WORD_MULTIPLIER)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the border of each text in them.

    A null text counts as empty. Text ``i`` is ``data[borders[i]:borders[i + 1]]``.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    borders = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[borders[0] : borders[-1]], borders - borders[0]


def slices(borders: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes together, at least one text each.

    Afterwards unused memory is given back to the system, as Spark keeps Python
    processes for later tasks.
    """
    first = 0
    while first < len(borders) - 1:
        last = max(first + 1, int(np.searchsorted(borders, borders[first] + size, "right")) - 1)
        yield first, last
        first = last
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes ``data[start:end]``; runs are in order and apart."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = int(np.searchsorted(ends, origin + STRETCH, "right"))
        if last > first:
            part = slice(first, last)
            hashes[part] = _hash_stretch(data[origin : ends[last - 1]], starts[part] - origin, ends[part] - origin)
        else:  # a single longer run
            last = first + 1
            hashes[first] = _hash_long_run(data[origin : ends[first]])
        first = last
    return hashes


def _hash_long_run(data: np.ndarray) -> np.uint64:
    total = len(data)
    _BYTE_POWERS.reach(STRETCH)
    for at in range(0, len(data), STRETCH):
        part = _BYTE_VALUES[data[at : at + STRETCH]]
        part *= _BYTE_POWERS.up[: len(part)]
        total += int(part.sum()) * pow(int(_MULTIPLIER), at, 1 << 64)
    return mix(np.array([total % (1 << 64)], np.uint64))[0]


def _hash_stretch(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    _BYTE_POWERS.reach(len(data) + 1)
    values = _BYTE_VALUES[data]
    values *= _BYTE_POWERS.up[: len(data)]
    values = np.append(values, np.uint64(0))
    bounds = np.empty(2 * len(starts), np.int64)
    bounds[0::2], bounds[1::2] = starts, ends
    sums = np.add.reduceat(values, bounds)[::2]
    return mix(sums * _BYTE_POWERS.down[starts] + (ends - starts).astype(np.uint64))


def find_words(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and where each text's words begin in that list."""
    inside = np.ones(len(data) + 2, np.int8)
    inside[0] = inside[-1] = 0
    inside[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts = np.flatnonzero((inside[1:-1] == 1) & (inside[:-2] == 0))
    inner = borders[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(data))])
    # A word that runs across a text border is one word on each side of it.
    cut = inner[(inside[inner] == 1) & (inside[inner + 1] == 1)]
    ends = np.flatnonzero((inside[1:-1] == 1) & (inside[2:] == 0)) + 1
    if len(cut):
        starts, ends = np.sort(np.r_[starts, cut]), np.sort(np.r_[ends, cut])
    return starts, ends, np.searchsorted(starts, borders)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive word hashes, in order."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    if count > STRETCH:
        parts = range(0, count, STRETCH)
        return np.concatenate([window_hashes(words[at : at + STRETCH + size - 1], size) for at in parts])
    _WORD_POWERS.reach(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _WORD_POWERS.up[: len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:count]) * _WORD_POWERS.down[:count])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + length - 1`` of every range, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
