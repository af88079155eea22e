"""64-bit hashes of the words of many texts at once, and of runs of words.

A word is a run of characters other than the space and U+0009 to U+000D.
Hashes are polynomials modulo 2**64 over prefix sums, so the hash of any run
of words costs one subtraction whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i below ``length``."""
    if len(_powers[0]) < length:
        for k, factor in enumerate((BASE, INVERSE)):
            table = np.full(max(length, BYTES_AT_ONCE + 1), factor, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0][:length], _powers[1][:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return values ^ (values >> np.uint64(32))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    powers, _ = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return sums


def runs(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs [start, end) of the values behind ``sums``."""
    _, inverse = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class WordSlice:
    """Words of some consecutive texts.

    ``hashes``, ``starts`` and ``ends`` have an entry per word (positions are
    bytes of ``data``); text i has the words ``bounds[i]`` to ``bounds[i + 1]``
    and the bytes ``edges[i]`` to ``edges[i + 1]``.
    """

    first_text: int
    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def hashed_words(texts: pa.Array, lower: bool = False) -> Iterator[WordSlice]:
    """Words of every text, in slices of about a megabyte; a longer text is a slice of its own.

    Null texts have no words. ``lower`` makes A-Z equal to a-z.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BYTES_AT_ONCE, "right")) - 1)
        part = data[offsets[at] : offsets[stop]]
        edges = offsets[at : stop + 1] - offsets[at]
        inner = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(part))]
        space = _IS_SPACE[part]
        before = np.ones(len(part) + 1, bool)
        before[1:] = space
        before[inner] = True
        after = np.ones(len(part) + 1, bool)
        after[:-1] = space
        after[inner] = True
        starts = np.flatnonzero(before[:-1] & ~space)
        ends = np.flatnonzero(after[1:] & ~space) + 1
        yield WordSlice(at, part, runs(prefix_sums(values[part]), starts, ends), starts, ends, np.searchsorted(starts, edges), edges)
        at = stop
