"""Vectorised hashing of words, lines and substrings over Arrow text columns.

A :class:`TextBlock` lays the UTF-8 bytes of several texts side by side in one
numpy array. A running polynomial hash over these bytes gives the 64-bit hash
of any byte range in constant time, so words, lines, line segments and
sentences of a whole batch are hashed without a Python loop over them.

Hashes depend only on the bytes hashed, never on the batch, so equal strings
hash equally in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text laid side by side at once; longer single texts make a block of their own.
BLOCK_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def byte_class(*spans: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes of the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in spans:
        table[low : high + 1] = True
    return table


#: Bytes that separate words when words are runs of anything but white space.
WHITE_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (a bijection)."""
    with np.errstate(over="ignore"):
        v = values ^ (values >> np.uint64(30))
        v = v * np.uint64(0xBF58476D1CE4E5B9)
        v ^= v >> np.uint64(27)
        v = v * np.uint64(0x94D049BB133111EB)
        return v ^ (v >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


class TextBlock:
    """Texts side by side. ``bounds[i]:bounds[i + 1]`` are the bytes of text ``i``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every maximal run of bytes for which the lookup table ``member`` is true; runs stop at the end of a text."""
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[:-1] = member[self.data]
        step = np.diff(inside, prepend=np.int8(0))
        starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
        cuts = np.unique(self.bounds[1:-1])
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        cuts = cuts[(inside[cuts] == 1) & (inside[cuts - 1] == 1)]
        if len(cuts):
            starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        return starts, ends

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def characters(self) -> tuple[TextBlock, np.ndarray]:
        """The texts with one number per character instead of its bytes, and each byte position's place there."""
        lead = self.data & 0xC0 != 0x80
        place = np.append(0, np.cumsum(lead))
        if lead.all():
            return self, place
        at = np.flatnonzero(lead)
        sizes = np.diff(np.append(at, len(self.data)))
        codes = self.data[at].astype(np.uint32)
        for i in (1, 2, 3):
            more = np.flatnonzero(sizes > i)
            codes[more] = codes[more] << 8 | self.data[at[more] + i]
        return TextBlock(codes, place[self.bounds]), place

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of ranges of ``data``; equal content gives equal hashes."""
        powers, inverses = _power_tables(len(self.data) + 1)
        with np.errstate(over="ignore"):
            if self._sums is None:
                self._sums = np.zeros(len(self.data) + 1, np.uint64)
                values = _BYTE_VALUES[self.data & 255]
                if self.data.dtype != np.uint8:
                    wide = np.flatnonzero(self.data > 255)
                    values[wide] ^= mix((self.data[wide] >> 8).astype(np.uint64))
                np.cumsum(values * powers[: len(self.data)], dtype=np.uint64, out=self._sums[1:])
            return mix((self._sums[ends] - self._sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def text_blocks(column: pa.Array | pa.ChunkedArray, lower: bool = False, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, TextBlock]]:
    """Cut a text column into blocks of about ``limit`` bytes: (index of the first text, block). Null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string()).cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        part = data[offsets[first] : offsets[last]]
        yield first, TextBlock(ASCII_LOWER[part] if lower else part, offsets[first : last + 1] - offsets[first])
        first = last


def shingle_hashes(words: np.ndarray, owner: np.ndarray, size: int, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and where each text's runs start (``texts + 1`` bounds).

    A text with fewer words, but not none, has its whole word sequence as its only run.
    """
    counts = np.bincount(owner, minlength=texts)
    begins = np.concatenate([[0], np.cumsum(counts)])
    runs = np.where(counts == 0, 0, np.maximum(1, counts - size + 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(begins[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    end = np.repeat(begins[1:], runs)
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    with np.errstate(over="ignore"):
        for i in range(size):
            here = np.where(first + i < end, padded[first + i], np.uint64(0))
            total = mix(total * np.uint64(0x9E3779B97F4A7C15) + here)
    return total, bounds
