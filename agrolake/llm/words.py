"""Vectorised word hashing for Arrow batches of texts.

Word statistics over whole corpora need billions of small hashes. These helpers work on the
UTF-8 bytes of a slice of texts at once with numpy, so a word costs nanoseconds rather than a
Python object. They run inside Spark tasks; Spark decides which texts a task holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(_PRIME, -1, 1 << 64)
_STEP = np.uint64(0xD1342543DE82EF95)


def _lower_ascii() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = _lower_ascii()

#: Words are runs of anything but a space and the control characters tab to carriage return.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Words are runs of ASCII letters, digits and characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_PRIME))
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < size:
        size = max(size, SLICE_BYTES + (SLICE_BYTES >> 2))
        for name, base in (("up", _PRIME), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """The words of a slice of texts, in order.

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``) have one entry per word;
    ``first[i]:first[i + 1]`` are the words of text ``i``, whose bytes are
    ``data[offsets[i]:offsets[i + 1]]``. ``sums`` are running hash sums over the bytes.
    """

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def beginnings(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word; a shorter word's end is its own."""
        stops = np.minimum(self.starts + size, self.ends)
        return mix((self.sums[stops] - self.sums[self.starts]) * _power_tables(len(self.data))[1][self.starts]
                   + np.uint64(size))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of about ``limit`` bytes: first row, bytes and offsets.

    A text is never cut; one longer than the limit makes a slice of its own. Null reads as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def words_of(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = SPACED) -> Words:
    """Find and hash the words of a slice, with A-Z read as a-z."""
    size = len(data)
    data = LOWER[data]
    if not size:
        none = np.empty(0, np.int64)
        return Words(data, offsets, none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64),
                     np.zeros(1, np.uint64))
    word = inside[data]
    begins, closes = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < size)]
    begins[edges] = word[edges]
    closes[edges - 1] = word[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    up, down = _power_tables(size)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(data, offsets, hashes, starts, ends, np.searchsorted(starts, offsets), sums)


def shingles_of(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the first run of each text.

    A text with fewer words, but at least one, has one run: its whole sequence.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(runs)))
    count = len(words.hashes)
    rolled = np.zeros(max(count - width + 1, 0), np.uint64)
    for k in range(width):
        rolled = rolled * _STEP + words.hashes[k:k + len(rolled)]
    text = np.repeat(np.arange(len(counts)), runs)
    where = words.first[text] + np.arange(first[-1]) - first[text]
    out = np.zeros(first[-1], np.uint64)
    whole = counts[text] >= width
    out[whole] = rolled[where[whole]]
    for at in np.flatnonzero(~whole):
        value = np.uint64(counts[text[at]])
        for one in words.hashes[words.first[text[at]]:words.first[text[at] + 1]]:
            value = np.uint64((int(value) * int(_STEP) + int(one)) & 0xFFFFFFFFFFFFFFFF)
        out[at] = value
    return mix(out), first


def code_point_starts(data: np.ndarray) -> np.ndarray:
    """Running count of characters before each byte, to turn byte positions into characters."""
    return np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
