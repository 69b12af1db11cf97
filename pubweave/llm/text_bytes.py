"""Words and hashes of whole texts, computed over UTF-8 bytes in Arrow batches with numpy.

Texts are taken in slices of a few megabytes, so memory stays bounded whatever a batch holds.  All
hashes are 64 bits wide and derive from one polynomial over the bytes: any stretch of a text is
hashed in constant time, and equal stretches have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Lower-cases A-Z and leaves all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
#: Bytes of words that consist of digits, letters a-z (after lower-casing) and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def _powers(base: int, size: int, kept: dict = {}) -> np.ndarray:
    have = kept.get(base)
    if have is None or len(have) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = kept[base] = np.multiply.accumulate(steps)
    return have[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class StretchHasher:
    """Hashes of any stretches of a byte array."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=self.sums[1:])
        self.back = _powers(_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


@dataclass
class Texts:
    """Some whole texts: ``data[bounds[i]:bounds[i + 1]]`` is row ``first + i`` of its batch."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in slices of about ``limit`` bytes; null counts as empty.

    Only a single text longer than ``limit`` makes a larger slice, on its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        stop = min(stop, len(column))
        bounds = offsets[row : stop + 1]
        yield Texts(row, data[bounds[0] : bounds[-1]], bounds - bounds[0])
        row = stop


@dataclass
class Words:
    """Words of a slice of texts: hash of each, its text's number, each text's first word, and the words' places."""

    hashes: np.ndarray
    text: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def word_hashes(texts: Texts, is_word: np.ndarray, part_before: np.ndarray | None = None) -> Words:
    """Lower-case A-Z and hash every maximal run of bytes marked in ``is_word``, a table of 256.

    With ``part_before``, another such table, runs are also parted between a letter a-z and a byte marked there.
    """
    data = LOWER[texts.data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    begins, ends = inside[:-1].copy(), inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends &= ~inside[1:]
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    if part_before is not None:
        parted = part_before[data[1:]] & (data[:-1] >= 97) & (data[:-1] <= 122)
        begins[1:] |= parted
        ends[:-1] |= parted
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    bounds = np.searchsorted(starts, texts.bounds)
    counts = np.diff(bounds)
    return Words(StretchHasher(data)(starts, stops), np.repeat(np.arange(len(texts)), counts), bounds, starts, stops)


def hash_words(text: str) -> np.ndarray:
    """Hashes of the alphanumeric words of one text, as :func:`word_hashes` gives them."""
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(Texts(0, data, np.array([0, len(data)])), ALPHANUMERIC).hashes
