"""Whole-text word and shingle hashing over Arrow string columns, vectorised with numpy.

Texts stay as the UTF-8 bytes Arrow delivers. A batch is worked on in slices of a few
megabytes, so memory does not depend on how many long texts a batch holds; one text is
never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000
_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def byte_set(members: bytes) -> np.ndarray:
    """A 256-entry truth table of the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Space and the control characters tab to carriage return separate words.
WHITE_SPACE = byte_set(b"\x20\x09\x0a\x0b\x0c\x0d")
#: ASCII letters and digits and every byte of a non-ASCII character.
ALPHANUMERIC = byte_set(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each starts (one more entry
    than texts). A null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding at most ``limit`` bytes each; a longer text is alone in its range."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1
        high = min(max(high, low + 1), rows)
        yield low, high
        low = high


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values whose high bits depend on all input bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@cache
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


_powers: list[np.ndarray] = []


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of an odd multiplier modulo 2**64 and of its inverse, from exponent 0."""
    if not _powers or len(_powers[0]) < size:
        size = max(size, SLICE_BYTES + 1)
        tables = []
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
            table = np.full(size, base & _MASK, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers[:] = tables
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span that depends on its bytes alone, not on its position."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * power[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


@dataclass
class Words:
    """The words of several texts in order: byte spans, hashes, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def texts(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> Words:
    """Maximal runs of ``member`` bytes within each text."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[:-1] = member[data]
    before = np.zeros(len(data) + 1, np.int8)
    before[1:] = inside[:-1]
    edges = offsets[1:-1]  # a run that crosses two texts is two words
    begins, stops = inside > before, inside < before
    cut = edges[(inside[edges] & before[edges]).astype(bool)]
    begins[cut] = stops[cut] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``width`` words within a text, and the number of its first word."""
    count = len(found.hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = found.hashes[:count].copy()
    for step in range(1, width):
        value = value * np.uint64(_MULTIPLIER) + found.hashes[step : step + count]
    whole = np.ones(count, bool)
    for step in range(1, width):  # runs that reach into the next text
        late = found.bounds[1:-1] - step
        whole[late[(late >= 0) & (late < count)]] = False
    first = np.flatnonzero(whole)
    return mix(value[first]), first
