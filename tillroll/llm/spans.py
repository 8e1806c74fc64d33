"""Words of UTF-8 text as array operations over Arrow buffers.

A Spark task gets its rows as Arrow batches. The functions here cut the bytes
of many texts into words at once and give every word a 64-bit key, so that
operators compare integers instead of strings. Equal words always have equal
keys; words of up to eight bytes and equal length never share a key, longer
ones do with a probability of about 2**-64 for each pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about so many bytes, which bounds memory.
SLICE_BYTES = 2 << 20
#: Spans over this length are hashed one by one.
LONG_SPAN = 4096

_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_TAIL = np.array([0] + [(1 << (8 * n)) - 1 for n in range(1, 9)], np.uint64)

BYTES = np.arange(256)
#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANK = np.isin(BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Digits, a-z and every byte of a character outside ASCII.
WORD_CHARACTER = ((BYTES >= 0x30) & (BYTES <= 0x39)) | ((BYTES >= 0x61) & (BYTES <= 0x7A)) | (BYTES >= 0x80)
#: A-Z to a-z, other bytes as they are.
LOWER = np.where((BYTES >= 0x41) & (BYTES <= 0x5A), BYTES + 32, BYTES).astype(np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly; a one-to-one map."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


@dataclass
class Slice:
    """Consecutive texts of a batch: their bytes, followed by eight spare ones, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """True bytes of each text."""
        total = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def owners(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text of each span, given the ascending starts, and the number of spans of each text."""
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return np.repeat(np.arange(self.rows), counts), counts


def slices(column: pa.Array, table: np.ndarray | None = None, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of about ``limit`` bytes; a longer text is a slice of its own.

    Null counts as empty text. ``table`` replaces each byte, as ``LOWER`` does.
    """
    if len(column) == 0:
        return
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        part = data[offsets[first] : offsets[last]]
        own = np.zeros(len(part) + 8, np.uint8)
        own[:-8] = part if table is None else table[part]
        yield Slice(first, own, offsets[first : last + 1] - offsets[first])
        first = last


def words(part: Slice, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes for which the table ``inside`` is true, none across two texts."""
    mask = inside[part.data[:-8]]
    if not len(mask):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins, stops = mask.copy(), mask.copy()
    begins[1:] &= ~mask[:-1]
    stops[:-1] &= ~mask[1:]
    edges = part.offsets[:-1]
    edges = edges[edges < len(mask)]
    begins[edges] = mask[edges]
    edges = edges[edges > 0] - 1
    stops[edges] = mask[edges]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def span_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key for the bytes of each span; ``data`` has eight spare bytes at its end."""
    length = ends - starts
    keys = mixed(length.astype(np.uint64) + _A)
    eight = np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))
    todo, at, left = np.arange(len(starts)), starts, length
    if len(length) and length.max() > LONG_SPAN:
        for i in np.flatnonzero(length > LONG_SPAN):
            digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
            keys[i] = np.frombuffer(digest, np.uint64)[0]
        todo = np.flatnonzero((length > 0) & (length <= LONG_SPAN))
        at, left = starts[todo], length[todo]
    elif len(length) and length.min() == 0:
        todo = np.flatnonzero(length)
        at, left = starts[todo], length[todo]
    while len(todo):
        chunk = eight[at] & _TAIL[np.minimum(left, 8)]
        if len(todo) == len(keys):
            keys = mixed(keys ^ chunk)
        else:
            keys[todo] = mixed(keys[todo] ^ chunk)
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return keys


def window_keys(keys: np.ndarray, size: int) -> np.ndarray:
    """A key for each run of ``size`` consecutive keys; empty if there are fewer."""
    n = len(keys) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = keys[:n].copy()
    for j in range(1, size):
        out *= _A
        out ^= keys[j : j + n]
        out ^= out >> np.uint64(29)
    return mixed(out)
