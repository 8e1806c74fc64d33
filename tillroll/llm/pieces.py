"""Pre-tokenisation of byte-level BPE as array operations.

Byte-level BPE first splits a text into pieces: contractions, runs of letters,
of digits and of other characters, each with one blank before it, and white
space. Every piece is then encoded on its own. Texts repeat the same pieces over
and over, so that ``PieceEncoder`` encodes each distinct piece once and looks up
the rest by a 64-bit key; two different pieces share a key with a probability
of 2**-64.

The split is that of this pattern, which many public vocabularies use:
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from tillroll.llm.spans import span_keys

#: Characters handled at once, unless a single text is longer.
GROUP_CHARS = 1 << 20
#: Distinct pieces remembered by a task.
REMEMBERED = 1_000_000

LETTER, _NUMBER, _SPACE, _OTHER, _END = range(5)
#: Code points with the Unicode property White_Space.
_WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(1)
def character_kinds() -> np.ndarray:
    """Letter, number, white space or other, by code point."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    major = np.frombuffer("".join(unicodedata.category(chr(c))[0] for c in range(0x110000)).encode(), np.uint8)
    kinds[major == ord("L")] = LETTER
    kinds[major == ord("N")] = _NUMBER
    kinds[_WHITE_SPACE] = _SPACE
    return kinds


@dataclass
class Pieces:
    """Pieces of several texts: code points and where each piece starts and ends; ``counts`` are the pieces of each text."""

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def text(self, i: int) -> str:
        return self.points[self.starts[i] : self.ends[i]].tobytes().decode("utf-32-le")


def split(texts: Sequence[str]) -> Pieces:
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    points = np.frombuffer(("\n".join(texts) + "\n\n\n").encode("utf-32-le"), np.uint32)  # two spare ones
    stops = np.cumsum(lengths + 1) - 1
    kind = character_kinds()[points]
    kind[stops] = kind[-2:] = _END
    begins = np.ones(len(kind), bool)
    begins[1:] = kind[1:] != kind[:-1]
    begins[stops + 1] = True

    last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & (kind[1:] != _END))  # white space before text
    begins[last] = True
    begins[last[points[last] == 0x20] + 1] = False

    mark = np.flatnonzero((points[:-2] == 0x27) & begins[:-2] & (kind[1:-1] == LETTER))
    one, two = points[mark + 1], points[mark + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((two == ord("e")) & np.isin(one, [ord("r"), ord("v")])) | ((one == ord("l")) & (two == ord("l")))
    begins[mark[short | long] + 1] = False
    begins[mark[short] + 2] = True
    begins[mark[long] + 3] = True

    edges = np.flatnonzero(begins)
    real = kind[edges] != _END
    starts, ends = edges[real], np.append(edges[1:], len(kind))[real]
    return Pieces(points, starts, ends, np.diff(np.searchsorted(starts, stops), prepend=0))


def grouped(texts: Sequence[str], limit: int = GROUP_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``limit`` characters together."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def gather(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes of the concatenated ranges that start at ``begins`` and have ``counts`` entries."""
    done = np.cumsum(counts)
    return np.arange(done[-1] if len(done) else 0) + np.repeat(begins - done + counts, counts)


def binaries(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` as binary values."""
    offsets = np.append(0, np.cumsum(counts)) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


class PieceEncoder:
    """Encodes texts piece by piece and remembers what each distinct piece gave.

    ``encode`` turns a list of pieces into one array of values and the number
    of values of each piece.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.begins = self.counts = np.zeros(0, np.int64)
        self.values = np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        if len(self.keys) + len(keys) > REMEMBERED:
            self._forget()
        values, counts = self.encode(pieces)
        slots = len(self.counts) + np.arange(len(keys))
        self.begins = np.append(self.begins, len(self.values) + np.cumsum(counts) - counts)
        self.counts = np.append(self.counts, counts)
        self.values = np.append(self.values, values.astype(np.int32))
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys, self.slots = np.insert(self.keys, at, keys[order]), np.insert(self.slots, at, slots[order])

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 if it is new."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.slots[at], -1)

    def look_up(self, keys: np.ndarray, text: Callable[[int], str]) -> np.ndarray:
        """Slot of each key's values; ``text`` gives the piece at an index, which is encoded if it is new."""
        codes, distinct = pd.factorize(keys)
        slots = self._find(distinct)
        if (slots < 0).any():
            first = np.zeros(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            new = np.flatnonzero(slots < 0)
            if len(self.keys) + len(new) > REMEMBERED:
                self._forget()
                new = np.arange(len(distinct))
            self._learn(distinct[new], [text(i) for i in first[new]])
            slots = self._find(distinct)
        return slots[codes]

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The values of all texts in order, and the number of values of each text."""
        pieces = split(texts)
        slots = self.look_up(span_keys(pieces.points.view(np.uint8), pieces.starts * 4, pieces.ends * 4), pieces.text)
        counts = self.counts[slots]
        totals = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(pieces.counts))]
        return self.values[gather(self.begins[slots], counts)], np.diff(totals)
