"""Byte-level BPE encoding and decoding by prefix dynamic programming.

Two tokens are compatible if BPE leaves them apart when their bytes meet. A
sequence is the BPE encoding of its bytes exactly if all neighbours are
compatible, and so every prefix of a text has a single valid last token.
``PrefixTokens`` stores that token for each prefix: an append goes on from the
stored ones, and an edit is encoded anew only until the old tokens fit again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tillroll.llm.pieces import PieceEncoder, binaries, gather, grouped


#: Pairs of tokens whose compatibility a task remembers.
COMPATIBLE_PAIRS = 500_000


class Vocabulary:
    """Tokens by rank. ``ranks`` maps the bytes of each token, all single bytes among them, to its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int]] = {}
        self._apart: dict[tuple[int, int], bool] = {}

    def halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one."""
        if token not in self._halves:
            data = self.tokens[token]
            parts = [bytes([b]) for b in data]
            while len(parts) > 2:
                _, i = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._halves[token] = self.ranks[parts[0]], self.ranks[parts[1]]
        return self._halves[token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens apart.

        Takes back the merges that made them, the latest first. They are apart
        if no merge across the border would have come before one taken back.
        """
        pair = left, right
        known = self._apart.get(pair)
        if known is None:
            before = 1 << 60
            tokens, ranks = self.tokens, self.ranks
            while True:
                across = ranks.get(tokens[left] + tokens[right])
                if across is not None and across < before:
                    known = False
                    break
                undo_left, undo_right = len(tokens[left]) > 1, len(tokens[right]) > 1
                if undo_left and (left > right or not undo_right):
                    before, left = left, self.halves(left)[1]
                elif undo_right:  # of equal merges the left one comes first
                    before, right = right + 1, self.halves(right)[0]
                else:
                    known = True
                    break
            if len(self._apart) > COMPATIBLE_PAIRS:
                self._apart.clear()
            self._apart[pair] = known
        return known


class PrefixTokens:
    """The last token of every prefix of some bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def _token(self, end: int) -> int:
        ranks, data, last = self.vocabulary.ranks, self.data, self.last
        for start in range(max(0, end - self.vocabulary.longest), end):
            token = ranks.get(data[start:end])
            if token is not None and (not start or self.vocabulary.compatible(last[start], token)):
                return token
        raise ValueError("the vocabulary lacks a byte")

    def append(self, more: bytes) -> None:
        first = len(self.data) + 1
        self.data += more
        for end in range(first, len(self.data) + 1):
            self.last.append(self._token(end))

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in the place of the bytes from ``start`` to ``end``."""
        old, moved = self.last, len(new) - (end - start)
        self.data = self.data[:start] + new + self.data[end:]
        self.last = old[: start + 1]
        same = 0  # a token depends on as many prefixes as the longest token has bytes
        for at in range(start + 1, len(self.data) + 1):
            self.last.append(self._token(at))
            same = same + 1 if at > start + len(new) and old[at - moved] == self.last[at] else 0
            if same >= self.vocabulary.longest:
                self.last += old[at - moved + 1 :]
                break

    def tokens(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return out[::-1]


def vocabulary(lines: bytes) -> Vocabulary:
    """Of a rank file: a line with a token in base 64 and its rank for each token."""
    pairs = (line.split() for line in lines.splitlines() if line.strip())
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in pairs})


def _encoder(lines: bytes) -> PieceEncoder:
    """An encoder for one task: what it remembers goes with it, for workers live on between tasks."""
    words = vocabulary(lines)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [PrefixTokens(words, p.encode()).tokens() for p in pieces]
        return np.array([t for x in found for t in x], np.int32), np.array([len(x) for x in found], np.int64)

    return PieceEncoder(encode)


def encode_texts(docs: DataFrame, ranks: bytes, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``token_ids``, 32-bit little-endian integers, of each whole text.

    No text is cut, and strings of special tokens are ordinary text. A null
    text gives no tokens. ``ranks`` is the content of a rank file, a few MB.
    """
    kept = docs.select(*keep)
    schema = StructType([StructField("row", kept.schema), StructField("token_ids", BinaryType())])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            texts = batch.column(1).fill_null("").to_pylist()
            for first, last in grouped(texts):
                values, counts = encoder(texts[first:last])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), binaries(values.astype("<i4"), counts)], schema.names)

    return docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text")).mapInArrow(run, schema).select("row.*", "token_ids")


@lru_cache(2)
def _token_bytes(lines: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = vocabulary(lines).tokens
    held = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    lengths = np.array([len(t) for t in held])
    return np.frombuffer(b"".join(held), np.uint8), np.cumsum(lengths) - lengths, lengths


def decode_tokens(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that ``token_ids`` stand for."""
    schema = StructType([StructField("row", encoded.schema), StructField("decoded", BinaryType())])
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, begins, lengths = _token_bytes(shared.value)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                own = [np.frombuffer(x.as_buffer(), "<i4") if x.is_valid else np.zeros(0, np.int32) for x in part.column(1)]
                ids = np.concatenate(own)
                ends = np.append(0, np.cumsum(lengths[ids]))[np.append(0, np.cumsum([len(x) for x in own]))]
                yield pa.RecordBatch.from_arrays([part.column(0), binaries(data[gather(begins[ids], lengths[ids])], np.diff(ends))], schema.names)

    return encoded.select(F.struct("*").alias("row"), "token_ids").mapInArrow(run, schema).select("row.*", "decoded")
