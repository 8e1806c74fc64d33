"""Token counts of whole texts without encoding them.

The merges of byte-pair encoding run on a heap of adjacent pairs over a linked
list of symbols. A merge takes one symbol away, so that a text's tokens number
its first symbols less its merges; no token ids are made.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.llm.pieces import PieceEncoder, grouped


@lru_cache(1)
def byte_letters() -> dict[str, int]:
    """The printable letter by which byte-level vocabularies write each byte.

    Printable Latin-1 bytes stand for themselves, the others for letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Merges:
    """Merge ranks of adjacent tokens, in the order of a tokenizer file."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.ids: dict[bytes, int] = {bytes([b]): b for b in range(256)}
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            made = self.ids.setdefault(left + right, len(self.ids))
            self.ranks.setdefault((self.ids[left], self.ids[right]), (rank, made))

    def count(self, data: bytes) -> int:
        """Tokens of one piece."""
        symbols: list[int] = list(data)
        size = tokens = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks = self.ranks
        heap = []
        for at, pair in enumerate(zip(symbols, symbols[1:], strict=False)):
            if pair in ranks:
                heap.append((ranks[pair][0], at, pair))
        heapq.heapify(heap)
        while heap:
            _, at, pair = heapq.heappop(heap)
            follower = after[at]
            if symbols[at] != pair[0] or follower >= size or symbols[follower] != pair[1]:
                continue  # one of the two has been merged meanwhile
            symbols[at], symbols[follower] = ranks[pair][1], -1
            tokens -= 1
            after[at] = beyond = after[follower]
            if beyond < size:
                before[beyond] = at
                pair = symbols[at], symbols[beyond]
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair][0], at, pair))
            if (left := before[at]) >= 0:
                pair = symbols[left], symbols[at]
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair][0], left, pair))
        return tokens


def special_strings(tokenizer: dict) -> list[str]:
    """Strings that the tokenizer takes out of a text as one token each, the longest first."""
    return sorted((t["content"] for t in tokenizer["added_tokens"]), key=len, reverse=True)


def check_byte_level(tokenizer: dict) -> None:
    """Raise unless pieces can be encoded one by one as ``pieces`` splits them."""
    before = tokenizer["pre_tokenizer"] or {}
    plain = not any(t[k] for t in tokenizer["added_tokens"] for k in ("lstrip", "rstrip", "single_word"))
    model = tokenizer["model"]
    if tokenizer["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True) or not plain or model["type"] != "BPE" or model.get("dropout"):
        raise ValueError("not a plain byte-level BPE tokenizer")


def parted(texts: list[str], special: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts cut at special strings: the parts between them, the parts of each text, and what special string follows each part (-1: none)."""
    if not any(s in text for s in special for text in texts):
        return texts, np.ones(len(texts), np.int64), np.full(len(texts), -1)
    cut = re.compile("(" + "|".join(map(re.escape, special)) + ")")
    parts, counts, follows = [], [], []
    for text in texts:
        found = cut.split(text)
        parts += found[::2]
        counts.append(len(found[::2]))
        follows += [special.index(s) for s in found[1::2]] + [-1]
    return parts, np.array(counts), np.array(follows)


@lru_cache(2)
def _counter(content: bytes) -> tuple[PieceEncoder, list[str]]:
    tokenizer = json.loads(content)
    check_byte_level(tokenizer)
    letters = byte_letters()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"])
    merges = Merges([tuple(bytes(letters[c] for c in side) for side in pair) for pair in pairs])

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return np.array([merges.count(p.encode()) for p in pieces]), np.ones(len(pieces), np.int64)

    return PieceEncoder(encode), special_strings(tokenizer)


def count_tokens(docs: DataFrame, tokenizer: bytes, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    ``tokenizer`` is the content of a tokenizer file. A special string within a
    text is one token. A null or empty text has no bytes and no tokens.
    """
    schema = StructType([StructField("row", docs.select(*keep).schema), StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, special = _counter(shared.value)
        for batch in batches:
            texts, totals = batch.column(2).fill_null("").to_pylist(), []
            for first, last in grouped(texts):
                parts, counts, follows = parted(texts[first:last], special)
                values, pieces = counter(parts)
                sums = np.append(0, np.cumsum(values))[np.append(0, np.cumsum(pieces))]
                edges = np.append(0, np.cumsum(counts))
                totals.append(np.diff(sums[edges]) + np.diff(np.append(0, np.cumsum(follows >= 0))[edges]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.concatenate(totals) if totals else [], pa.int64())], schema.names)

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    return docs.select(F.struct(*keep).alias("row"), size.alias("n_bytes"), F.col(text_col).alias("text")).mapInArrow(run, schema).select("row.*", "n_bytes", "n_tokens")
