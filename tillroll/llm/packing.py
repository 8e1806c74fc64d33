"""Training sequences packed with as few gaps as possible.

``pack`` deals pieces of text into sequences of a fixed capacity with a grouping
genetic algorithm. A solution is a set of sequences, not an order of pieces: a
crossover takes whole well-filled sequences from one parent, drops those of the
other that hold any of the same pieces, and puts the displaced pieces where they
fit best. The search ends early at a number of sequences that none can beat.

Pieces are dealt to blocks of bounded size. Several islands evolve solutions for
the same block apart from each other and then send their elite, the best solution,
to the next island. In the end each block gives up its emptiest sequence, and
what was in these is packed in the same way, until a single block is left.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from tillroll.llm.frames import held, join_counted
from tillroll.llm.pieces import PieceEncoder, gather
from tillroll.llm.spans import BLANK, BYTES, LOWER, Slice, slices, span_keys

#: Pieces of a block, about.
BLOCK_PIECES = 8192
#: Islands that evolve a block, exchanges of their elites, offspring between them and solutions on an island.
ISLANDS, EPOCHS, OFFSPRING, POPULATION = 3, 3, 60, 8

#: Tokens and pieces of each sequence.
Solution = list[tuple[int, list[int]]]


class Island:
    """Solutions for some pieces, given by their sizes."""

    def __init__(self, sizes: Sequence[int], capacity: int, seed: int):
        self.sizes, self.capacity, self.random = sizes, capacity, random.Random(seed)
        self.least = max(1, -(-sum(sizes) // capacity))

    @staticmethod
    def cost(solution: Solution) -> tuple[int, int]:
        """Fewer sequences are better, then full ones beside empty ones."""
        return len(solution), -sum(fill * fill for fill, _ in solution)

    def fitted(self, solution: Solution, pieces: Sequence[int]) -> Solution:
        """The solution with more pieces, each in turn where it leaves the least room."""
        solution = list(solution)
        with_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        rooms = 0  # bit r is set if a sequence has room for r
        for number, (fill, _) in enumerate(solution):
            with_room[self.capacity - fill].append(number)
            rooms |= 1 << self.capacity - fill
        for piece in pieces:
            size = self.sizes[piece]
            enough = rooms >> size
            if enough:
                room = size + (enough & -enough).bit_length() - 1
                number = with_room[room].pop()
                if not with_room[room]:
                    rooms ^= 1 << room
            else:
                room, number = self.capacity, len(solution)
                solution.append((0, []))
            fill, held_there = solution[number]
            solution[number] = fill + size, [*held_there, piece]
            with_room[room - size].append(number)
            rooms |= 1 << room - size
        return solution

    def largest_first(self, pieces: Sequence[int], noise: float = 0.0) -> list[int]:
        return sorted(pieces, key=lambda i: -self.sizes[i] * (1 - noise * self.random.random()))

    def crossed(self, one: Solution, other: Solution) -> Solution:
        """``one`` with some of the best-filled sequences of ``other``."""
        best = sorted(other, key=lambda s: s[0], reverse=True)[: len(other) // 2 + 1]
        injected = self.random.sample(best, self.random.randint(1, len(best)))
        there = {i for _, pieces in injected for i in pieces}
        kept, displaced = [], []
        for sequence in one:
            if there.isdisjoint(sequence[1]):
                kept.append(sequence)
            else:
                displaced += [i for i in sequence[1] if i not in there]
        return self.fitted(kept + injected, self.largest_first(displaced, 0.1))

    def evolve(self, migrants: list[list[list[int]]]) -> Solution:
        """The best solution found from the migrants, given as pieces of each sequence, or from none."""
        everything = range(len(self.sizes))
        found = [[(sum(self.sizes[i] for i in pieces), pieces) for pieces in migrant] for migrant in migrants]
        ranked = [(self.cost(s), s) for s in found or [self.fitted([], self.largest_first(everything))]]
        best = min(ranked, key=lambda r: r[0])
        for _ in range(OFFSPRING):
            if best[0][0] <= self.least:
                break
            while len(ranked) < POPULATION:
                ranked.append((self.cost(s := self.fitted([], self.largest_first(everything, 0.3))), s))
            one, other = self.random.sample(ranked, 2)
            child = self.crossed(one[1], other[1])
            worst = max(range(POPULATION), key=lambda i: ranked[i][0])
            ranked[worst] = self.cost(child), child
            best = min(best, ranked[worst], key=lambda r: r[0])
        return best[1]


def _evolved(pieces: DataFrame, capacity: int) -> DataFrame:
    """``item``, ``size``, ``block``, ``sequence``, ``offset`` and ``emptiest`` (whether the sequence is its block's emptiest)."""
    schema = "block bigint, island int, item bigint, size int, sequence int, offset int, emptiest boolean, sequences int, least int"

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        block, number = table["block"][0].as_py(), table["island"][0].as_py()
        island = Island(table["size"].to_pylist(), capacity, hash((block, number)))
        migrants = []
        for name in ("own", "guest"):
            if not table[name].null_count:
                places = pd.Series(range(len(table))).groupby(table[name].to_numpy())
                migrants.append([list(rows) for rows in places.indices.values()])
        solution = island.evolve(migrants)
        emptiest = min(range(len(solution)), key=lambda s: solution[s][0])
        sequence, offset = np.zeros(len(table), np.int32), np.zeros(len(table), np.int32)
        for i, (_, own) in enumerate(solution):
            sequence[own] = i
            offset[own] = np.cumsum([0, *(island.sizes[p] for p in own[:-1])])
        columns = {name: table[name] for name in ("block", "island", "item", "size")}
        counts = {name: pa.repeat(pa.scalar(n, pa.int32()), len(table)) for name, n in (("sequences", len(solution)), ("least", island.least))}
        return pa.table(columns | {"sequence": sequence, "offset": offset, "emptiest": sequence == emptiest} | counts)

    unknown = F.lit(None).cast("int")
    islands = F.sequence(F.lit(0), F.lit(ISLANDS - 1))
    rows = pieces.withColumns({"island": F.explode(islands), "own": unknown, "guest": unknown})
    block = Window.partitionBy("block")  # of bounded size
    done = []
    for epoch in range(EPOCHS):
        found = rows.groupBy("block", "island").applyInArrow(run, schema)
        ends = (F.col("best.sequences") <= F.min("least").over(block)) | F.lit(epoch == EPOCHS - 1)
        judged = held(found.withColumn("best", F.min(F.struct("sequences", "island")).over(block)).withColumn("ends", ends))
        done.append(judged.where("ends and island = best.island"))
        if judged.where("not ends").isEmpty():
            break
        places = F.map_from_entries(F.collect_list(F.struct("island", "sequence"))).alias("places")
        left = judged.where("not ends").groupBy("block", "item", "size").agg(places)
        own, guest = F.col("places")[F.col("island")], F.col("places")[F.pmod(F.col("island") - 1, F.lit(ISLANDS))]
        rows = left.withColumn("island", F.explode(islands)).select("block", "island", "item", "size", own.alias("own"), guest.alias("guest"))
    return reduce(DataFrame.unionByName, done).select("item", "size", "block", "sequence", "offset", "emptiest")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``item``, ``sequence`` (any numbers) and ``offset`` for each row of ``pieces``.

    ``pieces`` are written rows of ``item`` (distinct whole numbers) and ``size``, from
    0 to ``capacity``. The pieces of a sequence follow each other without gaps. No
    pieces give no rows.
    """
    left, packed = pieces.select("item", "size"), []
    while True:
        blocks = left.count() // BLOCK_PIECES + 1
        found = held(_evolved(left.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks))), capacity))
        sequence = (F.lit(len(packed)) * (1 << 56) + F.col("block") * (1 << 24) + F.col("sequence")).alias("sequence")
        packed.append(found.where(F.lit(blocks == 1) | ~F.col("emptiest")).select("item", sequence, F.col("offset").cast("long")))
        if blocks == 1:
            return reduce(DataFrame.unionByName, packed)
        left = found.where("emptiest").select("item", "size")


_LETTER, _DIGIT, _MARK, _WIDE = range(1, 5)
_KINDS = np.select(
    [BLANK, BYTES >= 0x80, (BYTES >= 0x30) & (BYTES <= 0x39), ((BYTES | 0x20) >= 0x61) & ((BYTES | 0x20) <= 0x7A)], [0, _WIDE, _DIGIT, _LETTER], _MARK
).astype(np.uint8)


def units(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of parts that a word vocabulary encodes apart from each other.

    Letters, digits and marks of ASCII never share a token, unless the first is an
    apostrophe; other characters stay with their neighbours.
    """
    kind = _KINDS[part.data]
    begins = np.zeros(len(kind), bool)
    plain = (kind[1:] != _WIDE) & (kind[:-1] != _WIDE) & (part.data[:-1] != ord("'"))
    begins[1:] = (kind[1:] != kind[:-1]) & (plain | (kind[:-1] == 0) | (kind[1:] == 0))
    begins[part.offsets[:-1]] = True
    begins[part.offsets[-1]] = True
    edges = np.flatnonzero(begins)
    edges = edges[edges <= part.offsets[-1]]
    some = kind[edges[:-1]] > 0
    return edges[:-1][some], edges[1:][some]


class WordEncoder(PieceEncoder):
    """Encodes texts with a lower-casing word vocabulary of the tokenizers library, each distinct unit once."""

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(content)
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        super().__init__(self._encode)

    def whole(self, text: str) -> np.ndarray:
        """The ids of a text as the library gives them."""
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.int32)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Letters of ASCII are one word each, which needs no normalisation.
        found = [[t.id for t in self.library.model.tokenize(p)] if p.isascii() and p.isalpha() else self.library.encode(p, add_special_tokens=False).ids for p in pieces]
        return np.array([i for ids in found for i in ids], np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def slice(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a slice of lower-case texts in order, and the number of each text's."""
        starts, ends = units(part)
        text = lambda i: part.data[starts[i] : ends[i]].tobytes().decode()
        slots = self.look_up(span_keys(part.data, starts, ends), text)
        counts = self.counts[slots]
        _, of_text = part.owners(starts)
        totals = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(of_text))]
        return self.values[gather(self.begins[slots], counts)], np.diff(totals)


@lru_cache(1)
def _encoder(content: bytes) -> WordEncoder:
    return WordEncoder(content)


def token_pieces(docs: DataFrame, tokenizer: bytes, end_id: int, longest: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of whole texts, each followed by ``end_id``, in pieces of ``longest`` tokens, of which a text's last may be shorter.

    A row for each piece: ``id_col``, ``piece`` (from 0), ``size`` and ``ids_crc32``, the
    checksum of its ids as 32-bit little-endian integers. ``tokenizer`` is the
    content of a lower-casing word vocabulary. A null or empty text is its end
    token alone; repeated rows are all kept.
    """
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("piece", IntegerType()), StructField("size", IntegerType()), StructField("ids_crc32", LongType())])
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            texts = batch.column(1)
            special = reduce(pc.or_, (pc.fill_null(pc.match_substring(texts, s), False) for s in encoder.special), pa.array(np.zeros(len(texts), bool)))
            apart = np.flatnonzero(special.to_numpy(zero_copy_only=False))  # special strings cross units
            rows, places, sizes, sums = [], [], [], []
            for part in slices(texts, LOWER):
                values, counts = encoder.slice(part)
                for row, (last, n) in enumerate(zip(np.cumsum(counts).tolist(), counts.tolist(), strict=True), part.first):
                    ids = values[last - n : last]
                    if len(apart) and row in apart:
                        ids = encoder.whole(texts[row].as_py())
                    ids = np.append(ids, end_id).astype("<u4")
                    for place, first in enumerate(range(0, len(ids), longest)):
                        own = ids[first : first + longest]
                        rows.append(row)
                        places.append(place)
                        sizes.append(len(own))
                        sums.append(zlib.crc32(own.tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(places, pa.int32()), pa.array(sizes, pa.int32()), pa.array(sums, pa.int64())], schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: bytes, end_id: int = 0, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All pieces of ``token_pieces`` with ``start`` (tokens of the text before it), ``sequence_id`` and ``offset`` there."""
    pieces = held(token_pieces(docs, tokenizer, end_id, capacity, id_col, text_col).withColumn("item", F.monotonically_increasing_id()))
    packed = held(pack(pieces.where(F.col("size") < capacity), capacity))
    return join_counted(pieces, packed, ["item"], "left").select(
        id_col, "piece", (F.col("piece") * F.lit(capacity).cast("long")).alias("start"), F.col("size").cast("long").alias("length"), "ids_crc32",
        F.coalesce("sequence", -1 - F.col("item")).alias("sequence_id"), F.coalesce("offset", F.lit(0).cast("long")).alias("offset"),
    )
