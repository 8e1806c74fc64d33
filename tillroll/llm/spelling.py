"""Spelling variants: words of a corpus that are one edit apart.

A minimised acceptor of the vocabulary, a transducer that makes exactly one edit
(a letter inserted, deleted or replaced) and the acceptor again form a composed
machine whose paths are the pairs of words one edit apart. ``OneEdit`` walks it.
Until the edit both words are in the same state, after it they must end alike,
so that what can follow is the part of two right languages that they share. As
the acceptor is minimal, edits are found once for all words that reach a state.

A vocabulary may be too large for one machine. Two words that are one edit apart
agree before or behind some place, so words are dealt by their first and by their
last half. Each such half is an initial state that both words have reached
without an edit, and has a partition of its own; only the other half is searched.
Partitions with very many words are halved again until they are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import held, join_counted
from tillroll.llm.pieces import gather
from tillroll.llm.spans import BYTES, LOWER, Slice, slices, span_keys, words

#: Letters that a word needs, and how often it must occur.
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A word is a variant of a near one that occurs so many times as often.
RATIO = 2
#: Words of a partition from which on it is halved, and words searched by one call.
PARTITION_WORDS, CALL_WORDS = 20_000, 100_000
#: Bytes of text counted at once, which takes about 14 times as much memory.
COUNTED_BYTES = 4 << 20

_LETTERS = ((BYTES | 0x20) >= 0x61) & ((BYTES | 0x20) <= 0x7A) & (BYTES < 0x80)
_LATIN = 0xC3  # first of the two bytes of U+00C0 to U+00FF


def letter_runs(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of A-Z, a-z and U+00C0 to U+00FF."""
    latin = part.data == _LATIN
    inside = _LETTERS[part.data] | latin
    inside[1:] |= latin[:-1]
    return words(Slice(part.first, inside.astype(np.uint8), part.offsets), BYTES == 1)


def letters_in(part: Slice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Code points of each run."""
    latin = np.flatnonzero(part.data == _LATIN)
    return ends - starts - (np.searchsorted(latin, ends) - np.searchsorted(latin, starts))


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of all letter runs of the whole texts, with A-Z as a-z, that are long and frequent enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), LOWER, COUNTED_BYTES):
                starts, ends = letter_runs(part)
                long = letters_in(part, starts, ends) >= least_letters
                starts, ends = starts[long], ends[long]
                _, first, n = np.unique(span_keys(part.data, starts, ends), return_index=True, return_counts=True)
                lengths = (ends - starts)[first]
                data = part.data[gather(starts[first], lengths)]
                offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
                found = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([found, pa.array(n, pa.int64())], ["word", "n"])

    return docs.select(text_col).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class OneEdit:
    """A minimised acceptor of several vocabularies, composed with one edit and itself."""

    def __init__(self) -> None:
        self.states: dict[tuple, int] = {}
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.edits: dict[int, list[tuple[str, str]]] = {}

    def _state(self, final: bool, arcs: dict[str, int]) -> int:
        """The only state with these arcs."""
        number = self.states.setdefault((final, *arcs.items()), len(self.arcs))
        if number == len(self.arcs):
            self.arcs.append(arcs)
            self.final.append(final)
        return number

    def add(self, vocabulary: list[str]) -> int:
        """The initial state of an acceptor of some distinct words in ascending order."""
        path: list[tuple[dict[str, int], list[bool]]] = [({}, [False])]
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                arcs, final = path.pop()
                path[-1][0][last[len(path) - 1]] = self._state(final[0], arcs)

        for word in vocabulary:
            close(len(commonprefix((last, word))))
            path.extend(({}, [False]) for _ in range(len(word) - len(path) + 1))
            path[-1][1][0] = True
            last = word
        close(0)
        return self._state(path[0][1][0], path[0][0])

    def _shared(self, one: int, other: int, without: str = "") -> Iterator[str]:
        """What both states accept, if it doesn't begin with the letter ``without``."""
        todo = [(one, other, "")]
        while todo:
            p, q, read = todo.pop()
            if self.final[p] and self.final[q]:
                yield read
            here, there = self.arcs[p], self.arcs[q]
            for letter in here.keys() & there.keys() if p != q else here:
                if read or letter != without:
                    todo.append((here[letter], there[letter], read + letter))

    def _edited(self, state: int) -> list[tuple[str, str]]:
        """Pairs of endings accepted from a state that differ first in their first letter, by one edit."""
        if state not in self.edits:
            arcs = list(self.arcs[state].items())
            found = [(a + rest, b + rest) for i, (a, p) in enumerate(arcs) for b, q in arcs[:i] for rest in self._shared(p, q)]
            found += [(rest, a + rest) for a, p in arcs for rest in self._shared(p, state, a)]
            self.edits[state] = found
        return self.edits[state]

    def pairs(self, initial: int) -> Iterator[tuple[int, str, str]]:
        """Each pair of words one edit apart once, the shorter first, after the number of letters before the edit."""
        todo = [(initial, "")]
        while todo:
            state, read = todo.pop()
            for one, other in self._edited(state):
                yield len(read), read + one, read + other
            todo.extend((after, read + letter) for letter, after in self.arcs[state].items())


def _search(table: pa.Table) -> pa.Table:
    """Near words within the partitions of a table of ``_dealt``."""
    table = table.sort_by([("key", "ascending"), ("middle", "ascending")])
    keys, middles = table["key"].to_numpy(), table["middle"].to_pylist()
    sizes, ends_last = table["size"].to_numpy(), table["is_last"].to_numpy(zero_copy_only=False)
    machine = OneEdit()
    left, right = [], []
    edges = [*np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if len(keys) else 0)).tolist(), len(keys)]
    for first, last in zip(edges, edges[1:], strict=False):
        if last - first < 2:
            continue
        own = dict(zip(middles[first:last], range(first, last), strict=True))
        size, is_last = sizes[first], ends_last[first]
        for before, one, other in machine.pairs(machine.add(sorted(own))):
            if len(one) == size and (before < size or is_last):  # else another partition has the pair
                left.append(own[one])
                right.append(own[other])
    a, b = np.array(left + right, np.int64), np.array(right + left, np.int64)
    return pa.table({"word": table["word"].take(pa.array(a)), "near": table["word"].take(pa.array(b)), "near_n": table["n"].take(pa.array(b))})


def _dealt(vocabulary: DataFrame, least_letters: int) -> DataFrame:
    """Words by initial state, a row for each.

    ``short`` is the number of letters of the shorter word of a pair, which a word
    can be or have beside it. The edit is looked for from letter ``begin`` to ``end``
    of the shorter word; a partition's words agree before and behind.
    """
    lengths = F.array(F.char_length("word"), F.char_length("word") - 1)
    rows = vocabulary.select("word", "n", F.explode(lengths).alias("short")).where(F.col("short") >= least_letters)
    whole = rows.withColumns({"begin": F.lit(0), "end": F.col("short")})

    def halved(rows: DataFrame) -> DataFrame:
        middle = F.floor((F.col("begin") + F.col("end")) / 2).cast("int")
        halves = F.array(F.struct(F.col("begin").alias("from"), middle.alias("to")), F.struct(middle.alias("from"), F.col("end").alias("to")))
        rows = rows.select("word", "n", "short", F.explode(halves).alias("half")).select("word", "n", "short", F.col("half.from").alias("begin"), F.col("half.to").alias("end"))
        return rows.withColumn("key", F.xxhash64("short", "begin", "end", F.left("word", F.col("begin")), F.right("word", F.col("short") - F.col("end"))))

    rows, done = halved(whole), None
    while True:
        many = held(rows.where(F.col("end") - F.col("begin") > 1).groupBy("key").count().where(F.col("count") > PARTITION_WORDS).select("key"))
        if many.isEmpty():
            break
        small = join_counted(rows, many, ["key"], "left_anti").select(*rows.columns)
        done = small if done is None else done.unionByName(small)
        rows = held(halved(join_counted(rows, many, ["key"], "left_semi")))
    rows = rows if done is None else done.unionByName(rows)
    middle = F.substr("word", F.col("begin") + 1, F.char_length("word") - F.col("short") + F.col("end") - F.col("begin"))
    return rows.select("key", "word", "n", middle.alias("middle"), (F.col("end") - F.col("begin")).alias("size"), (F.col("end") == F.col("short")).alias("is_last"))


def near_words(vocabulary: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """Rows ``word``, ``near`` and ``near_n`` for all pairs of words one edit apart, in both directions, from distinct ``word`` and ``n``."""
    calls = vocabulary.count() * 4 // CALL_WORDS + 1
    dealt = _dealt(vocabulary, least_letters).withColumn("call", F.pmod("key", F.lit(calls)))
    return dealt.groupBy("call").applyInArrow(_search, "word string, near string, near_n bigint")


def group_spellings(vocabulary: DataFrame, least_letters: int = LEAST_LETTERS, ratio: float = RATIO) -> DataFrame:
    """Each word of a written vocabulary (``word``, ``n``) with the spelling that it is a variant of.

    Columns: ``word``, ``n``, ``n_near`` (words one edit apart), ``form`` (the most
    frequent of them, the first in code-point order of several; null unless it
    occurs ``ratio`` times as often), ``form_n`` and ``root``, where following
    forms from word to word ends. An empty vocabulary gives no rows.
    """
    near = near_words(vocabulary, least_letters).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    found = join_counted(vocabulary, held(near), ["word"], "left")
    often = -F.col("top.less") >= ratio * F.col("n")
    found = held(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("top.near")).alias("form"), F.when(often, -F.col("top.less")).alias("form_n")))

    # Each form is more frequent than the last, so that there are no circles; every round doubles the steps taken.
    roots = held(found.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = held(join_counted(roots, further, ["root"], "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            break
    return join_counted(found, roots, ["word"], "left").withColumn("root", F.coalesce("root", "word"))
