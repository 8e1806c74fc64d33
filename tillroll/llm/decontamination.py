"""Benchmark decontamination over a positional inverted index.

``index_postings`` turns a corpus into segments: for each term of some
neighbouring texts the ascending list of its positions. ``find_windows`` looks
up word windows of test items in every segment. It starts from the postings of
a window's rarest term, moves them back by the term's offset in the window and
intersects the result with the lists of the next rarer terms. With a slack of
zero this finds exact phrases, with a larger one also passages whose words have
shifted by a few places.

Terms are 64-bit keys of lower-cased words; two different words share a key
with a probability of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tillroll.llm.frames import held, join_counted
from tillroll.llm.spans import LOWER, WORD_CHARACTER, slices, span_keys, words

#: Consecutive words that must match; a shorter item is one window.
WINDOW = 13
#: Places by which each word of a proximity match may be off.
SLACK = 2
#: Bytes of text in a segment; a longer text is a segment of its own.
SEGMENT_BYTES = 4 << 20
#: Words of test items looked up in one pass over the index; more items take more passes.
PASS_WORDS = 2_000_000


def index_postings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index: a row for each segment.

    ``segment`` numbers them; ``ids`` and ``n_words`` list a segment's texts in order. ``terms`` are the sorted
    distinct term keys, ``ends`` the end of each term's list in ``positions``.
    Positions count words over the segment; texts are ``WINDOW`` + 2 * ``SLACK``
    free positions apart, so that no match crosses from one into the next.
    """
    kind = docs.schema[id_col].dataType
    schema = StructType([StructField("segment", LongType()), StructField("ids", ArrayType(kind)), StructField("n_words", ArrayType(LongType())), *(StructField(c, BinaryType()) for c in ("terms", "ends", "positions"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch.column(1), LOWER, SEGMENT_BYTES):
                starts, ends = words(part, WORD_CHARACTER)
                keys = span_keys(part.data, starts, ends)
                owner, counts = part.owners(starts)
                order = np.argsort(keys, kind="stable")
                places = (np.arange(len(keys)) + owner * (WINDOW + 2 * SLACK))[order]
                keys = keys[order]
                last = np.flatnonzero(np.append(keys[1:] != keys[:-1], len(keys) > 0))
                ids = batch.column(0).slice(part.first, part.rows)
                whole = pa.array([0, part.rows], pa.int32())
                segment += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment]), pa.ListArray.from_arrays(whole, ids), pa.ListArray.from_arrays(whole, pa.array(counts, pa.int64()))]
                    + [pa.array([x.tobytes()], pa.binary()) for x in (keys[last], (last + 1).astype(np.int32), places.astype(np.int32))],
                    schema.names,
                )

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


@dataclass(frozen=True)
class Windows:
    """Word windows of test items: a row of term keys each, of which the first ``lengths`` count."""

    items: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray


def item_windows(texts: pa.Array, width: int = WINDOW) -> Windows:
    """All windows of the items; ``items`` holds the row of each. An item without words has none."""
    items, lengths, terms = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, width), np.uint64)]
    for part in slices(texts, LOWER):
        starts, ends = words(part, WORD_CHARACTER)
        keys = span_keys(part.data, starts, ends)
        _, counts = part.owners(starts)
        for row, (last, n) in enumerate(zip(np.cumsum(counts), counts, strict=True)):
            if n:
                own = np.append(keys[last - n : last], np.zeros(max(0, width - n), np.uint64))
                terms.append(np.lib.stride_tricks.sliding_window_view(own, width))
                items.append(np.full(len(terms[-1]), part.first + row))
                lengths.append(np.full(len(terms[-1]), min(n, width)))
    return Windows(np.concatenate(items), np.concatenate(lengths), np.concatenate(terms))


def find_windows(windows: Windows, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur in a segment and the position where each occurrence begins.

    Every term must lie within ``slack`` places of where the window has it,
    counted from the place of its rarest term.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(terms) or not len(windows.items):
        return none
    width = windows.terms.shape[1]
    used = np.arange(width) < windows.lengths[:, None]
    at = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    whole = ((terms[at] == windows.terms) | ~used).all(1)
    chosen = np.flatnonzero(whole)
    if not len(chosen):
        return none
    at, used = at[chosen], used[chosen]
    begins = np.append(0, ends[:-1])
    count = np.where(used, ends[at] - begins[at], np.iinfo(np.int64).max)
    order = np.argsort(count, axis=1, kind="stable")  # rarest term first, unused places last

    rows = np.arange(len(chosen))
    first = order[:, 0]
    n = count[rows, first]
    window = np.repeat(rows, n)
    inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    start = positions[np.repeat(begins[at[rows, first]], n) + inner].astype(np.int64) - first[window]
    lists = (np.repeat(np.arange(len(terms)), ends - begins) << 32) + positions  # ascending: by term, then position
    for k in range(1, width):
        offset = order[window, k]
        wanted = (at[window, offset] << 32) + start + offset
        found = np.minimum(np.searchsorted(lists, wanted - slack), len(lists) - 1)
        near = (lists[found] >= wanted - slack) & (lists[found] <= wanted + slack)
        keep = near | ~used[window, offset]
        window, start = window[keep], start[keep]
    return chosen[window], start


def search(index: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text", slack: int = SLACK) -> DataFrame:
    """Matches of test items, a row for each indexed text.

    Columns: ``id``, ``n_words``, ``hits`` (the word positions that exact
    occurrences cover, as [from, to) ranges), ``items`` (ids, as text, of the
    items with an exact occurrence) and ``near_items`` (those with a match
    within ``slack``, exact ones included).
    """
    passes = (items.select(F.sum(F.length(text_col))).first()[0] or 0) // (6 * PASS_WORDS) + 1
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    schema = f"segment bigint, place int, id {id_type}, n_words bigint, hits array<struct<`from`: bigint, `to`: bigint>>, items array<string>, near_items array<string>"
    found = []
    for number in range(passes):
        own = items.where(F.pmod(F.xxhash64(item_col, text_col), F.lit(passes)) == number)
        rows = own.select(F.col(item_col).cast("string"), text_col).collect()
        names, windows = [r[0] for r in rows], item_windows(pa.array([r[1] for r in rows], pa.string()))

        def run(batches: Iterator[pa.RecordBatch], windows: Windows = windows, names: list[str] = names) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    yield _matches(batch.slice(row, 1), windows, names, slack)

        found.append(index.mapInArrow(run, schema))
    if passes == 1:
        return found[0].drop("segment", "place")
    together = reduce(DataFrame.unionByName, found).groupBy("segment", "place")
    lists = (F.flatten(F.collect_list(c)).alias(c) for c in ("hits", "items", "near_items"))
    return together.agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), *lists).drop("segment", "place")


def _matches(row: pa.RecordBatch, windows: Windows, names: list[str], slack: int) -> pa.RecordBatch:
    ids, counts = row["ids"].flatten(), row["n_words"].flatten().to_numpy()
    terms, ends, positions = (np.frombuffer(row[c][0].as_buffer(), kind) for c, kind in (("terms", np.uint64), ("ends", np.int32), ("positions", np.int32)))
    texts = len(counts)
    base = np.cumsum(counts) - counts + np.arange(texts) * (WINDOW + 2 * SLACK)

    def listed(window: np.ndarray, start: np.ndarray) -> pa.Array:
        pairs = np.unique(np.stack([np.searchsorted(base, start, "right") - 1, windows.items[window]], 1), axis=0)
        offsets = np.searchsorted(pairs[:, 0], np.arange(texts + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array([names[i] for i in pairs[:, 1]], pa.string()))

    window, start = find_windows(windows, terms, ends.astype(np.int64), positions, 0)
    near, about = find_windows(windows, terms, ends.astype(np.int64), positions, slack)
    cover = np.zeros((int(base[-1] + counts[-1]) if texts else 0) + 2, np.int32)
    np.add.at(cover, start + 1, 1)
    np.add.at(cover, start + windows.lengths[window] + 1, -1)
    edges = np.diff((np.cumsum(cover) > 0).astype(np.int8))
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner = np.searchsorted(base, begin, "right") - 1
    ranges = pa.StructArray.from_arrays([pa.array(begin - base[owner]), pa.array(end - base[owner])], ["from", "to"])
    hits = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32)), ranges)
    return pa.RecordBatch.from_arrays(
        [pa.repeat(row["segment"][0], texts), pa.array(np.arange(texts), pa.int32()), ids, pa.array(counts, pa.int64()), hits, listed(window, start), listed(near, about + slack)],
        ["segment", "place", "id", "n_words", "hits", "items", "near_items"],
    )


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", percent: int = 5) -> DataFrame:
    """How much of each text comes from test items; a row for each row of ``docs``.

    Adds to the id: ``n_words``, ``n_hit`` (words inside exact occurrences of
    item windows), ``items`` and ``near_items`` (sorted distinct item ids as
    text) and ``contaminated``: ``percent`` of the words or more are hit. A null
    or empty text has no words and is clean; a null or empty item never occurs,
    an item without id counts for ``n_hit`` alone.
    """
    found = search(held(index_postings(docs, id_col, text_col)), items, item_col, item_text_col)
    covered = F.aggregate(
        F.array_sort("hits"),
        F.struct(F.lit(0).cast("long").alias("to"), F.lit(0).cast("long").alias("n")),
        lambda done, r: F.struct(F.greatest(done["to"], r["to"]).alias("to"), (done["n"] + F.greatest(F.lit(0), r["to"] - F.greatest(done["to"], r["from"]))).alias("n")),
        lambda done: done["n"],
    )
    named = lambda c: F.array_sort(F.array_distinct(F.array_compact(c))).alias(c)
    return found.select(F.col("id").alias(id_col), "n_words", covered.alias("n_hit"), named("items"), named("near_items")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
    )


def without_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text ``contamination`` finds clean, whatever their ids.

    Rows are told apart by a hash of their text, on which alone the finding depends.
    """
    marked = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("mark"))
    found = held(contamination(marked, items, "mark").where("contaminated").select("mark").distinct())
    return join_counted(marked.select("doc", "mark"), found, ["mark"], "left_anti").select("doc.*")
