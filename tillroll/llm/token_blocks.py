"""Token files of patched frame-of-reference blocks.

Token ids are packed in blocks of ``BLOCK``. A block stores its minimum and the
differences from it in as many bits as ``PERCENTILE`` percent of them need;
larger ones go whole to an exception list. The starts of all blocks are
indexed, so that any block can be read alone.

A file is a Parquet table of chunks: consecutive texts whose tokens together
fill a few hundred blocks. Chunks are numbered within a shard and shards follow
each other, both in ascending order of text ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from tillroll.llm.frames import held, join_counted
from tillroll.llm.pieces import PieceEncoder, binaries, gather, grouped
from tillroll.llm.token_counts import check_byte_level, parted, special_strings

BLOCK = 512
PERCENTILE = 95

#: Column of the file: type of its entries. All hold one entry for each block but the last three.
FIELDS = {"minimum": "<u4", "width": "u1", "starts": "<u4", "packed": "u1", "places": "<u4", "values": "<u4"}


def pack(ids: np.ndarray) -> dict[str, np.ndarray]:
    """The ``FIELDS`` of some token ids; the last block is filled up with its own minimum."""
    blocks = -(-len(ids) // BLOCK)
    rows = np.zeros((blocks, BLOCK), np.uint32)
    rows.ravel()[: len(ids)] = ids
    if blocks:
        rows.ravel()[len(ids) :] = rows.ravel()[(blocks - 1) * BLOCK : len(ids)].min()
    minimum = rows.min(1) if blocks else np.zeros(0, np.uint32)
    rows -= minimum[:, None]
    usual = np.partition(rows, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100] if blocks else minimum
    width = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.uint8)
    large = rows >> np.minimum(width, 31)[:, None] > (width == 32)[:, None]
    places = np.flatnonzero(large)
    values = rows.ravel()[places]
    rows[large] = 0
    sizes = width.astype(np.int64) * BLOCK // 8
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        bits = np.unpackbits(rows[own].view(np.uint8).reshape(-1, 4), axis=1, count=int(w), bitorder="little")
        packed[gather(starts[own], sizes[own])] = np.packbits(bits.reshape(-1), bitorder="little") if w else 0
    return {"minimum": minimum, "width": width, "starts": starts, "packed": packed, "places": places, "values": values}


def unpack(fields: dict[str, np.ndarray], blocks: np.ndarray | None = None) -> np.ndarray:
    """The token ids of all blocks, or of the given ones, filling included."""
    width, starts = fields["width"], fields["starts"].astype(np.int64)
    chosen = np.arange(len(width)) if blocks is None else np.asarray(blocks)
    rows = np.zeros((len(chosen), BLOCK), np.uint32)
    for w in np.unique(width[chosen]):
        own = np.flatnonzero(width[chosen] == w)
        if w:
            size = int(w) * BLOCK // 8
            data = fields["packed"][(starts[chosen[own], None] + np.arange(size)).ravel()]
            bits = np.packbits(np.unpackbits(data, bitorder="little").reshape(-1, int(w)), axis=1, bitorder="little")
            whole = np.zeros((len(bits), 4), np.uint8)
            whole[:, : bits.shape[1]] = bits
            rows[own] = whole.view("<u4").reshape(-1, BLOCK)
    place = np.full(len(width), -1)
    place[chosen] = np.arange(len(chosen))
    at = fields["places"].astype(np.int64)
    here = place[at // BLOCK] >= 0
    rows[place[at[here] // BLOCK], at[here] % BLOCK] = fields["values"][here]
    return (rows + fields["minimum"][chosen][:, None]).ravel()


@lru_cache(2)
def _encoder(content: bytes) -> tuple[PieceEncoder, list[str], np.ndarray]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    described = json.loads(content)
    check_byte_level(described)
    tokenizer = Tokenizer.from_buffer(content)
    special = special_strings(described)

    size = np.zeros(tokenizer.get_vocab_size(), np.int64)  # bytes of each token, which is written with a letter for each
    for token, i in tokenizer.get_vocab().items():
        size[i] = len(token)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Many pieces in one call take half the time of one each; their sizes tell which tokens are whose."""
        groups = [pieces[i : i + 256] for i in range(0, len(pieces), 256)]
        found = tokenizer.encode_batch_fast(groups, is_pretokenized=True, add_special_tokens=False)
        ids = np.array([t for e in found for t in e.ids], np.int32)
        ends = np.cumsum([len(p.encode()) for p in pieces])
        return ids, np.diff(np.searchsorted(np.cumsum(size[ids]), ends) + 1, prepend=0)

    return PieceEncoder(encode), special, np.array([tokenizer.token_to_id(s) for s in special], np.int64)


def write_tokens(docs: DataFrame, tokenizer: bytes, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the tokens of all whole texts, each followed by ``end_id``, in ascending order of ids.

    Special strings within a text become their own tokens. A null or empty text
    is its end token alone. Null ids come first, rows of one id in order of text.
    """
    kind = docs.schema[id_col].dataType
    schema = StructType(
        [StructField("shard", IntegerType()), StructField("chunk", IntegerType()), StructField("ids", ArrayType(kind)), StructField("lengths", ArrayType(LongType()))]
        + [StructField(name, BinaryType()) for name in FIELDS]
    )
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, special, special_ids = _encoder(shared.value)
        shard, chunk = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1).fill_null("").to_pylist()
            for first, last in grouped(texts):
                parts, counts, follows = parted(texts[first:last], special)
                values, sizes = encoder(parts)
                ends = np.cumsum(sizes)  # a special token or the end token goes after each part
                closing = np.where(follows >= 0, special_ids[follows], end_id) if len(special) else np.full(len(parts), end_id)
                ids = np.insert(values, ends, closing)
                lengths = np.diff(np.append(0, np.cumsum(sizes + 1))[np.append(0, np.cumsum(counts))])
                whole = pa.array([0, last - first], pa.int32())
                packed = pack(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([chunk], pa.int32())]
                    + [pa.ListArray.from_arrays(whole, batch.column(0).slice(first, last - first)), pa.ListArray.from_arrays(whole, pa.array(lengths, pa.int64()))]
                    + [pa.array([packed[name].astype(form).tobytes()], pa.binary()) for name, form in FIELDS.items()],
                    schema.names,
                )
                chunk += 1

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(run, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Per text, from a file of ``write_tokens``: its id, ``start`` (tokens of all texts before it) and ``token_ids`` (32-bit little-endian integers)."""
    chunks = spark.read.parquet(path)
    kind = chunks.schema["ids"].dataType.elementType
    schema = StructType([StructField("shard", IntegerType()), StructField("chunk", IntegerType()), StructField(id_col, kind), StructField("within", LongType()), StructField("token_ids", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                fields = {name: np.frombuffer(batch[name][row].as_buffer(), form) for name, form in FIELDS.items()}
                own = batch.slice(row, 1)
                ids, lengths = own["ids"].flatten(), own["lengths"].flatten().to_numpy()
                tokens = unpack(fields)[: lengths.sum()]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(own[c][0], len(ids)) for c in ("shard", "chunk")] + [ids, pa.array(np.cumsum(lengths) - lengths, pa.int64()), binaries(tokens.astype("<u4"), lengths)],
                    schema.names,
                )

    # Shards are as many as the tasks that wrote the file, chunks as many as its megabytes.
    sizes = chunks.select("shard", "chunk", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size")).select("shard", before(Window.orderBy("shard")).alias("shard_start"))
    starts = sizes.select("shard", "chunk", before(Window.partitionBy("shard").orderBy("chunk")).alias("chunk_start")).join(shards, "shard")
    texts = chunks.mapInArrow(run, schema)
    return join_counted(texts, held(starts), ["shard", "chunk"]).select(id_col, (F.col("shard_start") + F.col("chunk_start") + F.col("within")).alias("start"), "token_ids")
