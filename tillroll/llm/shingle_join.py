"""Similarity join on word shingles by size-banded tiles and hashed bitmaps.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. The join finds every such link between different sets, in four steps:

1. Each text becomes its sorted set of 64-bit shingle keys. Texts with equal
   sets form a class and are linked without any comparison.
2. Sets of a band of sizes cut the key range into the same parts. Two similar
   sets differ in few shingles, so that one of the first parts that hold
   anything must be equal in both; its hash is a meeting key. Shingles that very
   many texts share stay out of the parts, so that a common line doesn't make
   texts meet. This loses no link: without them, two sets differ in no more
   shingles than before.
3. Classes that meet, directly or through others, form a cluster. A cluster is
   compared in tiles of bounded size, large ones by pairs of blocks of like
   set sizes.
4. In a tile, set bits that one hashed bitmap has and the other lacks bound
   the overlap from above. Only pairs that pass are intersected exactly.

Equal sets always get equal keys; two different shingles or sets get the same
64-bit key with a probability of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import held, join_counted, join_filtered
from tillroll.llm.spans import BLANK, LOWER, mixed, slices, span_keys, window_keys, words
from tillroll.operators.graphs import components
from tillroll.workspace import kept

#: Ratio of the largest to the smallest set size of a band.
BAND = 1.5
#: Shingles in one tile, about eight bytes each.
TILE_SHINGLES = 3_000_000
#: A shingle is common if one in SAMPLED texts has it COMMON_COPIES times or more; at most COMMON_SHINGLES are
#: left out, the most frequent ones. The choice changes how many texts meet, never which links are found.
SAMPLED, COMMON_COPIES, COMMON_SHINGLES = 20, 3, 1_000_000


def band_limits(percent: int) -> np.ndarray:
    """Smallest set size of each band; sets below the first can only link with equal ones."""
    limits = [max(1, -(-percent // (100 - percent)) if percent < 100 else 1 << 40)]
    while limits[-1] < 1 << 40:
        limits.append(int(limits[-1] * BAND) + 1)
    return np.array(limits)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle keys of each text; a text of fewer words is one shingle, one without words none."""
    for part in slices(column, LOWER):
        starts, ends = words(part, BLANK == 0)
        keys = span_keys(part.data, starts, ends)
        shingles = window_keys(keys, width)
        _, counts = part.owners(starts)
        last = 0
        for n in counts:
            first, last = last, last + n
            yield np.unique(shingles[first : last - width + 1] if n >= width else window_keys(keys[first:last], n) if n else keys[:0])


def common_shingles(docs: DataFrame, id_col: str, text_col: str, width: int) -> np.ndarray:
    """Sorted keys of shingles that many texts share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in shingle_sets(batch.column(0), width):
                yield pa.RecordBatch.from_arrays([pa.array(s.view(np.int64))], ["shingle"])

    drawn = docs.where(F.pmod(F.xxhash64(id_col), F.lit(SAMPLED)) == 0).select(text_col).mapInArrow(run, "shingle bigint")
    often = drawn.groupBy("shingle").count().where(F.col("count") >= COMMON_COPIES)
    rows = often.orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def _part_keys(shingles: np.ndarray, parts: int, most: int, label: int) -> np.ndarray:
    """Keys of the first ``most`` of so many equal parts of the key range that hold any of the shingles."""
    edges = np.arange(parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
    begins = np.append(np.searchsorted(shingles, edges), len(shingles))
    filled = np.flatnonzero(np.diff(begins))[:most]
    if not len(filled):
        return np.zeros(0, np.uint64)
    sums = np.add.reduceat(mixed(shingles[: begins[filled[-1] + 1]]), begins[filled])
    return mixed(sums ^ mixed(filled.astype(np.uint64) | np.uint64(label)))


def meeting_keys(shingles: np.ndarray, percent: int, limits: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Keys of which two different sets that link share at least one."""
    n = len(shingles)
    differ = n * (100 - percent) // percent  # shingles in which a linked set can differ, at most
    band = int(np.searchsorted(limits, n, "right")) - 1
    if band < 0 or not differ:
        return np.zeros(0, np.uint64)
    rare = shingles
    if len(common):
        rare = shingles[common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles]
    out = []
    for b in (band, band + 1):
        if b > band and n * 100 // percent < limits[b]:
            break  # no partner is that large
        most = (int(limits[b + 1]) - 1) * (100 - percent) // percent + 1
        parts = most + -(-most * 3 // 20)
        # If two linked sets share none of their parts, each has at most ``differ`` of them, and both go on to the next way.
        for way, own in enumerate((rare, shingles)):
            keys = _part_keys(own, parts, differ + 1, b << 40 | way << 38)
            out.append(keys)
            if len(keys) > differ:
                break
        else:
            label = mixed(np.array([b << 40 | 1 << 39], np.uint64))
            out.append(mixed(shingles[: n - -(-n * percent // 100) + 1] ^ label))
    return np.concatenate(out)


def first_meetings(keys: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Each key at the first of the given rows that has it, and for every row the earlier rows that hold its other keys."""
    if not keys:
        return [], []
    flat = np.concatenate(keys)
    rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    _, first, same = np.unique(flat, return_index=True, return_inverse=True)
    new = np.zeros(len(flat), bool)
    new[first] = True
    meets = np.unique(rows[~new] * len(keys) + rows[first[same[~new]]])
    later, earlier = np.divmod(meets, len(keys))
    apart = later != earlier
    edges = np.arange(1, len(keys))
    return np.split(flat[new], np.searchsorted(rows[new], edges)), np.split(earlier[apart], np.searchsorted(later[apart], edges))


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *values])))


def sketched(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """Per text: id, ``n_shingles``, ``class`` of its set (null if empty) and how the class meets others.

    ``keys`` are meeting keys and ``near`` classes of the same batch of rows that
    have one of its other keys. A key thus leaves a batch once, however many
    texts of the batch have it.
    """
    limits = band_limits(percent)
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, id_col, text_col, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a class's keys are needed once
        for batch in batches:
            sizes, classes, keys = [], [], []
            for s in shingle_sets(batch.column(1), width):
                own = int(mixed(s).sum(dtype=np.uint64) ^ np.uint64(len(s))) - (1 << 63) if len(s) else None
                sizes.append(len(s))
                classes.append(own)
                keys.append(meeting_keys(s, percent, limits, shared.value) if own is not None and own not in seen else np.zeros(0, np.uint64))
                if len(seen) < 1_000_000:
                    seen.add(own)
            keys, earlier = first_meetings(keys)
            near = [np.array([classes[i] for i in rows], np.int64) for rows in earlier]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), _lists([k.view(np.int64) for k in keys]), _lists(near)],
                ["id", "n_shingles", "class", "keys", "near"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, n_shingles bigint, class bigint, keys array<bigint>, near array<bigint>")


def linked_in_tile(sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> np.ndarray:
    """For each set the index of the smallest one that it reaches by links within the tile.

    With ``sides``, only sets of different sides are compared.
    """
    root = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    bits = 1 << max(8, int(8 * np.median(sizes)).bit_length()) if len(sizes) else 256
    bits = min(bits, 1 << 16)
    bitmap = np.zeros((len(sets), bits // 8), np.uint8)
    for row, i in enumerate(order):
        at = mixed(sets[i]) & np.uint64(bits - 1)
        np.bitwise_or.at(bitmap[row], (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
    bitmap = bitmap.view(np.uint64)
    for row in range(len(sets) - 1):
        i, n = order[row], sizes[row]
        end = int(np.searchsorted(sizes, n * 100 // percent, "right"))
        others = np.arange(row + 1, end)
        others = others[root[order[others]] != root[i]]
        if sides is not None:
            others = others[sides[order[others]] != sides[i]]
        for block in np.array_split(others, -(-len(others) * bits // (1 << 26)) or 1):
            if not len(block):
                continue
            here, there = bitmap[row], bitmap[block]
            most = np.minimum(n - np.bitwise_count(here & ~there).sum(1, dtype=np.int64), sizes[block] - np.bitwise_count(there & ~here).sum(1, dtype=np.int64))
            for other in block[100 * most >= percent * (n + sizes[block] - most)]:
                j = order[other]
                if root[i] == root[j]:
                    continue
                at = np.searchsorted(sets[j], sets[i])
                common = int((sets[j][np.minimum(at, len(sets[j]) - 1)] == sets[i]).sum())
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    low, high = sorted((root[i], root[j]))
                    root[root == high] = low
    return root


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """Deal cluster members to tiles: column ``tiles`` lists (tile, side) for each.

    Small clusters share tiles. A large one is cut by set size into bands, only
    neighbours among which can link, and each band at random into blocks; a tile
    then holds two blocks.
    """
    ratio = float(np.log(100 / percent)) if percent < 100 else 1.0
    members = members.withColumn("band", F.floor(F.log("n_shingles") / ratio).cast("long"))
    bands = members.groupBy("cluster", "band").agg(F.sum("n_shingles").alias("size"))
    clusters = held(bands.groupBy("cluster").agg(F.sum("size").alias("size"), F.max("size").alias("widest")))
    small = clusters.where(F.col("size") <= TILE_SHINGLES).agg(F.sum("size")).first()[0] or 0
    shared = 2 * small // TILE_SHINGLES + 1
    blocks = F.ceil(F.col("widest") * 2 / TILE_SHINGLES)
    block = F.pmod(F.xxhash64("class"), blocks)

    def tile(band, low, high, kind: str):
        return F.xxhash64("cluster", band, low, high, F.lit(kind))

    cut = F.flatten(
        F.transform(
            F.sequence(F.lit(0).cast("long"), blocks - 1),
            lambda other: F.array(
                F.struct(tile(F.col("band"), F.least(block, other), F.greatest(block, other), "same").alias("tile"), F.when(block == other, 0).when(block < other, 1).otherwise(2).alias("side")),
                F.struct(tile(F.col("band"), block, other, "next").alias("tile"), F.lit(1).alias("side")),
                F.struct(tile(F.col("band") - 1, other, block, "next").alias("tile"), F.lit(2).alias("side")),
            ),
        )
    )
    whole = F.array(F.struct(F.pmod(F.xxhash64("cluster"), F.lit(shared)).alias("tile"), F.lit(0).alias("side")))
    return join_counted(members, clusters, ["cluster"]).select("id", "class", "cluster", F.when(F.col("size") <= TILE_SHINGLES, whole).otherwise(cut).alias("tiles"))


def _links(docs: DataFrame, members: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between classes that join all classes linked within a tile."""

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(0), width)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sets, pa.binary())], [*batch.schema.names[1:], "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("cluster")
        clusters, classes, sides = (table[c].to_numpy() for c in ("cluster", "class", "side"))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        a, b = [], []
        edges = np.flatnonzero(np.diff(clusters, prepend=clusters[0] - 1 if len(clusters) else 0)).tolist() + [len(clusters)]
        for first, last in zip(edges, edges[1:], strict=False):
            own = sides[first:last]
            root = linked_in_tile(sets[first:last], percent, own if own.any() else None)
            moved = np.flatnonzero(root != np.arange(len(root)))
            a.append(classes[first + moved])
            b.append(classes[first + root[moved]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (
        join_filtered(texts, members, ["id"])
        .select("text", "class", "cluster", "tiles")
        .mapInArrow(load, "class bigint, cluster bigint, tiles array<struct<tile: bigint, side: int>>, shingles binary")
        .select("class", "cluster", "shingles", F.inline("tiles"))
        .groupBy("tile")
        .applyInArrow(compare, "a bigint, b bigint")
    )


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, percent: int = 90) -> DataFrame:
    """Columns ``id_col``, ``n_shingles`` and ``component_id``, a row for each row of ``docs``.

    Words are runs of anything but white space, with A-Z as a-z; shingles are
    ``width`` consecutive words. Two texts link when their sets have a Jaccard
    similarity of ``percent`` or more. ``component_id`` is the smallest id that
    the row reaches by links, its own included. Texts that are null, empty or
    blank have no shingles and link with nothing, not even each other. Repeated
    rows link like copies. A row without id has a null component unless a copy
    of it has an id; an empty table gives an empty result.
    """
    sets = kept(sketched(docs, id_col, text_col, width, percent))

    meets = sets.select("class", F.explode("keys").alias("key"))
    leaders = meets.repartition("key").groupBy("key").agg(F.min("class").alias("b"), F.max("class").alias("last")).where("b <> last").drop("last")
    apart = join_filtered(meets, held(leaders), ["key"]).select(F.col("class").alias("a"), "b")  # most keys have one class and stay where they are
    near = components(apart.unionByName(sets.select(F.col("class").alias("a"), F.explode("near").alias("b"))))
    near = held(near.select(F.col("node").alias("class"), F.col("root").alias("cluster")))
    members = join_counted(sets.drop("keys", "near"), near, ["class"]).groupBy("class", "cluster").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"))
    linked = components(_links(docs, held(_tiles(held(members), percent)), id_col, text_col, width, percent))

    classes = sets.where("class is not null").groupBy("class").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    classes = held(join_counted(classes, held(linked.withColumnRenamed("node", "class")), ["class"], "left").where("copies > 1 or root is not null"))
    roots = classes.where("root is not null").groupBy("root").agg(F.min("least").alias("lowest"))
    components_of = held(classes.join(roots, "root", "left").select("class", F.coalesce("lowest", "least").alias("component_id")))
    return join_counted(sets.drop("keys", "near"), components_of, ["class"], "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each component of ``link_similar``: that with the smallest id.

    Rows are told apart by id and text: different texts that share an id are
    documents of their own, and of equal rows one stays. A row without id stays
    if no row of its component has one. Of texts without shingles only equal
    rows with an id are copies.
    """
    mark = F.xxhash64(id_col, F.coalesce(text_col, F.lit("")))
    own = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), mark.alias("mark"))
    keyed = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"), own.alias("own"))
    found = held(link_similar(keyed, "own", "text", width, percent))
    others = held(found.where("component_id <> own").select("own").distinct())
    repeated = held(found.where("own.id is not null or n_shingles > 0").groupBy("own").count().where("count > 1").select("own"))
    rows = keyed.select("doc", "own")
    left = join_filtered(rows, others, ["own"], "left_anti")
    if not repeated.isEmpty():
        single = join_filtered(left, repeated, ["own"], "left_anti")
        left = single.unionByName(join_filtered(left, repeated, ["own"], "left_semi").dropDuplicates(["own"]))
    return left.select("doc.*")
