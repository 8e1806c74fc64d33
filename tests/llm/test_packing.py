"""Packed sequences: whole, gapless, full, and with the ids that the public library gives."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np

from tillroll.llm import packing, queries

#: Made-up rows with special strings, marks that combine, contractions in capitals, digits and several scripts.
TEXTS = [
    "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>", "É é́ ́x Σ ΑΣ. İ ß \x85x\xa0y z 1²３ ,̸ a,̸ x", "don't 'S'T x's !'s '' 'LL we'Ll 'l l",
    " \n", "", None, "12ab3.5%x", "über“Wort”,x", "x" * 9000, "'re're 'a'b", "中文,日本 a中b", "one two three " * 900, "one", "one",
]


def test_pieces_hold_the_ids_of_the_public_library_without_gaps(spark):
    from tokenizers import Tokenizer

    content = queries.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_buffer(content)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, item int")
    rows = packing.pack_documents(docs, content, 7, 100).collect()
    expected = {}
    for i, text in enumerate(TEXTS):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [7], "<u4")
        expected |= {(i, start // 100): (start, len(own := ids[start : start + 100]), zlib.crc32(own.tobytes())) for start in range(0, len(ids), 100)}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)
    assert_gapless([(r.sequence_id, r.offset, r.length) for r in rows], 100)
    assert packing.pack_documents(docs.where("false"), content).count() == 0


def assert_gapless(places: list[tuple[int, int, int]], capacity: int) -> None:
    sequences = defaultdict(list)
    for sequence, offset, size in places:
        sequences[sequence].append((offset, size))
    for own in sequences.values():
        at = 0
        for offset, size in sorted(own):
            assert offset == at
            at += size
        assert at <= capacity


def sizes_that_fill(sequences: int) -> list[int]:
    """Three pieces for each of some full sequences of 1000."""
    random, sizes = np.random.default_rng(5), []
    for _ in range(sequences):
        first = int(random.integers(380, 490))
        second = int(random.integers(250, (1000 - first) // 2))
        sizes += [first, second, 1000 - first - second]
    return sizes


def test_islands_beat_best_fit(spark, monkeypatch):
    sizes = sizes_that_fill(60)
    island = packing.Island(sizes, 1000, 1)
    best_fit = len(island.fitted([], island.largest_first(range(len(sizes)))))
    items = spark.createDataFrame(list(enumerate(sizes)), "item bigint, size int")
    assert 60 <= packing.pack(items, 1000).select("sequence").distinct().count() < best_fit
    monkeypatch.setattr(packing, "BLOCK_PIECES", 40)
    rows = packing.pack(items, 1000).join(items, "item").collect()
    assert len(rows) == len(sizes)
    assert_gapless([(r.sequence, r.offset, r.size) for r in rows], 1000)


def test_islands_exchange_solutions_without_a_join(spark, capsys):
    pieces = spark.range(300).selectExpr("id AS item", "CAST(30 + id * 37 % 60 AS INT) AS size", "id % 2 AS block")
    found = packing._evolved(pieces, 100)
    found.explain()
    assert "Join" not in capsys.readouterr().out
    assert found.select("item").distinct().count() == found.count() == 300
