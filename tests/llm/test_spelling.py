"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from tillroll.llm import spelling
from tillroll.llm.frames import held
from tillroll.llm.spans import slices

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1 :] or len(a) == len(b) and a[at + 1 :] == b[at + 1 :])


def plain_variants(texts: list[str | None]) -> set[tuple]:
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}
    out = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.add((word, n, len(near[word]), form.get(word), counts.get(form.get(word)), root))
    return out


@pytest.mark.parametrize("limit", [20_000, 4])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, limit):
    """Few words to a partition make it split again and again."""
    monkeypatch.setattr(spelling, "PARTITION_WORDS", limit)
    rng = random.Random(limit)
    stems = ["".join(rng.choices("aabé", k=rng.randrange(4, 12))) for _ in range(60)] + ["Ünter", "überall", "x" * 3000]
    misspelt = lambda w: w[: (i := rng.randrange(len(w)))] + rng.choice(["", "a", "ÿ"]) + w[i + rng.randrange(2) :]
    words = [w for stem in stems for w in [stem] * 9 + [misspelt(stem)] * 4 + [misspelt(misspelt(stem))] * 3]
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 9]) for i in range(0, len(words), 9)] + [None, "", "×÷ 12", "Ā one Ünter-ünter"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = spelling.group_spellings(held(spelling.count_words(docs))).select("word", "n", "n_near", "form", "form_n", "root")
    assert set(map(tuple, found.collect())) == plain_variants(texts)


def test_no_words_have_no_variants(spark):
    docs = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert spelling.group_spellings(held(spelling.count_words(docs))).count() == 0
    assert spelling.group_spellings(held(spelling.count_words(docs.where("false")))).count() == 0


def test_letters_are_counted_in_little_memory():
    text = "Später kam ein Häuschen. " * 40_000
    (part,) = slices(pa.array([text]))
    starts, ends = spelling.letter_runs(part)
    tracemalloc.start()
    letters = spelling.letters_in(part, starts, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert letters.tolist() == [6, 3, 3, 8] * 40_000
    assert peak < 8 * len(part.data)
