"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of letter sequences; a text belongs to the language
whose model gives its letters the lowest cross-entropy per character. The
models of all languages share a table of 64-bit n-gram keys with a row of log
probabilities for each n-gram, so that one search serves all languages. It
holds every n-gram of the training texts, is computed in Spark and lies sorted
in the shared checkpoint folder, from where scoring tasks read key ranges.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from tillroll.llm.frames import held, join_counted
from tillroll.llm.pieces import LETTER, character_kinds, grouped
from tillroll.workspace import checkpoint_dir

#: Characters in the longest n-grams, at most four.
ORDER = 4
DISCOUNT = 0.75
#: Log probabilities in a file of a model, and those that a process remembers; it reads others again when it needs them.
FILE_VALUES = 1_000_000
REMEMBERED_VALUES = 16_000_000
#: One in so many training texts is kept from the counts, to calibrate the scores on; at most CALIBRATION_ROWS of them are used.
CALIBRATION_PART = 20
CALIBRATION_ROWS = 5_000
UNDETERMINED = "und"

_BITS = np.uint64(16)


def letter_grams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the n-grams of all texts and the number of each text's.

    Letters count in lower case; anything between them is one blank. A text
    without letters has no n-grams.
    """
    texts = [t.lower() for t in texts]
    gap = "\n" * (ORDER - 1)
    points = np.frombuffer((gap + "".join(t + gap for t in texts)).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(lengths + len(gap)) - lengths
    own = np.zeros(len(points) + 1, np.int32)
    np.add.at(own, begins, 1)
    np.add.at(own, begins + lengths, -1)
    own = np.cumsum(own[:-1]) > 0
    own_points = np.flatnonzero(own)
    letter = (character_kinds()[points] == LETTER) & own
    keep = letter | ~own
    keep[1:] |= letter[:-1]
    symbols = np.where(letter, points, 0x20)
    symbols = np.where(symbols < 0x10000, symbols, (symbols * np.uint32(0x9E3779B1)) >> np.uint32(16))[keep].astype(np.uint64)
    own = own[keep]
    keys = np.zeros(len(symbols), np.uint64)
    for back in range(min(ORDER, len(symbols))):
        keys[back:] |= symbols[: len(symbols) - back] << np.uint64(16 * back)
    text = np.repeat(np.arange(len(texts)), lengths)  # of each point within a text
    lettered = np.bincount(text, letter[own_points], len(texts)) > 0
    counts = np.bincount(text, keep[own_points], len(texts)).astype(np.int64)
    return keys[own][np.repeat(lettered, counts)], counts * lettered


def count_grams(texts: DataFrame) -> DataFrame:
    """Columns ``lang``, ``gram`` and ``n`` over all rows of ``texts`` (``lang``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, pd.Series] = {}

        def rows() -> pa.RecordBatch:
            langs = np.repeat(list(seen), [len(c) for c in seen.values()])
            parts = list(seen.values())
            return pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(np.concatenate([p.index.to_numpy() for p in parts]).view(np.int64)), pa.array(np.concatenate([p.to_numpy() for p in parts]), pa.int64())],
                ["lang", "gram", "n"],
            )

        for batch in batches:
            langs, texts = batch.column(0).to_pandas(), batch.column(1)
            for lang, rows_of in langs.groupby(langs).groups.items():
                own = texts.take(pa.array(rows_of)).fill_null("").to_pylist()
                for first, last in grouped(own):
                    grams, n = np.unique(letter_grams(own[first:last])[0], return_counts=True)
                    new = pd.Series(n, index=grams)
                    seen[lang] = seen[lang].add(new, fill_value=0).astype(np.int64) if lang in seen else new
            if sum(map(len, seen.values())) > 2_000_000:
                yield rows()
                seen.clear()
        if seen:
            yield rows()

    return texts.select("lang", "text").mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


#: Files that this process remembers, all of one model.
_files: dict[str, dict[int, tuple[np.ndarray, np.ndarray]]] = {}


def _read(file: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Sorted keys and their rows of values in a model's file, by kind."""
    if file in _files:
        return _files[file]
    store, path = FileSystem.from_uri(file)
    with store.open_input_file(path) as source:
        table = pq.ParquetFile(source).read(use_threads=False).combine_chunks()
    kinds, keys = table["kind"].to_numpy(), table["key"].to_numpy()
    values = table["values"].combine_chunks().flatten().to_numpy().reshape(len(keys), -1)
    found = {int(k): (keys[kinds == k], values[kinds == k]) for k in np.unique(kinds)}
    if _files and next(iter(_files)).rpartition("/")[0] != file.rpartition("/")[0]:
        _files.clear()
    if sum(v.size for f in _files.values() for _, v in f.values()) + values.size <= REMEMBERED_VALUES:
        _files[file] = found
    return found


@dataclass
class CharacterModels:
    """Models of several languages; ``margins`` and ``right`` calibrate the score, ``worst`` the rejection.

    ``files`` lists file, first and last key for each kind of row. Kind n has the
    log probabilities of n-grams, kind -n what is left for shorter ones after a context.
    """

    langs: list[str]
    files: dict[int, list[tuple[str, int, int]]] = field(default_factory=dict)
    margins: np.ndarray = field(default_factory=lambda: np.zeros(1))
    right: np.ndarray = field(default_factory=lambda: np.full(1, 0.5))
    worst: float = np.inf

    def _find(self, kind: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of sorted keys by language, 0 for unknown ones, and which are known."""
        out, known = np.zeros((len(keys), len(self.langs))), np.zeros(len(keys), bool)
        for file, low, high in self.files.get(kind, []):
            first, last = np.searchsorted(keys, low), np.searchsorted(keys, high, "right")
            if first < last:
                own, values = _read(file)[kind]
                at = np.searchsorted(own, keys[first:last])
                known[first:last] = hit = own[at] == keys[first:last]
                out[first:last][hit] = values[at[hit]]
        return out, known

    def _log_p(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Log probability of each n-gram's last character after the others, by language."""
        if not order:
            return np.full((len(keys), len(self.langs)), -np.log(0x10000))
        distinct, place = np.unique(keys.view(np.int64), return_inverse=True)
        out, known = self._find(order, distinct)
        new = distinct[~known].view(np.uint64)
        if len(new):
            contexts, context = np.unique((new >> _BITS).view(np.int64), return_inverse=True)
            out[~known] = self._find(-order, contexts)[0][context] + self._log_p(new & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
        return out[place]

    def entropies(self, texts: Sequence[str]) -> np.ndarray:
        """Cross-entropy per character of each text by language; NaN without letters."""
        keys, counts = letter_grams(texts)
        sums = np.zeros((len(keys) + 1, len(self.langs)))
        np.cumsum(self._log_p(keys, ORDER), axis=0, out=sums[1:])
        edges = np.append(0, np.cumsum(counts))
        with np.errstate(invalid="ignore"):
            return -np.diff(sums[edges], axis=0) / counts[:, None]

    def calibrate(self, entropy: np.ndarray, langs: Sequence[str]) -> None:
        """Learn from ``entropies`` how often a lead over the second-best language is right, and what entropy is usual."""
        some = ~np.isnan(entropy[:, 0])
        if not some.any():
            return
        entropy, langs = entropy[some], np.asarray(langs)[some]
        right = np.asarray(self.langs)[entropy.argmin(1)] == langs
        lead = self._lead(entropy)
        self.margins = np.unique(np.quantile(lead, np.linspace(0, 1, 21)[:-1]))
        own = np.clip(np.searchsorted(self.margins, lead, "right") - 1, 0, None)
        hits, all_of = np.bincount(own, right, len(self.margins)), np.bincount(own, minlength=len(self.margins))
        self.right = np.maximum.accumulate((hits + 1) / (all_of + 2))
        self.worst = float(np.quantile(entropy.min(1), 0.999))

    @staticmethod
    def _lead(entropy: np.ndarray) -> np.ndarray:
        ordered = np.sort(entropy, axis=1)
        return ordered[:, 1] - ordered[:, 0] if entropy.shape[1] > 1 else np.zeros(len(entropy))

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, score and rejection of each text."""
        if not self.langs:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), np.ones(len(texts), bool)
        entropy = self.entropies(texts)
        none = np.isnan(entropy[:, 0])
        entropy[none] = 0
        own = np.clip(np.searchsorted(self.margins, self._lead(entropy), "right") - 1, 0, None)
        lang = np.array(self.langs, object)[entropy.argmin(1)]
        return np.where(none, UNDETERMINED, lang), np.where(none, 0.0, self.right[own]), none | (entropy.min(1) > self.worst)


def fit(grams: DataFrame) -> CharacterModels:
    """Models from the written rows of ``count_grams``."""
    langs = sorted(r.lang for r in grams.select("lang").distinct().collect())
    if not langs:
        return CharacterModels(langs)
    each = range(len(langs))
    counted = [held(grams.groupBy("gram").agg(*(F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(langs))))]
    for order in range(ORDER - 1, 0, -1):  # shorter ones count the characters seen before them
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * order) - 1))
        counted.append(held(counted[-1].groupBy(shorter.alias("gram")).agg(*(F.sum((F.col(f"n{i}") > 0).cast("long")).alias(f"n{i}") for i in each))))

    tables, below = [], None
    for order, counts in enumerate(reversed(counted), 1):
        counts = counts.withColumns({"context": F.shiftrightunsigned("gram", 16), "shorter": F.col("gram").bitwiseAND(F.lit((1 << 16 * (order - 1)) - 1))})
        sums = (x for i in each for x in (F.sum(f"n{i}").alias(f"total{i}"), F.sum((F.col(f"n{i}") > 0).cast("long")).alias(f"kinds{i}")))
        contexts = counts.groupBy("context").agg(*sums)
        contexts = held(contexts.withColumns({f"rest{i}": F.when(F.col(f"total{i}") > 0, DISCOUNT * F.col(f"kinds{i}") / F.col(f"total{i}")).otherwise(1.0) for i in each}))
        known = join_counted(counts, contexts, ["context"])
        if below is not None:
            known = join_counted(known, below.select(F.col("gram").alias("shorter"), *(F.col(f"p{i}").alias(f"below{i}") for i in each)), ["shorter"])
        less = lambda i: F.lit(1 / 0x10000) if order == 1 else F.col(f"below{i}")
        p = (F.greatest(F.col(f"n{i}") - DISCOUNT, F.lit(0.0)) / F.greatest(f"total{i}", F.lit(1)) + F.col(f"rest{i}") * less(i) for i in each)
        below = held(known.select("gram", *(x.alias(f"p{i}") for i, x in enumerate(p))))
        tables += [
            below.select(F.lit(order).alias("kind"), F.col("gram").alias("key"), F.array(*(F.log(f"p{i}") for i in each)).alias("values")),
            contexts.select(F.lit(-order).alias("kind"), F.col("context").alias("key"), F.array(*(F.log(f"rest{i}") for i in each)).alias("values")),
        ]
    table = reduce(DataFrame.union, tables)
    spark = grams.sparkSession
    path = f"{checkpoint_dir(spark)}/character-models-{uuid.uuid4().hex}"
    table.repartitionByRange(table.count() * len(langs) // FILE_VALUES + 1, "kind", "key").sortWithinPartitions("kind", "key").write.parquet(path)
    written = spark.read.parquet(path).select("kind", "key", F.input_file_name().alias("file"))
    files: dict[int, list[tuple[str, int, int]]] = {}
    for r in written.groupBy("kind", "file").agg(F.min("key").alias("low"), F.max("key").alias("high")).collect():
        files.setdefault(r.kind, []).append((r.file, r.low, r.high))
    return CharacterModels(langs, files)


def train(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> CharacterModels:
    """Models from all rows with a language for which ``learn_from`` is true."""
    rows = docs.where(learn_from & F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    kept_out = F.pmod(F.xxhash64("id"), F.lit(CALIBRATION_PART)) == 0
    model = fit(held(count_grams(rows.where(~kept_out))))
    sample = _entropies(rows.where(kept_out), model).orderBy("lang").limit(CALIBRATION_ROWS).collect() if model.langs else []  # numbers alone, whatever the length of the texts
    if sample:
        model.calibrate(np.array([r.entropies for r in sample]), [r.lang for r in sample])
    return model


def _entropies(texts: DataFrame, model: CharacterModels) -> DataFrame:
    """``lang`` and ``entropies`` of the ``CALIBRATION_ROWS`` texts with the smallest hash of ``id``."""
    drawn = F.xxhash64("id", F.lit(1))
    last = texts.select(drawn.alias("drawn")).orderBy("drawn").limit(CALIBRATION_ROWS).agg(F.max("drawn")).first()[0]
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(1).fill_null("").to_pylist()
            for first, end in grouped(own):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(list(shared.value.entropies(own[first:end])))], ["lang", "entropies"])

    return texts.where(drawn <= F.lit(last)).select("lang", "text").mapInArrow(run, "lang string, entropies array<double>")


def identify(docs: DataFrame, model: CharacterModels, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``lang_pred``, ``score`` and ``rejected`` of each whole text.

    ``score`` is how often a lead like this one was right on texts kept from
    training. ``rejected`` marks texts that fit no language, at an entropy
    beyond 99.9 percent of those. Null texts and texts without letters are
    ``und`` with score 0.
    """
    schema = StructType([StructField("row", docs.select(*keep).schema), StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("").to_pylist()
            for first, last in grouped(texts):
                found = shared.value.predict(texts[first:last])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), *map(pa.array, found)], schema.names)

    return docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text")).mapInArrow(run, schema).select("row.*", "lang_pred", "score", "rejected")
