"""Learned decision lists that reject low-quality text.

``text_statistics`` counts interpretable properties of whole texts.
``learn_rules`` covers the labelled low-quality texts one rule at a time: it
grows a conjunction of thresholds on two thirds of the rows, prunes it on the
rest and goes on with what the rule leaves. The ordered rules are plain Spark
conditions that a person can read and edit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.llm.frames import held, join_counted
from tillroll.llm.spans import BLANK, BYTES, Slice, mixed, slices, span_keys, window_keys, words

#: Consecutive words that count as repeated when they occur again in the same text.
REPEAT_WINDOW = 8
#: A word is an echo if it equals one of so many words before it.
ECHO_WORDS = 4
#: Labelled rows that a list is learned from, at most; drawn by a hash of the id.
SAMPLE_ROWS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_digits", "n_lines", "n_echoes")
#: What rules may test, as expressions over the counts. None depends on a text's
#: length or language: long texts and languages of long words are not low quality.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "echo_share": "n_echoes / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
}

_SYMBOLS = np.isin(BYTES, np.frombuffer(b"#*$%&|<>", np.uint8))
_MARKS = np.isin(BYTES, np.frombuffer(b"!?", np.uint8))
_CAPITALS = (BYTES >= 0x41) & (BYTES <= 0x5A)
_DIGITS = (BYTES >= 0x30) & (BYTES <= 0x39)
_WORD_STARTS = ~BLANK & ((BYTES & 0xC0) != 0x80)  # first bytes of characters in words


def _counts(part: Slice) -> dict[str, np.ndarray]:
    data = part.data[:-8]
    starts, ends = words(part, ~BLANK)
    keys = span_keys(part.data, starts, ends)
    owner, n_words = part.owners(starts)
    salt = mixed(np.arange(part.rows))

    begins = np.union1d(part.offsets[:-1], np.flatnonzero(data == 0x0A) + 1)
    begins = begins[begins < len(data)]
    stops = np.append(begins[1:], len(data))
    full = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)  # lines with a word
    begins, stops = begins[full], stops[full]
    line_owner, n_lines = part.owners(begins)
    stops = stops - (data[stops - 1] == 0x0A)
    again = pd.Series(span_keys(part.data, begins, stops) ^ salt[line_owner]).duplicated().to_numpy()

    echo = np.zeros(len(keys), bool)  # not the share of distinct words, which falls with a text's length
    for back in range(1, ECHO_WORDS + 1):
        echo[back:] |= (keys[back:] == keys[:-back]) & (owner[back:] == owner[:-back])
    windows = window_keys(keys, REPEAT_WINDOW)
    at = np.flatnonzero(owner[: len(windows)] == owner[REPEAT_WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    at = at[pd.Series(windows[at] ^ salt[owner[at]]).duplicated(keep=False).to_numpy()]
    cover = np.zeros(len(keys) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + REPEAT_WINDOW, -1)
    repeated = np.cumsum(cover[:-1]) > 0

    per_row = lambda owners: np.bincount(owners, minlength=part.rows)
    return {
        "n_words": n_words,
        "word_chars": part.count(_WORD_STARTS[data]),
        "n_symbols": part.count(_SYMBOLS[data]),
        "n_dup_lines": per_row(line_owner[again]),
        "n_repeat_words": per_row(owner[repeated]),
        "n_capitals": part.count(_CAPITALS[data]),
        "n_marks": part.count(_MARKS[data]),
        "n_digits": part.count(_DIGITS[data]),
        "n_lines": n_lines,
        "n_echoes": per_row(owner[echo]),
    }


def text_statistics(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns as the struct ``row``, and the ``COUNTS`` of each whole text.

    Words are runs of anything but white space. A null text has no words.
    """
    kept = docs.select(*keep).schema
    schema = StructType([StructField("row", kept), *(StructField(c, LongType()) for c in COUNTS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_counts(part) for part in slices(batch.column(1))]
            columns = [np.concatenate([x[c] for x in found]) if found else np.zeros(0) for c in COUNTS]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in columns)], schema.names)

    return docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text")).mapInArrow(run, schema)


@dataclass(frozen=True)
class Rule:
    """Thresholds that must all hold: (feature, ">=" or "<", value)."""

    tests: tuple[tuple[str, str, float], ...]

    def __str__(self) -> str:
        return " AND ".join(f"{name} {sign} {value:.6g}" for name, sign, value in self.tests)

    def covers(self, x: pd.DataFrame) -> np.ndarray:
        held_by = np.ones(len(x), bool)
        for name, sign, value in self.tests:
            held_by &= (x[name] >= value).to_numpy() if sign == ">=" else (x[name] < value).to_numpy()
        return held_by

    def condition(self) -> Column:
        out = F.lit(True)
        for name, sign, value in self.tests:
            feature = F.expr(FEATURES[name])
            out &= feature >= value if sign == ">=" else feature < value
        return out


def _grown(x: pd.DataFrame, bad: np.ndarray, most_tests: int) -> Rule:
    tests: list[tuple[str, str, float]] = []
    inside = np.ones(len(x), bool)
    while len(tests) < most_tests and (~bad[inside]).any():
        p, n = bad[inside].sum(), (~bad[inside]).sum()
        best, found = 1e-9, None
        for name in x.columns:
            values = x[name].to_numpy()[inside]
            cuts = np.unique(np.quantile(values, np.linspace(0, 1, 65), method="nearest"))
            cuts = (cuts[1:] + cuts[:-1]) / 2
            for cut in cuts:
                above = values >= cut
                for sign, mask in ((">=", above), ("<", ~above)):
                    p1, n1 = bad[inside][mask].sum(), (~bad[inside][mask]).sum()
                    if p1 and (gain := p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))) > best:
                        best, found = gain, (name, sign, float(cut))
        if not found:
            break
        tests = [t for t in tests if t[:2] != found[:2]] + [found]
        inside &= Rule((found,)).covers(x)
    return Rule(tuple(tests))


def learn_rules(x: pd.DataFrame, bad: np.ndarray, precision: float = 0.97, most_rules: int = 20, most_tests: int = 4, seed: int = 7) -> list[Rule]:
    """An ordered list of rules for the rows marked ``bad``; empty if nothing separates them.

    A rule stays only if, on the rows held back for pruning, at least
    ``precision`` of those that it covers are bad.
    """
    order = np.random.default_rng(seed).permutation(len(x))
    x, bad = x.iloc[order].reset_index(drop=True), np.asarray(bad, bool)[order]
    hold = np.arange(len(x)) % 3 == 2
    rules: list[Rule] = []
    left = np.ones(len(x), bool)
    while len(rules) < most_rules and bad[left & ~hold].any():
        rule = _grown(x[left & ~hold], bad[left & ~hold], most_tests)
        tried, y = x[left & hold], bad[left & hold]

        def worth(r: Rule) -> tuple[float, int]:
            inside = r.covers(tried)
            return (2 * y[inside].mean() - 1 if inside.any() else -1.0, -len(r.tests))

        rule = max((Rule(rule.tests[:n]) for n in range(1, len(rule.tests) + 1)), key=worth, default=rule)
        inside = rule.covers(tried)
        if not rule.tests or not inside.any() or y[inside].mean() < precision:
            break
        rules.append(rule)
        left &= ~rule.covers(x)
    return rules


def fit_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> list[Rule]:
    """Learn a list from texts labelled 0 (low quality) or 1.

    At most ``SAMPLE_ROWS`` labelled rows are used, those whose id has the
    lowest hash. Null labels and labels without text are ignored.
    """
    drawn = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.min(label_col).alias("label"))
    drawn = held(drawn.orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_ROWS))
    sample = join_counted(docs.select(id_col, text_col), drawn, [id_col])
    rows = text_statistics(sample, text_col, [id_col, "label"]).select(F.col(f"row.{id_col}").alias("id"), "row.label", *(F.expr(e).alias(n) for n, e in FEATURES.items()))
    rows = rows.toPandas().sort_values("id", kind="stable")
    return learn_rules(rows[list(FEATURES)], rows["label"].to_numpy() == 0) if len(rows) else []


def matched_rule(rules: Sequence[Rule]) -> Column:
    """The text of the first rule that holds over the columns of ``text_statistics``, else null."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(rule.condition(), F.lit(str(rule))).otherwise(out)
    return out


def base_failed() -> Column:
    """Under 20 words, or over 30 percent of them in repeated runs of words."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def judge_quality(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``text_statistics`` with ``base_failed``, ``rule`` (the one that rejects the text) and ``kept``.

    Every row of ``docs`` gets a row, repeated ones too; a null, empty or blank
    text fails.
    """
    judged = text_statistics(docs, text_col, keep).withColumns({"base_failed": base_failed(), "rule": matched_rule(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
