"""Secret scans that link the parts of a credential.

Some strings are secrets by their form: assigned passwords and tokens, access
key ids, long hexadecimal strings. Others are weak candidates that mean
something only together: a user name, a mixed string of 24 or more characters,
an address. ``find_secrets`` joins them by distance and reports a weak
candidate only where its complement stands within ``SCOPE`` characters.

All steps are Spark expressions. Positions count code points.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import held, join_counted

#: Characters between the end of one part of a credential and the start of the next, at most.
SCOPE = 200
#: What ``redact_secrets`` writes in the place of a secret.
REDACTED = "[secret]"

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@dataclass(frozen=True)
class Kind:
    """A pattern, what a match must fulfil to count, and its part in a credential."""

    name: str
    pattern: str
    part: str
    weak: bool = False
    valid: Callable[[Column], Column] = lambda match: F.lit(True)


#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("assign", ASSIGNED, "secret", valid=lambda match: F.length(F.regexp_extract(match, ASSIGNED, 1)) >= 12),
    Kind("access", "AKIA[A-Z0-9]+", "identifier", valid=lambda match: F.length(match) >= 18),
    Kind("hex", "[0-9a-f]{16,}", "secret"),
    Kind("user", r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", "identifier", weak=True),
    Kind("key", "[A-Za-z0-9+/_-]{24,}", "secret", weak=True, valid=lambda match: match.rlike("[0-9]") & match.rlike("[a-z]") & match.rlike("[A-Z]")),
    Kind("endpoint", r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+""", "endpoint", weak=True),
)
#: The parts that must all stand near a weak candidate of each part.
COMPLEMENTS = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}


def _matches(text: str, number: int) -> Column:
    """Matches of a kind in order: the characters since the last one, its own length and whether it counts."""
    kind = KINDS[number]
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("match"))
    described = F.transform(
        F.filter(pairs, lambda p: p["match"].isNotNull()),
        lambda p: F.struct(F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("n"), kind.valid(p["match"]).alias("valid")),
    )
    return F.when(F.col(text).rlike(kind.pattern), F.struct(F.lit(number).alias("kind"), described.alias("matches")))


def _near(spans: DataFrame) -> DataFrame:
    """Weak spans with every complement within ``SCOPE``.

    Spans meet in bins of that width: a weak one is in each bin that it covers,
    a complement also in those within its reach. Spans of a kind don't overlap,
    so a bin of a text holds a bounded number, however many the text has.
    """
    bins = lambda first, last: F.explode(F.sequence(F.floor(first / SCOPE), F.floor(last / SCOPE)))
    start, end = F.col("start"), F.col("end")
    parts = spans.select(F.col("row").alias("r"), "part", start.alias("from"), end.alias("to"), bins(start - SCOPE, end + SCOPE).alias("b"))
    close = (F.col("row") == F.col("r")) & (F.col("bin") == F.col("b")) & (F.col("from") - end <= SCOPE) & (start - F.col("to") <= SCOPE)
    found = []
    for part, complements in COMPLEMENTS.items():
        left = spans.where(F.col("weak") & (F.col("part") == part))
        for other in complements:
            right = parts.where(F.col("part") == other).drop("part")
            left = left.withColumn("bin", bins(start, end)).join(right, close, "left_semi").drop("bin").distinct()
        found.append(left)
    return reduce(DataFrame.unionByName, found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each row of ``docs``: its id, ``mark`` and ``spans``.

    ``spans`` lists (start, order, end, kind) in this order, ``order`` being the
    kind's place in ``KINDS``. ``mark`` is a hash of id and text, by which
    ``redact_secrets`` finds the row again. A null or empty text has no spans.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kinds = F.array_compact(F.array(*(_matches("text", k) for k in range(len(KINDS)))))
    scanned = held(texts.select(F.monotonically_increasing_id().alias("row"), "id", F.xxhash64("id", "text").alias("mark"), kinds.alias("kinds")))

    before = Window.partitionBy("row", "kind").orderBy("i")
    table = F.create_map(*(F.lit(x) for k, kind in enumerate(KINDS) for x in (k, kind.name)))
    parts = F.create_map(*(F.lit(x) for k, kind in enumerate(KINDS) for x in (k, kind.part)))
    strong = sum(not kind.weak for kind in KINDS)
    spans = (
        scanned.select("row", F.inline("kinds"))
        .select("row", "kind", F.posexplode("matches").alias("i", "m"))
        .select("row", "kind", "i", "m.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("n")).over(before))
        .where("valid")
        .select("row", (F.col("end") - F.col("n")).alias("start"), F.col("kind").alias("order"), "end", table[F.col("kind")].alias("kind"), parts[F.col("kind")].alias("part"), (F.col("kind") >= strong).alias("weak"))
    )
    spans = held(spans)
    listed = spans.where("not weak").unionByName(_near(spans)).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "order", "end", "kind"))).alias("spans"))
    return join_counted(scanned.drop("kinds"), held(listed), ["row"], "left").select(F.col("id").alias(id_col), "mark", F.coalesce("spans", F.array().cast(listed.schema["spans"].dataType)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text, kind:start:end with commas between them."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def strong_spans(spans: Column) -> Column:
    """The spans that are secrets by their form alone."""
    return F.filter(spans, lambda s: s["order"] < sum(not kind.weak for kind in KINDS))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``REDACTED`` in the place of every span; overlapping spans become one."""
    spans = find_secrets(docs, id_col, text_col).where(F.size("spans") > 0).dropDuplicates(["mark"]).select("mark", F.inline("spans"))
    before = Window.partitionBy("mark").orderBy("start", "order").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0)))
    between = F.when(F.col("start") >= F.col("done"), F.struct(F.col("done").alias("from"), F.col("start").alias("to")))
    found = held(spans.groupBy("mark").agg(F.array_sort(F.collect_list(between)).alias("kept"), F.max("end").alias("last")))

    # Characters of one width are found without counting through the text again for every piece.
    piece = lambda wide, first, last: F.decode(F.substring(wide, (4 * first + 1).cast("int"), (4 * (last - first)).cast("int")), "UTF-32")
    joined_pieces = lambda wide: F.concat(
        F.array_join(F.transform("kept", lambda p: piece(wide, p["from"], p["to"])), REDACTED), F.lit(REDACTED), piece(wide, F.col("last"), F.octet_length(wide) / 4)
    )
    cleaned = F.transform(F.array(F.encode("text", "UTF-32")), joined_pieces)[0]
    own = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"), F.xxhash64(id_col, F.coalesce(text_col, F.lit(""))).alias("mark"))
    joined = join_counted(own, found, ["mark"], "left").withColumn("text", F.when(F.col("last").isNotNull(), cleaned).otherwise(F.col("text")))
    return joined.select(*(F.col("text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns))
