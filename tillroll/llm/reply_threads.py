"""Conversations without quotes, rebuilt from quoted replies.

A reply often repeats what it answers, each line behind ``>`` marks, one for
each level. ``link_replies`` parses the levels, hashes the normalised lines and
joins each quoted one to the latest message before that has it one level lower.
Messages then form threads in reply order, and quotes are dropped. All steps
are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import held, join_counted

_MARKS = r"^\s{0,3}(>[>\s]*)"
#: Consecutive turns of a conversation that are searched together for the source of a quote.
TURNS = 1000


def quote_level(line: Column) -> Column:
    """Number of quote marks before a line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"\s", ""))


def normalised(line: Column) -> Column:
    """A line without quote marks, in lower case, with single blanks."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"\s+", " "))


def _quote_sources(lines: DataFrame) -> DataFrame:
    """``conv``, ``turn``, ``source`` and ``exact`` for each distinct quoted line.

    ``source`` is the latest turn before that has the line one level lower or, where
    none does (not ``exact``), that wrote it. Turns are searched in runs of ``TURNS``,
    then among the last ones of earlier runs, so that a line which a long
    conversation repeats all over isn't gathered in one place.
    """
    has = lines.select("conv", "hash", (F.col("level") + 1).alias("level"), "turn", F.lit(True).alias("has"), F.lit(None).cast("int").alias("quoted"))
    asks = lines.where("level > 0").select("conv", "hash", F.explode(F.array_distinct(F.array("level", F.lit(1)))).alias("ask"), "turn", F.lit(False).alias("has"), F.col("level").alias("quoted"))
    place = ["conv", "hash", "level"]
    events = has.unionByName(asks.withColumnRenamed("ask", "level")).distinct().withColumn("run", F.floor(F.col("turn") / TURNS))
    before = Window.partitionBy(*place, "run").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("near", F.max(F.when(F.col("has"), F.col("turn"))).over(before)).where("not has")
    runs = events.groupBy(*place, "run").agg(F.max(F.when(F.col("has"), F.col("turn"))).alias("last"))
    earlier = Window.partitionBy(*place).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    found = found.join(runs.withColumn("far", F.max("last").over(earlier)), [*place, "run"])
    source = found.select("conv", "hash", "turn", "quoted", (F.col("level") == F.col("quoted")).alias("exact"), F.coalesce("near", "far").alias("source")).where("source is not null")
    best = source.groupBy("conv", "hash", "turn", "quoted").agg(F.max(F.struct("exact", "source")).alias("best"))
    return best.select("conv", "turn", "best.*")


def _threads(links: DataFrame) -> DataFrame:
    """``thread`` (the first message) and ``depth`` of each reply, by pointer doubling.

    Links lead to earlier messages, so that there are no circles; rounds grow
    with the logarithm of the longest chain of replies.
    """
    reached = held(links.select("conv", "turn", F.col("reply_to").alias("thread"), F.lit(1).cast("long").alias("depth")))
    while True:
        above = reached.select("conv", F.col("turn").alias("thread"), F.col("thread").alias("up"), F.col("depth").alias("more"))
        further = held(reached.join(above, ["conv", "thread"], "left"))
        reached = further.select("conv", "turn", F.coalesce("up", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        if further.where("up is not null").isEmpty():
            return reached


def link_replies(messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", text_col: str = "text") -> DataFrame:
    """``messages`` with quotes taken out of the text, and ``reply_to``, ``thread`` and ``depth``.

    ``reply_to`` is the turn that most of the quoted lines come from, the latest one
    of several; it is null if no earlier message of the conversation has any.
    ``thread`` is the turn that began the exchange and
    ``depth`` the number of replies since. Sorted by conversation, thread, depth
    and turn, messages stand in reply order. Null text stays null; messages
    without turn get no links; repeated rows are all kept and link alike.
    """
    rows = messages.select(F.struct("*").alias("message"), F.col(conversation_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(text_col).alias("text"))
    lines = rows.where("turn is not null").select("conv", "turn", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("conv", "turn", quote_level(F.col("line")).alias("level"), normalised(F.col("line")).alias("line")).where("line <> ''")
    lines = held(lines.select("conv", "turn", "level", F.xxhash64("line").alias("hash")).distinct())
    votes = _quote_sources(lines).groupBy("conv", "turn", "source").agg(F.count_if("exact").alias("exact"), F.count("*").alias("n"))
    links = held(votes.groupBy("conv", "turn").agg(F.max_by("source", F.struct("exact", "n", "source")).alias("reply_to")))
    placed = held(links.join(_threads(links), ["conv", "turn"]))

    own = F.array_join(F.filter(F.split("text", "\n"), lambda line: quote_level(line) == 0), "\n")
    text = F.when(F.col("text").rlike("(?m)" + _MARKS), F.trim(own)).otherwise(F.col("text"))
    out = join_counted(rows.withColumn("text", text), placed, ["conv", "turn"], "left")
    kept = [F.col("text").alias(c) if c == text_col else F.col("message")[c].alias(c) for c in messages.columns if c not in ("reply_to", "thread", "depth")]
    return out.select(*kept, "reply_to", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"))
