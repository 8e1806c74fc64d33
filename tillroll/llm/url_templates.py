"""URL filter with listed rules and learned path templates.

Listed rules decide the URLs that they fit. For the others, the paths of each
host become templates: segments that vary from page to page turn into
wildcards, and sections keep their names, however many a host has. A tree leads from a host's template over that of its domain to that
of all hosts. Branches whose share of blocked pages doesn't differ beyond chance
from the branch above are merged into it; a template is blocked when its
smoothed share of blocked pages is high. All steps are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import held, join_counted

#: Names at a depth vary from page to page if a random half of the paths would lack this share of them.
VARYING = 0.2
#: Among such names, those with so many times the paths of an average one are sections all the same.
SECTION_PATHS = 20
#: Pages that the branch above counts for in a smoothed share.
PRIOR_PAGES = 20
#: Standard errors by which a branch must differ from the one above to keep its own share.
DIFFERENT = 1.96
#: Smoothed share of blocked pages from which a template is blocked.
BLOCK_SHARE = 0.5


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host, its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def url_parts(url: str) -> tuple[Column, Column]:
    """Host, with A-Z as a-z, and path; both empty for null and without ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part("://([^/?#]*)"), upper, upper.lower()), part("://[^/?#]*([^?#]*)")


def fitting_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none does."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, str(rule)).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def domain_of(host: str) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def section_names(names: DataFrame) -> DataFrame:
    """Distinct ``host``, ``depth`` and ``name`` of sections, from a row for each name in each distinct path.

    A name that is a section on a host, on its domain or over all hosts is one
    wherever it stands there.
    """
    counts = held(names.groupBy("host", "depth", "name").count().withColumn("domain", domain_of("host")))
    found = []
    for level in ([], ["domain"], ["host"]):
        place = [*level, "depth"]
        values = held(counts.groupBy(*place, "name").agg(F.sum("count").alias("paths")))
        usual = held(values.groupBy(*place).agg(F.avg("paths").alias("average"), F.avg(F.pow(F.lit(0.5), "paths")).alias("lacking")))
        sections = join_counted(values, usual, place).where((F.col("lacking") < VARYING) | (F.col("paths") >= SECTION_PATHS * F.col("average")))
        found.append(join_counted(counts, held(sections.select(*place, "name")), [*place, "name"], "left_semi").select("host", "depth", "name"))
    return reduce(DataFrame.union, found).distinct()


def numbered_sections(names: DataFrame) -> DataFrame:
    """Distinct ``host``, ``parent`` and ``name`` of sections among names with digits.

    Page numbers and dates recur in many places by chance. Such a name is therefore
    judged only beside the others in the same place, below ``parent`` on its host.
    """
    paths = held(names.groupBy("host", "parent", "name").count())
    usual = paths.groupBy("host", "parent").agg(F.avg(F.pow(F.lit(0.5), "count")).alias("lacking")).where(F.col("lacking") < VARYING)
    return join_counted(paths, held(usual), ["host", "parent"], "left_semi").select("host", "parent", "name")


def with_templates(pages: DataFrame) -> DataFrame:
    """``pages`` (with ``host`` and ``path``) and the ``template`` of each path."""
    names = pages.select("host", "path").distinct().select("host", "path", F.posexplode(F.split("path", "/")).alias("depth", "name")).where(F.col("name") != "")
    names = held(names.withColumn("parent", F.when(F.col("name").rlike("[0-9]"), F.array_join(F.slice(F.split("path", "/"), F.lit(1), F.col("depth")), "/"))))
    plain, numbered = names.where("parent is null").drop("parent"), names.where("parent is not null")
    literal = join_counted(plain, held(section_names(plain)), ["host", "depth", "name"]).select("host", "path", "depth")
    literal = literal.unionByName(join_counted(numbered, held(numbered_sections(numbered)), ["host", "parent", "name"]).select("host", "path", "depth"))
    literal = literal.groupBy("host", "path").agg(F.collect_list("depth").alias("literal"))
    generalised = F.transform(F.split("path", "/"), lambda s, i: F.when((s == "") | F.coalesce(F.array_contains("literal", i), F.lit(False)), s).otherwise("*"))
    return join_counted(pages, held(literal), ["host", "path"], "left").withColumn("template", F.array_join(generalised, "/")).drop("literal")


def template_verdicts(pages: DataFrame) -> DataFrame:
    """Per host and template: ``share``, the smoothed share of blocked pages, from ``blocked`` (null: not labelled)."""
    leaves = held(
        pages.groupBy("host", "template").agg(F.count("blocked").alias("n"), F.coalesce(F.sum(F.col("blocked").cast("long")), F.lit(0)).alias("bad")).withColumn("domain", domain_of("host"))
    )
    total = leaves.agg(F.coalesce(F.sum("bad") / F.nullif(F.sum("n"), F.lit(0)), F.lit(0.0)).alias("share")).first()["share"]
    out = leaves.withColumn("share", F.lit(total))
    for keys in (["template"], ["domain", "template"], ["host", "template"]):
        level = held(leaves.groupBy(*keys).agg(F.sum("n").alias("own_n"), F.sum("bad").alias("own_bad")))
        own = (F.col("own_bad") + PRIOR_PAGES * F.col("share")) / (F.col("own_n") + PRIOR_PAGES)
        # The variance takes in the prior, so that a branch above without any blocked page can be left too.
        error = F.sqrt(own * (1 - own) / F.greatest("own_n", F.lit(1)))
        apart = F.abs(F.col("own_bad") - F.col("own_n") * F.col("share")) > DIFFERENT * error * F.col("own_n")
        out = join_counted(out, level, keys).withColumn("share", F.when(apart, own).otherwise(F.col("share"))).drop("own_n", "own_bad")
    return out.select("host", "template", "share")


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Id, ``host``, ``path``, ``rule``, ``template`` and ``verdict`` (allow or block) of each row of ``pages``.

    Pages that a rule fits have its verdict and are the labelled ones from which
    templates learn. Null URLs and those without ``://`` have an empty host and
    path and share one template; with no labelled page every template is allowed.
    """
    host, path = url_parts("url")
    parts = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select("id", host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(rules, F.col("host"), F.col("path"))
    parts = held(with_templates(parts.withColumns({"rule": rule, "listed": verdict})))
    learned = held(template_verdicts(parts.withColumn("blocked", F.col("listed") == "block")))
    own = F.when(F.col("share") >= BLOCK_SHARE, "block").otherwise("allow")
    return join_counted(parts, learned, ["host", "template"]).select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("listed", own).alias("verdict"), "template")
