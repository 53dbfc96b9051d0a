"""Allow or block web pages by rules and by the company their hosts keep.

Rules for hosts and paths decide first.  All other pages are judged by their
host: trust starts at hosts with allowed pages and follows links (personalised
PageRank), distrust starts at hosts with blocked pages and follows links
backwards, to the hosts that point at them.  A host is blocked when its
distrust clearly outweighs its trust.

Only DataFrame operations are used.  The graph has one edge for each pair of
linked hosts, however many links there are between them.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.common import read_table, staged
from parcelframe.session import ensure_checkpoint_dir

ALLOW, BLOCK = "allow", "block"
#: The host of a link that names one; links without a host stay on their own site.
LINKED_HOST = r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


DEFAULT_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment; empty without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of its length, ``rule`` and ``verdict``; null if none does.

    ``rules`` becomes part of the expression, so it suits hundreds of rules, not millions.
    """
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def host_links(pages: DataFrame) -> DataFrame:
    """(``source``, ``target``) of different hosts, once each, from the links in ``html``."""
    links = pages.select(host_of(F.col("url")).alias("source"),
                         F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1)))).alias("target"))
    return (links.select("source", lower_ascii(F.col("target")).alias("target"))
            .where("source != '' AND source != target").distinct())


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.05) -> DataFrame:
    """Personalised PageRank: (``host``, ``rank``) after ``seeds`` flowed along ``links``.

    ``seeds`` has a ``host`` and its ``seed``, which sum to 1.  Rounds go on
    until the mass that still moves is within ``tolerance``; as every round
    passes on at most the share ``damping``, this takes a few dozen at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    shares = links.join(links.groupBy("source").agg((damping / F.count("*")).alias("share")), "source").checkpoint()
    moving = seeds.select("host", (F.col("seed") * (1 - damping)).alias("rank")).checkpoint()
    parts, limit = [moving], tolerance * (1 - damping)
    while (moving.agg(F.sum("rank")).first()[0] or 0.0) > limit:
        moving = (moving.join(shares, F.col("host") == F.col("source"))
                  .groupBy(F.col("target").alias("host")).agg(F.sum(F.col("rank") * F.col("share")).alias("rank")).checkpoint())
        parts.append(moving)
    return reduce(DataFrame.unionByName, parts).groupBy("host").agg(F.sum("rank").alias("rank"))


def host_standing(pages: DataFrame, links: DataFrame) -> DataFrame:
    """``trust`` and ``distrust`` of every host that either reaches.

    ``pages`` has a ``host`` and the ``ruled`` verdict of its rule, or null.  A
    host's part of the seeds is its part of all allowed or blocked pages.
    """
    judged = staged(pages.where("host != '' AND ruled IS NOT NULL").groupBy("host", "ruled").count(), "url_seeds")
    totals = {r["ruled"]: r["n"] for r in judged.groupBy("ruled").agg(F.sum("count").alias("n")).collect()}
    seeds = lambda verdict: judged.where(F.col("ruled") == verdict).select("host", (F.col("count") / totals.get(verdict, 1)).alias("seed"))
    backwards = links.select(F.col("target").alias("source"), F.col("source").alias("target"))
    return (spread(links, seeds(ALLOW)).withColumnRenamed("rank", "trust")
            .join(spread(backwards, seeds(BLOCK)).withColumnRenamed("rank", "distrust"), "host", "full")
            .na.fill(0.0, ["trust", "distrust"]))


def judge_pages(pages: DataFrame, rules: Sequence[UrlRule] = DEFAULT_RULES, ratio: float = 2.0) -> DataFrame:
    """Every page with ``host``, ``path``, the ``rule`` that fits it and a ``verdict``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are left
    out.  Without a rule, a page is blocked if its host's distrust is more than
    ``ratio`` times its trust and the usual trust of a host together.  A few
    blocked pages thus condemn no host, and unknown hosts and pages without a
    host are allowed.  Null texts hold no links, repeated rows come back as often as
    they came in, and an empty table gives no rows.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    found = matched_rule(F.col("host"), F.col("path"), rules)
    ruled = staged(split.withColumn("found", found).select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                                                           F.col("found.verdict").alias("ruled")), "url_pages")
    standing = host_standing(ruled, staged(host_links(pages), "url_links"))
    usual = standing.agg(F.avg("trust")).first()[0] or 0.0
    bad = standing.where(F.col("distrust") > ratio * (F.col("trust") + usual)).select("host", F.lit(BLOCK).alias("by_host"))
    return ruled.join(bad, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "by_host", F.lit(ALLOW)).alias("verdict"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """All stored pages with the verdict on their address."""
    return judge_pages(read_table(spark, base, "pages"))
