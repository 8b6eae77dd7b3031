"""Allowing or blocking pages by URL rules and, where none fits, by what their host is linked with.

Hosts with allowed pages pass trust on along their links, as in a personalised
PageRank.  Hosts with blocked pages pass distrust on against the links: who
links to a blocked host is suspect, not who is linked from it.  A page without a
rule is blocked if its host keeps too small a share of trust.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table, stored

_LINK = r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'>\s]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Holds for a host with all its subdomains, and for paths that start with ``path``."""
    verdict: str
    host: str
    path: str = "/"


SITE_RULES = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
              Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def _after_scheme(url: Column) -> Column:
    return F.when(url.contains("://"), F.substr(url, F.locate("://", url) + 3))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0), F.lit(""))
    return F.translate(host, _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as (``rule``, ``verdict``), or NULL.

    Of equally long ones, that of the longer host wins, then a blocking one.
    The rules become one expression, so their number should stay in the hundreds.
    """
    order = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != "block"))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in order]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and the number of pages with such a link.

    ``pages``: ``host`` and ``html``.  A host and the one that its name is a
    direct subdomain of belong to one site, and count as linked both ways.
    """
    out = (pages.filter("host <> ''")
           .select(F.col("host").alias("source"),
                   F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))).alias("target"))
           .withColumn("target", F.translate("target", _UPPER, _LOWER)))
    names = pages.filter("host <> ''").select("host").distinct()
    above = names.select(F.col("host").alias("source"), F.regexp_replace("host", r"\A[^.]*\.", "").alias("target"))
    site = above.filter("source <> target").join(names.withColumnRenamed("host", "target"), "target", "left_semi")
    both = site.select("source", "target").union(site.select("target", "source"))
    return (out.filter("source <> target").union(both).groupBy("source", "target").agg(F.count("*").alias("pages")))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.7, rest: float = 0.05) -> DataFrame:
    """Trust and distrust of every host that a seed reaches.

    ``seeds``: ``host``, ``trust`` and ``distrust``.  In each round a host hands
    ``damping`` of what it just got to its neighbours, in proportion to the
    links: trust to those it links to, distrust to those that link to it.  The
    rounds end when at most ``rest`` of all that was seeded is still on its way,
    so their number depends on ``damping`` alone and not on the size of the web.
    """
    given = links.select("source", "target", "pages", F.lit(True).alias("good")).union(
        links.select("target", "source", "pages", F.lit(False)))
    total = given.groupBy("source", "good").agg(F.sum("pages").alias("total"))
    ways = stored(given.join(total, ["source", "good"])
                  .select("source", "good", "target", (damping * F.col("pages") / F.col("total")).alias("part")), "links")
    moving = stored(seeds.select("host", F.lit(True).alias("good"), F.col("trust").alias("amount"))
                    .union(seeds.select("host", F.lit(False), "distrust")).filter("amount > 0"), "trust")
    got, left = moving, 1.0
    while left > rest:
        moving = stored(moving.withColumnRenamed("host", "source").join(ways, ["source", "good"])
                        .groupBy(F.col("target").alias("host"), "good")
                        .agg(F.sum(F.col("amount") * F.col("part")).alias("amount")), "trust")
        got, left = got.union(moving), left * damping
    return got.groupBy("host").agg(F.sum(F.when(F.col("good"), F.col("amount")).otherwise(0.0)).alias("trust"),
                                   F.sum(F.when(F.col("good"), 0.0).otherwise(F.col("amount"))).alias("distrust"))


def judge_pages(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html", least_trust: float = 1 / 3, damping: float = 0.7) -> DataFrame:
    """The verdict on every page: that of the longest fitting rule, else that of its host.

    A host's seeds are the shares of its pages that rules allow and block.  It
    is blocked if trust makes up less than ``least_trust`` of its trust and
    distrust.  Hosts that neither reaches, and pages without a host, are
    allowed.  NULL and repeated ids keep their rows; an empty table gives none.
    """
    url = F.col(url_col)
    placed = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"),
                          F.col(html_col).alias("html"))
    ruled = (placed.withColumn("fits", fitting_rule(rules, F.col("host"), F.col("path")))
             .select("page_id", "host", "path", "fits.rule", "fits.verdict"))
    hosts = stored(ruled.filter("host <> ''").groupBy("host").agg(
        F.count("*").alias("pages"), (F.count_if(F.col("verdict") == "allow") / F.count("*")).alias("trust"),
        (F.count_if(F.col("verdict") == "block") / F.count("*")).alias("distrust")), "hosts")
    scores = spread(host_links(placed), hosts, damping)
    blocked = stored(scores.filter(F.col("trust") < least_trust * (F.col("trust") + F.col("distrust")))
                     .join(hosts.select("host", "pages"), "host").select("host", "pages"), "blocked-hosts")
    # A host with over a thousandth of all pages is one of at most a thousand, which every task gets.  The pages of
    # the others are shuffled by host.
    many = (hosts.agg(F.sum("pages")).first()[0] or 0) / 1000
    large = hosts.filter(F.col("pages") > many).select("host").join(
        blocked.select("host", F.lit("block").alias("found")), "host", "left").fillna("allow", "found")
    known = ruled.join(F.broadcast(large), "host", "left")
    open_ones = F.col("verdict").isNull() & F.col("found").isNull()
    rest = known.filter(open_ones).drop("found").join(
        blocked.filter(F.col("pages") <= many).select("host", F.lit("block").alias("found")), "host", "left")
    return known.filter(~open_ones).unionByName(rest).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "found", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, tables: str, rules: list[Rule] | None = None) -> DataFrame:
    """The verdict on every stored page by the site rules and the links between hosts."""
    return judge_pages(read_table(spark, tables, "pages"), rules or SITE_RULES)
