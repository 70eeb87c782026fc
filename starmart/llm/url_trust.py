"""URL filtering by rules and, where no rule fits, by trust spread over links.

Pages that a rule allows seed their host with trust, pages that a rule blocks
seed it with distrust.  Trust follows links (a trusted host vouches for what it
links to); distrust runs against them (a host that links to bad hosts is
suspect).  Both are personalised PageRanks, summed round by round.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.workspace import join_counted, join_salted, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(rules: list[Rule]) -> Column:
    """The longest rule whose host is the page's or a parent of it and whose
    path starts the page's path; null if none fits."""
    fits = []
    for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r)):
        on_host = (F.col("host") == r.host) | F.endswith(F.col("host"), F.lit("." + r.host))
        told = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
        fits.append(F.when(on_host & F.startswith(F.col("path"), F.lit(r.path)), told))
    return F.coalesce(*fits)


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, as shares of what a host passes on.

    Columns: kind (``trust`` along the links, ``distrust`` against them), host,
    heir, share.  Relative links stay within their host and are left out.
    """
    found = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK_HOST), F.lit(1))).alias("to"))
    links = (found.select("host", F.translate("to", UPPER, LOWER).alias("to")).where("host <> '' and host <> to")
             .groupBy("host", "to").agg(F.count("*").alias("links")))
    both = links.select(F.lit("trust").alias("kind"), "host", F.col("to").alias("heir"), "links").unionAll(
        links.select(F.lit("distrust").alias("kind"), F.col("to").alias("host"), F.col("host").alias("heir"), "links"))
    both = stored(both, "host-links")
    total = both.groupBy("kind", "host").agg(F.sum("links").alias("total"))
    return join_salted(both, total, ["kind", "host"], "heir").select(
        "kind", "host", "heir", (F.col("links") / F.col("total")).alias("share"))


def spread_trust(seeds: DataFrame, links: DataFrame, limit: float, damping: float = 0.85, rest: float = 1e-6) -> DataFrame:
    """Trust and distrust of each host reached from ``seeds`` (kind, host, mass).

    Each round passes ``damping`` of the last round's mass on.  Rounds go on while
    they reach new hosts, and then until what is still under way can't move any
    host's share of distrust across ``limit``.  Of either kind, ``rest`` of the mass
    that first moved counts as nothing, which settles hosts exactly at the limit.
    """
    links = stored(links, "link-shares")
    scores = stored(seeds.select("kind", "host", "mass", F.col("mass").alias("wave")), "seed-mass")
    mass = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0)).alias(kind)
    first = None
    while True:
        wave = (join_salted(links, scores.where("wave > 0").select("kind", "host", "wave"), ["kind", "host"], "heir")
                .groupBy("kind", F.col("heir").alias("host"))
                .agg(F.sum(F.col("wave") * F.col("share") * damping).alias("mass")))
        both = scores.select("kind", "host", "mass", F.lit(0.0).alias("wave"), F.lit(False).alias("new")).unionByName(
            wave.select("kind", "host", "mass", F.col("mass").alias("wave"), F.lit(True).alias("new")))
        scores = stored(both.groupBy("kind", "host").agg(
            F.sum("mass").alias("mass"), F.sum("wave").alias("wave"), F.min("new").alias("new")), "mass")
        moved = scores.groupBy("kind").agg(F.sum("wave").alias("wave"), F.max("new").alias("new")).collect()
        hosts = scores.groupBy("host").agg(mass("trust"), mass("distrust"))
        under_way = {r.kind: r.wave for r in moved}
        first = first or under_way
        if any(r.new for r in moved):
            continue
        trust, distrust = (under_way.get(k, 0.0) * damping / (1 - damping) if under_way.get(k, 0.0) > rest * first.get(k, 0.0)
                           else 0.0 for k in ("trust", "distrust"))
        over = (1 - limit) * F.col("distrust") - limit * F.col("trust")
        open_up = (F.col("distrust") > 0) & (over <= 0) & (over + (1 - limit) * distrust > 0)
        open_down = (F.col("trust") > 0) & (over > 0) & (over - limit * trust <= 0)
        if not (trust or distrust) or hosts.where(open_up | open_down).isEmpty():
            return hosts


def judge_urls(pages: DataFrame, rules: list[Rule], limit: float = 0.5) -> DataFrame:
    """Allow or block each page of ``pages`` (page_id, url, html).

    A fitting rule decides.  Otherwise the page is blocked if distrust makes up
    more than ``limit`` of all that its host has received, and allowed if not; a
    host that nothing has reached is allowed.  Null and hostless urls fit no rule
    and are allowed.  Repeated rows are judged alike.
    """
    host, path = split_url(F.col("url"))
    parsed = pages.select("page_id", "html", host.alias("host"), path.alias("path")).withColumn(
        "told", longest_rule(rules))
    judged = stored(parsed.select("page_id", "host", "path", "told.rule", F.col("told.verdict").alias("ruled")), "judged")
    kind = F.when(F.col("ruled") == "allow", "trust").otherwise("distrust")
    seeds = (judged.where("ruled is not null").groupBy(kind.alias("kind"), "host")
             .agg(F.count("*").cast("double").alias("mass")))
    scores = spread_trust(seeds, host_links(parsed), limit)
    verdict = F.when(F.col("distrust") > F.lit(limit) * (F.col("trust") + F.col("distrust")), "block").otherwise("allow")
    hosts = judged.groupBy("host").agg(F.count("*").alias("n")).join(scores, "host", "left")
    hosts = stored(hosts.select("host", "n", verdict.alias("by_links")), "host-verdicts")
    return join_counted(judged, hosts, ["host"], "page_id").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "by_links").alias("verdict"))
