"""URL filter: explicit rules first, then trust that spreads over the link graph of hosts.

Hosts are joined by the links between their pages, and each subdomain by two
links with the domain above it.  Trust starts at hosts whose pages the rules
allow and follows links; distrust starts at hosts whose pages they block and
follows links backwards, to hosts that send readers there.  Both are
personalised PageRank vectors, which start from the share of a host's pages
that the rules cover.  A host is blocked if its distrust exceeds its trust by
more than a bound; in a group of hosts that link only to each other, of whose
pages all are blocked, the difference is 0.5 and above.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.skew import checkpointed, spread_join

LINK = r"""(?i)<a\s[^<>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""

LINKS_PER_TASK = 500_000


class Rule(NamedTuple):
    """Allow or block a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a url; both empty for a null or a url without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3, F.length(url))).otherwise("")
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight) between hosts, from columns ``host`` and ``html``; the weights of a source sum to 1."""
    linked = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
    linked = linked.select("source", lower_ascii(F.col("target")).alias("target"))
    above = pages.select("host").distinct().select("host", F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("domain"))
    related = above.filter("domain != ''").select(F.explode(F.array(
        F.struct(F.col("host").alias("source"), F.col("domain").alias("target")),
        F.struct(F.col("domain").alias("source"), F.col("host").alias("target")))).alias("link")).select("link.*")
    counted = linked.unionByName(related).filter("source != '' AND target != '' AND source != target").groupBy("source", "target").agg(F.count("*").alias("n"))
    return spread_join(counted, counted.groupBy("source").agg(F.sum("n").alias("total")), ["source"], F.col("target"), "inner").select(
        "source", "target", (F.col("n") / F.col("total")).alias("weight"))


def spread_rank(links: DataFrame, seeds: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """(kind, host, rank): for each kind the PageRank that restarts at its ``seeds`` (kind, host, rank).

    ``links`` are (kind, source, target, weight).  Ranks only grow from step
    to step; the end is reached when four steps raise none by ``tolerance``.
    """
    # A graph of hosts is small next to its pages: a task for every so many links keeps the many steps from writing many small files.
    tasks = links.count() // LINKS_PER_TASK + 1
    links = links.coalesce(tasks)
    start = seeds.withColumn("rank", F.col("rank") * (1 - damping)).coalesce(tasks)
    ranks = start
    while True:
        before = ranks.withColumnRenamed("rank", "before")
        for _ in range(4):
            moved = spread_join(links, ranks.withColumnRenamed("host", "source"), ["kind", "source"], F.col("target"), "inner")
            moved = moved.select("kind", F.col("target").alias("host"), (F.col("rank") * F.col("weight") * damping).alias("rank"))
            ranks = moved.unionByName(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank")).coalesce(tasks)
        ranks = checkpointed(ranks)
        if ranks.join(before, ["kind", "host"], "left").filter(F.col("rank") - F.coalesce("before", F.lit(0)) >= tolerance).isEmpty():
            return ranks


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", html: str = "html", most_distrust: float = 0.25,
               damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Add host, path, rule, verdict, trust and distrust to every page; the html column is left out.

    The verdict is the rule's; without a rule that fits, ``block`` if the
    host's distrust exceeds its trust by over ``most_distrust``, else
    ``allow``, also for hosts that neither has reached and for null urls.  Columns of the input that
    clash with the added ones are replaced.
    """
    added = {"host", "path", "rule", "verdict", "trust", "distrust", html.lower()}
    rest = F.struct(*(pages[c] for c in pages.columns if c.lower() not in added))
    host, path = host_and_path(pages[url])
    split = pages.select(rest.alias("row"), host.alias("host"), path.alias("path"), pages[html].alias("html"))
    judged = split.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    counts = {name: F.sum(F.when(F.col("found.verdict") == verdict, 1).otherwise(0)) / F.count("*")
              for name, verdict in (("trust", "allow"), ("distrust", "block"))}
    seeds = checkpointed(judged.filter("host != ''").groupBy("host").agg(*(share.alias(name) for name, share in counts.items())))
    links = checkpointed(host_links(split))
    back = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    starts = [seeds.select(F.lit(name).alias("kind"), "host", F.col(name).alias("rank")).filter("rank > 0") for name in counts]
    ranks = spread_rank(links.withColumn("kind", F.lit("trust")).unionByName(back), starts[0].unionByName(starts[1]), damping, tolerance)
    scores = ranks.groupBy("host").agg(*(F.sum(F.when(F.col("kind") == name, F.col("rank"))).alias(name) for name in counts))
    placed = spread_join(judged.drop("html"), scores, ["host"], F.struct("row", "path"))
    placed = placed.fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") - F.col("trust") > most_distrust, "block").otherwise("allow")
    return placed.select("row.*", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", by_host).alias("verdict"), "trust", "distrust")
