"""URL filtering with trust propagated over the link graph of hosts.

Rules decide the urls they fit.  For the others, the host decides: trust
spreads from hosts with allowed pages along links (personalised PageRank), and
distrust spreads from hosts with blocked pages against the links, to those who
link to them.  A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from customsflow.llm.storage import read_corpus, saved

DAMPING = 0.85
#: Scores are final when a round adds less than this part of them all.
TOLERANCE = 1e-6
ROUNDS_PER_PLAN = 4
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


class Rule(NamedTuple):
    """Fits a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, in lower case; empty where there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """A struct of the longest fitting rule and its verdict, or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts (source, target, links), from absolute addresses in the pages.

    A subdomain and the host above it are run by one owner: they count as
    linked to each other once, where both have pages.
    """
    links = (pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("to"))
             .select(F.col("host").alias("source"), url_host(F.regexp_replace("to", "^//", "://")).alias("target")))
    hosts = pages.select("host").distinct()
    above = hosts.select("host", F.regexp_replace("host", r"^[^.]*\.", "").alias("parent")).where("parent <> host")
    owned = above.join(hosts.withColumnRenamed("host", "parent"), "parent")
    return (links.union(owned.select("host", "parent")).union(owned.select("parent", "host"))
            .where("source <> target and source <> '' and target <> ''")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def spread_trust(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Trust and distrust of every host that either reaches (host, trust, distrust).

    ``seeds`` has host, kind (trust or distrust) and score.  Trust leaves a
    host along its links, distrust along those that point to it.  A seed
    counts the same however many others there are, so trust and distrust of a
    host can be compared; the number of rounds depends on the tolerance alone,
    not on the number of hosts.
    """
    ways = links.select("source", "target", "links", F.lit("trust").alias("kind")).union(
        links.select(F.col("target"), F.col("source"), "links", F.lit("distrust")))
    total = ways.groupBy("source", "kind").agg(F.sum("links").alias("total"))
    ways = saved(ways.join(total, ["source", "kind"])
                 .select("source", "kind", "target", (F.col("links") / F.col("total")).alias("share")), "host-ways")
    start = seeds.select("host", "kind", (F.col("score") * (1 - DAMPING)).alias("score"))
    sum_of = lambda scores: scores.agg(F.sum("score")).first()[0] or 0.0
    scores, reached, settled = start, sum_of(start), False
    while not settled:
        for _ in range(ROUNDS_PER_PLAN):
            flow = (scores.withColumnRenamed("host", "source").join(ways, ["source", "kind"])
                    .select(F.col("target").alias("host"), "kind",
                            (F.col("score") * F.col("share") * DAMPING).alias("score")))
            scores = start.union(flow).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        scores = saved(scores, "host-scores")
        # From the seeds' own part on, scores only grow: their sum changes by as much as they do together.
        before, reached = reached, sum_of(scores)
        settled = reached - before <= tolerance * reached
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Verdict for the url of every page.

    One row per page: page_id, host, path, rule (the longest that fits, else
    NULL), verdict (``allow`` or ``block``), trust and distrust of the host.  A
    NULL url, or one without ``://``, has an empty host and path; it and hosts
    that nothing is known of are allowed.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    split = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    ruled = split.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    # A host starts with the share of its pages that the rules allow or block.
    pages_of = F.count("*")
    shares = ruled.groupBy("host").agg(*[
        (F.count(F.when(F.col("found.verdict") == verdict, 1)) / pages_of).alias(kind)
        for kind, verdict in (("trust", "allow"), ("distrust", "block"))])
    seeds = saved(shares.unpivot("host", ["trust", "distrust"], "kind", "score").where("score > 0 and host <> ''"),
                  "host-seeds")
    known = saved(spread_trust(saved(host_links(split), "host-links"), seeds), "host-trust")
    return (ruled.drop("html").join(known, "host", "left")
            .select("page_id", "host", "path", "found.rule",
                    F.coalesce("found.verdict", F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow"))
                    .alias("verdict"), "trust", "distrust"))


def judge_urls_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return judge_urls(read_corpus(spark, folder, "pages"))
