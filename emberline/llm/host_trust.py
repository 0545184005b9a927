"""URL filters: rules for hosts and paths, and trust that spreads over links between hosts.

Where no rule fits, the host decides. Personalised PageRank carries trust from
hosts whose pages the rules allow along their links, and distrust from hosts
whose pages they block back to those that link to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.hot_keys import join_hot_keys
from emberline.session import checkpoint_root

DAMPING = 0.85
TOLERANCE = 1e-4
LEAST_DISTRUST = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def parent_domains(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda start: F.array_join(
        F.slice(labels, start, F.size(labels)), "."))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules that can fit each distinct host, longest first."""
    domains = hosts.select("host", F.explode(parent_domains(F.col("host"))).alias("rule_host"))
    rule = F.struct((-F.length(F.concat("rule_host", "rule_path"))).alias("order"),
                    F.concat("rule_host", "rule_path").alias("rule"),
                    F.col("rule_path").alias("path"), F.col("verdict").alias("verdict"))
    return (domains.join(rules, "rule_host").groupBy("host")
            .agg(F.array_sort(F.collect_set(rule)).alias("rules")))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, counted per pair."""
    linked = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    return (pages.select("host", linked.alias("target"))
            .withColumn("target", F.translate("target", UPPER, LOWER))
            .where("host <> '' and target <> host").groupBy("host", "target").count())


def spread_trust(seeds: DataFrame, links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of ``trust`` along the links and of ``distrust`` against them.

    ``seeds`` has ``host``, ``trust`` and ``distrust`` between 0 and 1. Each round
    moves on only what the last one brought, until all that is still to come is
    less than the part ``tolerance`` of the seeds. A host that no walk reaches
    keeps its own seed, and a lone seed of 1 stays 1.
    """
    checkpoint_root(seeds.sparkSession)
    fresh = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "rank")).where("rank > 0").checkpoint()
    ways = links.select(F.lit("trust").alias("kind"), "host", "target", "count").union(
        links.select(F.lit("distrust"), F.col("target"), F.col("host"), F.col("count")))
    totals = ways.groupBy("kind", "host").agg(F.sum("count").alias("total"))
    ways = ways.join(totals, ["kind", "host"]).select(
        "kind", "host", "target", (DAMPING * F.col("count") / F.col("total")).alias("share")).checkpoint()
    rank = fresh
    start = left = fresh.agg(F.sum("rank")).first()[0] or 0.0
    while left * DAMPING > tolerance * start * (1 - DAMPING):
        fresh = (fresh.join(ways, ["kind", "host"])
                 .groupBy("kind", F.col("target").alias("host"))
                 .agg(F.sum(F.col("rank") * F.col("share")).alias("rank")).checkpoint())
        left = fresh.agg(F.sum("rank")).first()[0] or 0.0
        rank = rank.unionByName(fresh)
    return rank.groupBy("host").agg(
        *(F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
          for kind in ("trust", "distrust")))


def judge_urls(pages: DataFrame, rules: DataFrame, least: float = LEAST_DISTRUST) -> DataFrame:
    """Allow or block every page by the longest rule that fits, else by its host's trust.

    ``rules`` has ``rule_host``, ``rule_path`` and ``verdict`` ("allow" or
    "block"). A rule fits its host and all subdomains, on paths that start with
    its path. A host's seeds are the shares of its pages that rules allow and
    block; it is blocked where distrust exceeds trust by ``least``. Returns
    ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and
    ``distrust``. A NULL url, or one without ``://``, has an empty host and path,
    fits no rule and is allowed.
    """
    located = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = located.groupBy("host").agg(F.count("*").alias("pages")).checkpoint()
    total = hosts.agg(F.sum("pages")).first()[0] or 0
    known = hosts.join(rules_by_host(hosts, rules), "host", "left")
    first = F.get(F.filter("rules", lambda rule: F.startswith("path", rule["path"])), 0)
    ruled = join_hot_keys(located, known, "host", "pages", total).withColumn("fit", first).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("verdict"))
    seeds = ruled.where("host <> ''").groupBy("host").agg(
        *(F.avg(F.when(F.col("verdict") == verdict, 1.0).otherwise(0.0)).alias(kind)
          for verdict, kind in (("allow", "trust"), ("block", "distrust"))))
    trust = spread_trust(seeds, host_links(pages.select(url_host(F.col("url")).alias("host"), "html")))
    scores = hosts.join(trust, "host", "left").select(
        "host", "pages", *(F.coalesce(kind, F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")))
    blocked = F.col("distrust") - F.col("trust") >= least
    return join_hot_keys(ruled, scores, "host", "pages", total).select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
