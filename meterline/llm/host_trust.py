"""URL filter: rules for hosts and paths, and for all other pages the standing of their host in the link graph."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.common import keep, small_side

LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/"'?#\s>]+)"""


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and where there is no ``://``."""
    text = F.coalesce(url, F.lit(""))
    host = lower_ascii(F.regexp_extract(text, r"://([^/?#]*)", 1))
    return host, F.regexp_extract(text, r"://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct edges between hosts: links to absolute URLs, and between a host and its parent domain, both ways."""
    links = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("to"))
    links = links.select(F.col("host").alias("from"), F.regexp_replace(lower_ascii(F.col("to")), r":\d*$", "").alias("to"))
    names = links.select(F.col("to").alias("host")).union(pages.select("host")).distinct()
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    family = names.select(F.col("host").alias("from"), parent.alias("to")).where("to != ''")
    back = family.select(F.col("to").alias("from"), F.col("from").alias("to"))
    return links.union(family).union(back).where("from != '' and from != to").distinct()


def host_standing(pages: DataFrame, damping: float = 0.85, rounds: int = 12) -> DataFrame:
    """Trust and distrust of every host: personalised PageRank from judged pages.

    ``pages`` has ``host``, ``html`` and ``verdict`` (allow, block or null). A host's seeds are the shares of its pages
    that rules allow and block. Trust follows the edges; distrust runs against them, since a host that leads to bad
    ones is suspect itself. Returns ``host``, ``trust``, ``distrust``. ``damping ** rounds`` bounds what is left out.
    """
    seeds = pages.groupBy("host").agg(F.avg(F.when(F.col("verdict") == "allow", 1.0).otherwise(0.0)).alias("trust"),
                                      F.avg(F.when(F.col("verdict") == "block", 1.0).otherwise(0.0)).alias("distrust"))
    seeds = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed"))
    seeds = keep(seeds.where("seed > 0 and host != ''"), "host_seeds")
    edges = keep(host_edges(pages), "host_edges")
    both = edges.select(F.lit("trust").alias("kind"), "from", "to").union(
        edges.select(F.lit("distrust"), F.col("to"), F.col("from")))
    degrees = both.groupBy("kind", "from").agg(F.count("*").alias("degree"))
    steps = keep(both.join(degrees, ["kind", "from"]).select("kind", F.col("from").alias("host"), "to", (damping / F.col("degree")).alias("weight")), "host_steps")
    start = seeds.select("host", "kind", ((1 - damping) * F.col("seed")).alias("score"))
    scores = start
    for number in range(1, rounds + 1):
        moved = scores.join(steps, ["host", "kind"]).select(F.col("to").alias("host"), "kind", (F.col("score") * F.col("weight")).alias("score"))
        scores = moved.union(start.select("host", "kind", "score")).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        if number % 4 == 0:
            scores = keep(scores, "host_scores")
    trust, distrust = (F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust"))
    return scores.groupBy("host").agg(trust, distrust)


def judge_pages(pages: DataFrame, rules: list[Rule], damping: float = 0.85) -> DataFrame:
    """Allow or block every page: by the longest rule that fits its URL, else by its host's standing.

    A host is blocked when its distrust exceeds its trust by half of what a wholly blocked host has from its own pages
    alone. Pages without a host are allowed. Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict``, ``trust`` and ``distrust``. Extra columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    found = matching_rule(F.col("host"), F.col("path"), rules)
    judged = parts.withColumn("found", found).select("page_id", "host", "path", "html", "found.rule", "found.verdict")
    standing = small_side(keep(host_standing(judged, damping), "host_standing"))
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    own = F.when(distrust - trust >= (1 - damping) / 2, "block").otherwise("allow")
    return judged.drop("html").join(standing, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))
