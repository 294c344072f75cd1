"""URL filters: rules for hosts and paths, and trust that spreads over links for all others.

Built from DataFrame functions only. Pages that a rule allows make their host a seed of trust,
pages that a rule blocks a seed of distrust. Two personalised PageRanks run over the graph of
hosts: trust follows links, since a trusted host vouches for what it links to, and distrust runs
against them, since a host answers for what it links to. A host with more distrust than trust is
blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.llm.tables import settled

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\shref\s*=\s*["']?([^"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A host's pages are joined with its scores in so many tasks, as one host may have most pages.
_SPREAD = 16
#: Steps of propagation between two checkpoints.
_STEPS_AT_ONCE = 4
#: Scores count as final once they change by less than this in sum; each kind's add up to at most 1.
TOLERANCE = 1e-6


def url_host(url: Column) -> Column:
    """What stands after the first ``://``, in lower case; empty without one or for a null."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; else null.

    A rule is a host, with all its subdomains, and the start of a path: ``example.com/de/``.
    """
    known = [
        F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"), F.lit(rule.partition("/")[0]).alias("host"), F.lit("/" + rule.partition("/")[2]).alias("path"))
        for rule, verdict in sorted(rules, key=lambda r: -len(r[0]))
    ]
    return F.get(F.filter(F.array(*known), lambda r: F.concat(F.lit("."), host).endswith(F.concat(F.lit("."), r["host"])) & path.startswith(r["path"])), 0)


def propagated(links: DataFrame, seeds: DataFrame, damping: float) -> DataFrame:
    """Personalised PageRank: (kind, host, score) from ``links`` (kind, origin, target, share).

    ``seeds`` has kind, host and weight; each kind is a walk of its own, whose weights add up
    to 1. Whatever reaches a host without links is lost. Steps are repeated until _STEPS_AT_ONCE
    more of them change all scores together by less than TOLERANCE.
    """
    restart = seeds.select("kind", "host", (F.col("weight") * (1 - damping)).alias("score"))
    scores = seeds.select("kind", "host", F.col("weight").alias("score"))
    change = 1.0
    while change >= TOLERANCE:
        earlier = scores
        for _ in range(_STEPS_AT_ONCE):
            passed = links.join(scores.withColumnRenamed("host", "origin"), ["kind", "origin"])
            passed = passed.select("kind", F.col("target").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
            scores = passed.unionByName(restart).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = settled(scores)
        moved = scores.unionByName(earlier.withColumn("score", -F.col("score"))).groupBy("kind", "host").agg(F.abs(F.sum("score")).alias("moved"))
        change = moved.agg(F.sum("moved")).first()[0] or 0.0
    return scores


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], damping: float = 0.85) -> DataFrame:
    """For every page: host, path, the rule that decides, and the verdict allow or block.

    The longest fitting rule decides; without one, the host's scores do. A host that neither
    trust nor distrust reaches is allowed, as is an empty one. Null html has no links; links
    within a host and without a host count for nothing. Rows that repeat count one by one.
    Other columns of ``pages`` are ignored.

    Columns: page_id, host, path, rule, verdict, trust, distrust (both null if unreached).
    """
    ruled = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = ruled.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))

    found = pages.select(url_host(F.col("url")).alias("origin"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK)))).alias("link"))
    # A link may leave out the scheme, which is then the page's.
    target = url_host(F.regexp_replace("link", "^//", "http://"))
    edges = found.select("origin", target.alias("target")).where("origin <> '' and target <> '' and origin <> target")
    edges = settled(edges.groupBy("origin", "target").agg(F.count("*").alias("n")))
    forward = edges.select(F.lit("trust").alias("kind"), "origin", "target", "n")
    backward = edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("origin"), F.col("origin").alias("target"), "n")
    links = forward.unionByName(backward)
    totals = links.groupBy("kind", "origin").agg(F.sum("n").alias("total"))
    links = settled(links.join(totals, ["kind", "origin"]).select("kind", "origin", "target", (F.col("n") / F.col("total")).alias("share")))

    seeds = ruled.where("fit is not null and host <> ''").groupBy(F.when(F.col("fit.verdict") == "allow", "trust").otherwise("distrust").alias("kind"), "host").agg(F.count("*").alias("n"))
    sums = seeds.groupBy("kind").agg(F.sum("n").alias("total"))
    seeds = settled(seeds.join(F.broadcast(sums), "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("weight")))

    score = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score"))).alias(kind)
    hosts = propagated(links, seeds, damping).groupBy("host").agg(score("trust"), score("distrust"))
    hosts = hosts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    part = F.pmod(F.xxhash64("page_id", "path"), F.lit(_SPREAD)).cast("int")
    judged = ruled.withColumn("part", part).join(hosts, ["host", "part"], "left")
    by_score = F.when(F.coalesce("distrust", F.lit(0.0)) > F.coalesce("trust", F.lit(0.0)), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_score).alias("verdict"), "trust", "distrust")
