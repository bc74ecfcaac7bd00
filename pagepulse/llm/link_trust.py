"""URL filtering by rules, and by trust that spreads over links between hosts.

Rules decide the URLs they fit.  For the others the host is judged: trust
starts at hosts with allowed pages and follows links forward (who good hosts
link to is probably good); distrust starts at hosts with blocked pages and
follows links backward (who links to bad hosts is probably bad).  Both are
personalised PageRank vectors over the host graph, computed in one pass per
step.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.session import new_work_dir

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty for null and for text without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``rule, verdict`` of the longest rule that fits, or null.

    ``rules`` is a short list; it becomes part of the query itself.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        answer = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
        fitting = F.when(fits, answer).otherwise(fitting)
    return fitting


def page_links(pages: DataFrame) -> DataFrame:
    """``source, target``: absolute links in the ``html`` of ``pages``, by host."""
    links = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^\s"'>]+://[^\s"'>]+)"""), 1)
    return pages.select(host_of(F.col("url")).alias("source"), F.explode(links).alias("link")).select(
        "source", host_of(F.col("link")).alias("target")
    )


def host_trust(seeds: DataFrame, links: DataFrame, tolerance: float = 1e-3, damping: float = 0.85) -> DataFrame:
    """``host, trust, distrust``: two PageRank vectors, each starting with total 1.

    ``seeds`` has ``host, trusted, blocked``: how many allowed and blocked pages
    a host has.  ``links`` has one row per link, ``source, target``; links
    within a host and to or from an empty host do not count.  Steps go on until
    four of them move less than ``tolerance`` of the total, summed over both
    vectors and all hosts.  Hosts that no step reaches are absent.  A host passes its value on in proportion to its
    links; what reaches hosts without links ends there.
    """
    spark = seeds.sparkSession
    folder = new_work_dir(spark, "host-trust")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    pairs = stored(
        links.where("source != target and source != '' and target != ''")
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("n")),
        "links",
    )
    forward = pairs.select(F.lit(True).alias("good"), F.col("source").alias("host"), F.col("target").alias("to"), "n")
    backward = pairs.select(F.lit(False).alias("good"), F.col("target").alias("host"), F.col("source").alias("to"), "n")
    both = forward.unionByName(backward)
    totals = both.groupBy("good", "host").agg(F.sum("n").alias("total"))
    edges = stored(
        both.join(totals, ["good", "host"]).select("good", "host", "to", (F.col("n") / F.col("total")).alias("share")),
        "edges",
    )
    marks = seeds.where("host != ''").select(
        "host", F.explode(F.array(F.struct(F.lit(True).alias("good"), F.col("trusted").alias("n")),
                                  F.struct(F.lit(False).alias("good"), F.col("blocked").alias("n")))).alias("m")
    ).select("host", "m.good", "m.n").where("n > 0")
    sums = marks.groupBy("good").agg(F.sum("n").alias("total"))
    start = stored(marks.join(sums, "good").select("good", "host", (F.col("n") / F.col("total")).alias("value")), "start")

    restart = start.select("good", "host", ((1 - damping) * F.col("value")).alias("value"))
    ranks, step, moved = start, 0, 1.0
    while moved > tolerance:
        before = ranks
        for _ in range(4):
            passed = ranks.join(edges, ["good", "host"]).select(
                "good", F.col("to").alias("host"), (damping * F.col("value") * F.col("share")).alias("value")
            )
            ranks = passed.unionByName(restart).groupBy("good", "host").agg(F.sum("value").alias("value"))
        step += 4
        ranks = stored(ranks, f"step-{step}")
        changes = ranks.unionByName(before.withColumn("value", -F.col("value"))).groupBy("good", "host").agg(F.sum("value").alias("by"))
        moved = changes.agg(F.sum(F.abs("by"))).first()[0] or 0.0
    return ranks.groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("good"), F.col("value"))), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(~F.col("good"), F.col("value"))), F.lit(0.0)).alias("distrust"),
    )


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule], max_distrust: float = 0.6) -> DataFrame:
    """``page_id, host, path, rule, verdict, distrust_share`` for every row of ``pages``.

    ``pages`` has ``page_id, url``.  Where no rule fits, a host is blocked if
    distrust makes up more than ``max_distrust`` of its trust and distrust;
    hosts that neither reaches are allowed.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    seeds = ruled.groupBy("host").agg(
        F.count_if(F.col("fit.verdict") == ALLOW).alias("trusted"),
        F.count_if(F.col("fit.verdict") == BLOCK).alias("blocked"),
    )
    share = F.col("distrust") / (F.col("trust") + F.col("distrust"))
    hosts = host_trust(seeds, links).select("host", share.alias("distrust_share"))
    by_host = F.when(F.col("distrust_share") > max_distrust, BLOCK).otherwise(ALLOW)
    return ruled.join(hosts, "host", "left").select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", by_host).alias("verdict"), "distrust_share"
    )
