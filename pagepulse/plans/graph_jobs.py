"""Connected groups of pages linked by shared visitor addresses.

Pages and addresses form an undirected bipartite graph with one edge per
distinct (url, ip) among the hits.  Each address links its pages to the
smallest of them.  Addresses repeat such links, so the links left are about as
few as the pages, and a page that everyone reads is no hot key.

Components are then found among the pages alone.  Every page starts labelled
with its own URL.  A page and the page that its label names take the smallest
label over its links, then that of the page this one names, so labels cross a
chain of pages in leaps.  The label that survives is the smallest URL of the component.  Each round's labels are
written to the shared work folder and read back, so lineage stays one round
deep and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators import logs
from pagepulse.session import new_work_dir, use_utc
from pagepulse.sources.tables import read_table


def _persist(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def components(hits: DataFrame, work_dir: str) -> DataFrame:
    """``url, component, urls, ips`` for every URL among ``hits``.

    ``hits`` has ``url`` and ``ip`` columns; ips are trimmed at both ends and
    empty ones make no edge, so a page reached only through them is alone.
    """
    ip = F.regexp_replace(F.col("ip"), r"^\s+|\s+\z", "")
    # Distinct (url, ip) pairs, empty ips included, are written once: edges
    # and the set of pages both come from them, so the hits are read once.
    pairs = _persist(
        hits.select("url", F.coalesce(ip, F.lit("")).alias("ip")).distinct(), f"{work_dir}/pairs"
    )
    edges = pairs.where(F.col("ip") != "")
    first = edges.groupBy("ip").agg(F.min("url").alias("first"))
    links = _persist(
        edges.join(first, "ip").groupBy("url", "first").agg(F.count_if(F.col("url") == F.col("first")).alias("ips")),
        f"{work_dir}/links",
    )
    between = links.where(F.col("url") != F.col("first"))
    both_ways = between.select("url", F.col("first").alias("other")).unionByName(
        between.select(F.col("first").alias("url"), F.col("url").alias("other"))
    )
    labels = _persist(
        pairs.select("url").distinct().withColumn("label", F.col("url")), f"{work_dir}/round-0"
    )
    rnd, changed = 0, 1
    while changed:
        rnd += 1
        named = labels.select(F.col("url").alias("other"), F.col("label").alias("offered"))
        # The page that a label names hears of lower ones too, and so does all that it labels.
        offered = both_ways.join(named, "other").join(labels, "url").select(
            F.explode(F.array("url", "label")).alias("url"), F.col("offered").alias("label")
        )
        lower = labels.unionByName(offered).groupBy("url").agg(F.min("label").alias("label"))
        # A label is itself a page of the component, whose own label is no larger.
        leapt = lower.join(named, F.col("label") == F.col("other")).select("url", F.col("offered").alias("label"))
        nxt = _persist(leapt, f"{work_dir}/round-{rnd}")
        changed = nxt.join(labels.withColumnRenamed("label", "_old"), "url").where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = nxt

    ip_labels = links.where("ips > 0").join(labels, "url")
    url_counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("urls"))
    ip_counts = ip_labels.groupBy("label").agg(F.sum("ips").alias("ips"))
    return (
        labels.join(url_counts, "label")
        .join(ip_counts, "label", "left")
        .select(
            "url",
            F.col("label").alias("component"),
            "urls",
            F.coalesce("ips", F.lit(0)).cast("bigint").alias("ips"),
        )
    )


def ip_page_components(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Components of the page/visitor graph of the whole parsed log."""
    hits = logs.accepted_hits(read_table(use_utc(spark), root, "log_messages")).select("url", "ip")
    return components(hits, work_dir or new_work_dir(spark, "components"))
