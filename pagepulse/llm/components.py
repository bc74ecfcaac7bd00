"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node can reach.

    ``links`` has the integer columns ``a`` and ``b``, in either order and with
    repeats.  Each round points every node, and then every neighbour larger
    than it, at the smallest node it sees; stars grow until none changes, in a
    number of rounds that rises with the logarithm of the longest chain.  Each
    round is written to the shared work folder, so a lost executor costs one
    round at most.  Neighbourhoods are aggregated, never collected.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def stars(edges: DataFrame, both_ways: bool) -> DataFrame:
        """Link the neighbours of each node to the smallest among node and neighbours.

        ``both_ways``: all neighbours count and those above the node move;
        otherwise only those below it count, and the node moves with them.
        """
        up = edges.select(F.col("low").alias("node"), F.col("high").alias("near"))
        down = edges.select(F.col("high").alias("node"), F.col("low").alias("near"))
        seen = down.unionByName(up) if both_ways else down
        least = seen.groupBy("node").agg(F.min("near").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        moved = (up if both_ways else down).join(least, "node").select("near", "least")
        if not both_ways:
            moved = moved.unionByName(least.select(F.col("node").alias("near"), "least"))
        return (
            moved.where("near != least")
            .select(F.col("least").alias("low"), F.col("near").alias("high"))
            .distinct()
        )

    edges = stored(
        links.where("a != b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct(),
        "links",
    )
    state, turn = None, 0
    while True:
        summary = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if summary == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state, turn = summary, turn + 1
        edges = stored(stars(stars(edges, True), False), f"round-{turn}")
