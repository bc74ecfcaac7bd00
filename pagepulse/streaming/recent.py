"""Each page's newest rows of a keyed store, kept in one row per page.

A chart needs a page's last hundred counts and an alert its last baseline, not
their whole history.  The state holds a page's ``keep`` newest rows, each the
last write of its key, and, with a ``floor``, the newest row above the floor
among all older ones.  A batch reads and rewrites the pages near those it
touches only.  All writes are kept beside the state.  They are read again for
the few pages where a write reaches further back than the state does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.operators.stores import last_write
from pagepulse.sources import keyed
from pagepulse.streaming.state import BlockState

ROW = "struct<time:timestamp,version:bigint,value:bigint>"
WRITES = "url string, time timestamp, version bigint, value bigint"


class RecentRows:
    """The state of one stream of writes with ``url, time, version, value``."""

    def __init__(self, spark: SparkSession, path: str, keep: int = 100, floor: int | None = None, blocks: int = 64):
        self.path, self.keep, self.floor, self.blocks = path, keep, floor, blocks
        self.state = BlockState(spark, f"{path}/pages", f"url string, recent array<{ROW}>, older {ROW}")

    def _block(self):
        return F.pmod(F.xxhash64("url"), F.lit(self.blocks)).cast("int")

    def _history(self) -> DataFrame:
        return self.state.spark.read.schema(WRITES).parquet(f"{self.path}/writes").drop("batch")

    def _pages(self, writes: DataFrame) -> DataFrame:
        """One row per page from any of its writes."""
        newest = Window.partitionBy("url").orderBy(F.desc("time"))
        row, above = F.struct("time", "version", "value"), F.lit(False) if self.floor is None else F.col("value") > self.floor
        return (
            last_write(writes, ["url", "time"], ["version"], ["value"])
            .withColumn("n", F.row_number().over(newest))
            .groupBy("url")
            .agg(
                F.sort_array(F.collect_list(F.when(F.col("n") <= self.keep, row)), False).alias("recent"),
                F.max(F.when((F.col("n") > self.keep) & above, row)).alias("older"),
            )
        )

    @staticmethod
    def _rows(pages: DataFrame) -> DataFrame:
        """The writes that the state holds, one per row."""
        held = F.filter(F.concat("recent", F.array("older")), lambda r: r.isNotNull())
        return pages.select("url", F.explode(held).alias("r")).select("url", "r.*")

    def _beyond(self, pages: DataFrame, times: DataFrame) -> DataFrame:
        """Pages with one of ``times`` before the oldest row of a full state."""
        full = pages.where(F.size("recent") == self.keep).select("url", F.element_at("recent", -1)["time"].alias("edge"))
        return times.join(full, "url").where(F.col("time") < F.col("edge")).select("url").distinct()

    def _with_history(self, rows: DataFrame, pages: DataFrame) -> DataFrame:
        """``rows``, but everything ever written for ``pages``."""
        if pages.isEmpty():
            return rows
        return rows.join(pages, "url", "left_anti").unionByName(self._history().join(pages, "url", "left_semi"))

    def update(self, writes: DataFrame, batch_id: int) -> None:
        """Take in a batch of writes; the same batch may come again after a failure."""
        writes = writes.where(F.col("url").isNotNull() & F.col("time").isNotNull()).persist()
        try:
            if self.floor is not None:
                keyed.write_batch(writes, f"{self.path}/writes", "batch", batch_id)
            touched = [r[0] for r in writes.select(self._block()).distinct().collect()]
            if touched:
                held = self.state.before(touched, batch_id)
                rows = self._rows(held).unionByName(writes)
                if self.floor is not None:
                    rows = self._with_history(rows, self._beyond(held, writes))
                self.state.replace(self._pages(rows).withColumn("block", self._block()), touched, batch_id)
        finally:
            writes.unpersist()

    def known_for(self, times: DataFrame) -> DataFrame:
        """Writes enough to tell what stood at each of ``times`` (``url, time``), one per key."""
        touched = [r[0] for r in times.select(self._block()).distinct().collect()]
        pages = self.state.now(touched).join(times.select("url").distinct(), "url", "left_semi")
        rows = self._with_history(self._rows(pages), self._beyond(pages, times))
        return last_write(rows, ["url", "time"], ["version"], ["value"])

    def newest_above_floor(self) -> DataFrame:
        """``url, time, version, value``: each page's newest row above the floor, if any."""
        above = F.get(F.filter("recent", lambda r: r["value"] > self.floor), F.lit(0))
        newest = self.state.now().select("url", F.coalesce(above, "older").alias("r"))
        return newest.where(F.col("r").isNotNull()).select("url", "r.*")
