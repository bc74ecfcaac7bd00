"""State that a stream keeps in blocks, so that a batch reads and writes few files.

A block's newest folder holds its whole state, written by the last batch that
changed it.  A batch reads the newest folders of the blocks it touches and
writes new ones.  It never reads what it or a later batch wrote before a
failure, so a batch that runs again sees the same state.  Folders that a later,
finished batch replaced are removed by the run that wrote them; those of earlier
runs stay, but are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Batches back from the present one in which a block counts as recent.
RECENT_BATCHES = 10


class BlockState:
    """Rows of ``schema`` below ``path``, in blocks numbered by the caller."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema
        self._newest: dict[int, int | None] = {}  # block -> the batch that wrote it last
        self._written: set[tuple[int, int]] = set()
        self._replaced: list[tuple[int, int]] = []

    def _folder(self, block: int, batch: int | None = None) -> str:
        return f"{self.path}/block={block}" + ("" if batch is None else f"/batch={batch}")

    def _files(self, folder: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _last_before(self, block: int, batch: int) -> int | None:
        files, path = self._files(self._folder(block))
        found = files.listStatus(path) if files.exists(path) else []
        batches = [int(f.getPath().getName().removeprefix("batch=")) for f in found]
        return max((b for b in batches if b < batch), default=None)

    def before(self, blocks: list[int], batch: int) -> DataFrame:
        """The blocks' rows as the batches before ``batch`` left them."""
        for block, old in self._replaced:
            files, path = self._files(self._folder(block, old))
            files.delete(path, True)
        self._replaced = []
        return self._read([self._folder(b, self._newest[b]) for b in self.stored(blocks, batch)])

    def stored(self, blocks: list[int], batch: int) -> list[int]:
        """Those of the blocks that batches before ``batch`` wrote."""
        for block in blocks:
            if block not in self._newest:
                self._newest[block] = self._last_before(block, batch)
        return [b for b in blocks if self._newest[b] is not None]

    def recent(self, batch: int) -> list[int] | None:
        """Blocks that the last few batches before ``batch`` wrote.

        None at the start of a run that resumes, as listing all blocks to find
        them would take longer with every run.
        """
        files, path = self._files(self.path)
        if not self._newest and files.exists(path):
            return None
        return [b for b, last in self._newest.items() if last is not None and last >= batch - RECENT_BATCHES]

    def now(self, blocks: list[int] | None = None) -> DataFrame:
        """The newest state of some blocks or all, for readers beside the stream."""
        named = "*" if blocks is None else "{" + ",".join(map(str, blocks or [-1])) + "}"
        files, path = self._files(f"{self.path}/block={named}/batch=*")
        newest: dict[str, int] = {}
        for found in files.globStatus(path) or []:
            block, batch = found.getPath().getParent().getName(), int(found.getPath().getName().removeprefix("batch="))
            newest[block] = max(batch, newest.get(block, batch))
        return self._read([f"{self.path}/{block}/batch={batch}" for block, batch in sorted(newest.items())])

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, rows: DataFrame, blocks: list[int], batch: int) -> None:
        """Write the whole new state of ``blocks``; ``rows`` have their ``block``."""
        (
            rows.withColumn("batch", F.lit(batch))
            .repartition("block")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("block", "batch")
            .parquet(self.path)
        )
        for block in blocks:
            old = self._newest.get(block)
            if (block, old) in self._written:
                # Removed once this batch is over, as it may have to run again.
                self._written.remove((block, old))
                self._replaced.append((block, old))
            self._newest[block] = batch
            self._written.add((block, batch))
