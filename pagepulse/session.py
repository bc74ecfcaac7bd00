"""Session settings every job relies on, and the shared work folder.

Stamps are stored and compared in UTC, and minute or hour buckets must not
move with the machine's zone, so jobs pin the session zone to UTC before they
build a plan.  Durable intermediate files (streaming checkpoints, keyed
tables, lineage cuts) go below the folder the cluster names in
``spark.checkpoint.dir``; a machine-local temporary folder would not survive
the loss of an executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on; safe to call repeatedly."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Row-group statistics on timestamps let Spark skip data; INT96 has none.
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    When neither is set, a session in local mode, where all tasks run in this
    very process, gets a fresh folder of its own; on a cluster this raises,
    because state in a node-local folder would be lost with the node.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def removing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query run inside as soon as it ends.

    Otherwise they stay until the garbage collector happens to find them
    unused, and a job of several large steps holds those of all at once.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
