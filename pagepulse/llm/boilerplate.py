"""Remove boilerplate lines that many sites share.

A line that stands on many sites is a notice, a menu or a quoted passage, not
the text of a page.  How many sites have a line is counted with a HyperLogLog
sketch per line hash; sketches of the same line merge before and after the
shuffle, so a line on a third of all pages is no hot key.  Sketches are close,
not exact: lines whose estimate is near the threshold are counted exactly.

One copy of each such line stays, in the document with the smallest id, so
nothing vanishes from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.columns import unused
from pagepulse.session import new_work_dir

SPACE_CHARS = " \t\n\x0b\f\r"
LOG_REGISTERS = 8
#: An estimate this far from the threshold, as a share of it, is decided
#: without an exact count: over four standard errors of the sketch.
NEAR = 0.3
#: No task joins more than about one in so many of the rows of shared lines.
PARTS = 10_000


def _line_key(line: Column) -> Column:
    """Hash of a line without outer white space; null for blank lines."""
    trimmed = F.btrim(line, F.lit(SPACE_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _join_lines(lines: DataFrame, chosen: DataFrame, how: str = "inner") -> DataFrame:
    """``lines`` (with ``doc_id, line``) joined with the stored table ``chosen``.

    A line with several ``parts`` is dealt over as many keys by document, so
    one that stands in a third of all documents fills no task.  Fewer than
    ``PARTS`` lines have more than one part, which bounds what is broadcast.
    """
    frequent = chosen.where("parts > 1").select("line", "parts")
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    dealt = lines.join(F.broadcast(frequent), "line", "left").withColumn("part", part).drop("parts")
    keys = chosen.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    return dealt.join(keys.drop("parts"), ["line", "part"], how).drop("part")


def shared_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """``line, first_doc, parts``: hashes of lines on ``min_sites`` sites or more.

    ``docs`` has ``doc_id, text, source``; a null source is a site of its own.
    ``first_doc`` is the smallest ``doc_id`` that has the line, and ``parts``
    the number of keys over which a join should deal the line's rows.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "lines")
    site = F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull())
    lines = (
        docs.select("doc_id", site.alias("site"), F.explode(F.split("text", "\n")).alias("line"))
        .select("doc_id", "site", _line_key(F.col("line")).alias("line"))
        .where("line is not null")
    )
    spread = lines.groupBy("line").agg(
        F.hll_sketch_agg("site", LOG_REGISTERS).alias("sites"),
        F.min("doc_id").alias("first_doc"),
        F.count(F.lit(1)).alias("n"),
    )
    estimated = spread.select("line", "first_doc", "n", F.hll_sketch_estimate("sites").alias("estimate"))
    estimated.where(F.col("estimate") >= min_sites * (1 - NEAR)).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    total = candidates.agg(F.sum("n")).first()[0] or 1
    candidates = candidates.withColumn("parts", F.ceil(F.col("n") * PARTS / total)).drop("n")
    near = candidates.where(F.col("estimate") < min_sites * (1 + NEAR)).select("line", "parts")
    exact = _join_lines(lines, near, "left_semi").groupBy("line").agg(F.count_distinct("site").alias("exact"))
    (
        candidates.join(exact, "line", "left")
        .where(F.coalesce("exact", "estimate") >= min_sites)
        .select("line", "first_doc", "parts")
        .write.parquet(f"{folder}/shared")
    )
    return spark.read.parquet(f"{folder}/shared")


def remove_shared_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, plus ``lines_removed``.

    Every row stays, with its other columns; a text may end up empty, and a
    null text stays null.  A document keeps the lines it is the first to have.
    ``docs`` may have any further columns; one named ``lines_removed`` is replaced.
    """
    doc, removed, rest = (unused(docs, name) for name in ("doc", "shared", "rest"))
    shared = shared_lines(docs, min_sites)
    lines = (
        docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
        .select("doc_id", _line_key(F.col("line")).alias("line"))
        .where("line is not null")
    )
    found = (
        _join_lines(lines, shared)
        .where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
        .groupBy(F.col("doc_id").alias(doc))
        .agg(F.collect_set("line").alias(removed))
    )
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains(removed, _line_key(x)), F.lit(False)))
    changed = F.col(removed).isNotNull()
    return (
        docs.join(found, docs["doc_id"].eqNullSafe(found[doc]), "left")
        .withColumn(rest, F.when(changed, kept))
        .withColumn("lines_removed", F.when(changed, F.size(lines) - F.size(rest)).otherwise(0).cast("bigint"))
        .withColumn("text", F.when(changed, F.array_join(rest, "\n")).otherwise(F.col("text")))
        .drop(doc, removed, rest)
    )


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the folder without the lines that ten sites share."""
    cleaned = remove_shared_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.select("doc_id", "text", "lines_removed")
