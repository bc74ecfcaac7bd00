"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before it kept, and the data folder, and returns documents with
the same columns; the last returns where every piece of every document goes.
``run`` applies them to the documents table, writing each step's result to the
shared work folder, so that a lost executor never repeats an earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagepulse.llm import boilerplate, grading, packing, quality_rules, simhash
from pagepulse.session import new_work_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_documents(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are probably harmful or poor."""
    return grading.keep_good_documents(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines that many sites share out of the texts; every document stays."""
    return boilerplate.remove_shared_lines(docs).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the tokens of all documents into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents`` of the folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
