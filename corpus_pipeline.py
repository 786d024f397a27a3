"""Prepare a text collection for training: filter, deduplicate, decontaminate and pack.

Every stage takes ``(spark, docs, tables_folder)`` and returns a DataFrame; all
but the last return the columns of ``documents``.  Each stage's result is
written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import decontaminate, near_duplicates, packing, quality, substring_dedup
from sightline.llm.tables import KEY, materialize, without
from sightline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    network = quality.train(docs, read_table(spark, root, "labels", ["doc_id", "quality"]))
    return quality.score_quality(docs, network).where(F.col("score") >= quality.ACCEPT).select("_row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the least id of every group of near duplicates, and all without an id.

    Of rows that repeat both id and text one stays.
    """
    groups = near_duplicates.group_near_duplicates(docs)
    others = groups.where("doc_id != component_id").select(F.col("doc_id").cast("long").alias("_id"), F.col("text_hash").alias("_hash"))
    kept = without(docs, others)
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    repeats = docs.groupBy("doc_id", text).count().where("count > 1")
    return kept if repeats.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents without the passages that stand in several places."""
    cut = substring_dedup.remove_repeats(docs)
    return cut.select("_row.*", "text").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.contaminated(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))
    return without(docs, materialize(leaks.select(*KEY).distinct()))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of what is left."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in folder ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
