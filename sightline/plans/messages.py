"""Enrichment tables as keyed JSON messages, each table on its own topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.columns import composite_key
from sightline.plans import assets, comments, metadata
from sightline.sources.sinks import write_topic
from sightline.sources.tables import read_table

DEFAULT_OWNER = "LAB"
WITH_NULLS = {"ignoreNullFields": "false"}


def _metadata_messages(pages: DataFrame, owner: str) -> DataFrame:
    """Messages of all six parts, from one pass over the latest responses."""
    localized = F.json_object_keys("item.localizations").isNotNull()
    parts = {
        "video_content_details": metadata.content_details_fields(),
        "video_localizations": (localized, [F.try_parse_json("item.localizations").alias("localizations")]),
        "video_snippet": metadata.snippet_fields(),
        "video_statistics": metadata.statistics_fields(strict=True),
        "video_status": metadata.status_fields(),
        "video_topic_details": metadata.topic_details_fields(),
    }

    def message(topic: str, present: Column, columns: list[Column]) -> Column:
        value = F.to_json(F.struct(*metadata.LINEAGE, *columns), WITH_NULLS)
        return F.when(present, F.struct(F.lit(topic).alias("topic"), value.alias("value")))

    messages = F.filter(F.array(*[message(topic, *fields) for topic, fields in parts.items()]), lambda m: m.isNotNull())
    return metadata.text_part_base(pages, owner).select(
        F.explode(messages).alias("m"), "content_id", composite_key("search_id", "id").alias("message_key")).select(
        "m.topic", "content_id", F.lit("").alias("item"), "message_key", "m.value")


def _row_messages(rows: DataFrame, topic: str, item: str, key: str, left_out: tuple[str, ...] = ()) -> DataFrame:
    value = F.to_json(F.struct(*[c for c in rows.columns if c not in left_out]), WITH_NULLS)
    return rows.select(F.lit(topic).alias("topic"), "content_id", F.col(item).alias("item"),
                       composite_key("search_id", "content_id", key).alias("message_key"), value.alias("value"))


def enrichment_messages(spark: SparkSession, root: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """One message per row of the metadata parts, comment threads and thumbnails.

    ``item`` tells the rows of one sighting and topic apart.  Nulls are written
    as JSON null; localizations are passed on exactly as the service sent them.
    """
    threads = comments.comment_threads(spark, root, owner)
    thumbnails = assets.thumbnail_ingest(spark, root, owner)
    return (_metadata_messages(read_table(spark, root, "metadata_pages"), owner)
            .unionByName(_row_messages(threads, "video_comment_threads", "thread_id", "thread_id"))
            .unionByName(_row_messages(thumbnails, "video_thumbnails", "fetch_id", "id", ("fetch_id",))))


def publish_enrichment(spark: SparkSession, root: str, target: str, run_id: str, fmt: str = "json",
                       owner: str = DEFAULT_OWNER, options: dict[str, str] | None = None) -> None:
    """Send every enrichment message to its topic, or to files that a rerun of ``run_id`` replaces."""
    messages = enrichment_messages(spark, root, owner).withColumnRenamed("message_key", "key")
    write_topic(messages.select("topic", "key", "value"), target, run_id, fmt, options)
